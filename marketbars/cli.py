"""Command-line interface: list or run built-in jobs, crawl a vendor from a config file, or compact crawl output."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from marketbars.config import load_config
from marketbars.functions.timeframes import Timeframe
from marketbars.plans.crawl import crawl
from marketbars.plans.downloads import download
from marketbars.plans.lake import Lake
from marketbars.queries import (
    analytics,
    bars,
    cycles,
    learning,
    progress,
    replies,
    runs,
    storage,
    streams,
    universe,
)
from marketbars.schemas import WATERMARK_KEY
from marketbars.session import session_builder
from marketbars.sinks.folders import scratch
from marketbars.sinks.json_exports import ProgressExport
from marketbars.sources.fetch import Pacing
from marketbars.sources.files import read_named_files
from marketbars.sources.http import HttpFetch
from marketbars.sources.list_sources import LiveListSource
from marketbars.sources.setup_files import (
    decode_progress_files,
    explode_progress_entries,
)
from marketbars.sources.vendors import LiveVendor

API_KEYS_ENV_VAR = "MARKETBARS_API_KEYS"

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(
    universe,
    progress,
    replies,
    cycles,
    runs,
    storage,
    bars,
    analytics,
    streams,
    learning,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    parser = argparse.ArgumentParser(
        prog="marketbars", description="Market price bars on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    add_job_commands(subparsers, JOBS)
    _add_crawl_commands(subparsers)
    return dispatch(parser, argv)


def dispatch(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> int:
    """Parse the arguments and run the selected subcommand. A ValueError is reported as a usage error."""
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marketbars").setLevel(logging.INFO)
    try:
        return args.command(args)
    except ValueError as exc:
        parser.error(str(exc))


def add_job_commands(subparsers: argparse.Action, jobs: Jobs) -> None:
    """Register the `list` and `run` subcommands for the given jobs."""
    subparsers.add_parser("list", help="list the ready-made jobs").set_defaults(
        command=_list, jobs=jobs
    )

    run_parser = subparsers.add_parser(
        "run", help="run a ready-made job on a folder of input tables"
    )
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument("data_dir", metavar="DATA_DIR")
    run_parser.add_argument(
        "options", nargs="*", metavar="NAME=VALUE", help="the job's keyword arguments"
    )
    run_parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result as Parquet to a new folder instead of showing it",
    )
    run_parser.set_defaults(command=_run, jobs=jobs)


def _add_crawl_commands(subparsers: argparse.Action) -> None:
    crawl_parser = subparsers.add_parser(
        "crawl",
        help=f"run one cycle against a vendor, with the keys in {API_KEYS_ENV_VAR}",
    )
    crawl_parser.add_argument("config", metavar="CONFIG")
    crawl_parser.add_argument("--vendor-url", required=True)
    crawl_parser.add_argument(
        "--today", type=date.fromisoformat, default=datetime.now(UTC).date()
    )
    crawl_parser.add_argument(
        "--again",
        action="store_true",
        help="start a new run even if the same one was made today",
    )
    crawl_parser.add_argument(
        "--call-gap",
        type=float,
        default=Pacing.call_gap,
        help="seconds between the calls of one key",
    )
    crawl_parser.add_argument(
        "--wave-calls",
        type=int,
        default=75,
        help="calls per key after which finished jobs are stored",
    )
    crawl_parser.add_argument(
        "--progress-file",
        help="a progress file, or a run's progress folder, to go on from",
    )
    crawl_parser.set_defaults(command=_crawl)

    compact_parser = subparsers.add_parser(
        "compact", help="merge the small files that the runs of a crawl have left"
    )
    compact_parser.add_argument("folder", metavar="FOLDER")
    compact_parser.set_defaults(command=_compact)


def _list(chosen: argparse.Namespace) -> int:
    width = max(map(len, chosen.jobs))
    for name, job in chosen.jobs.items():
        print(f"{name:{width}}  {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run(chosen: argparse.Namespace) -> int:
    job, options = chosen.jobs[chosen.job], {}
    defaults = job.__kwdefaults__ or {}
    for name, _, raw_value in (option.partition("=") for option in chosen.options):
        if name not in defaults:
            raise ValueError(
                f"{chosen.job} has no option {name}; it has: {', '.join(defaults) or 'none'}"
            )
        options[name] = {date: date.fromisoformat, int: int, float: float}.get(
            type(defaults[name]), str
        )(raw_value)
    spark = session_builder().getOrCreate()
    with scratch(spark):
        result_df = job(spark, chosen.data_dir, **options)
        if chosen.save:
            result_df.write.parquet(chosen.save)
        else:
            result_df.show(truncate=False)
    return 0


def _crawl(chosen: argparse.Namespace) -> int:
    config = load_config(chosen.config, chosen.today)
    api_keys = tuple(os.environ.get(API_KEYS_ENV_VAR, "").replace(",", " ").split())
    vendor = LiveVendor(
        HttpFetch(chosen.vendor_url, api_keys),
        len(api_keys),
        Pacing(call_gap=chosen.call_gap),
    )
    spark = session_builder().getOrCreate()
    watermarks_df = chosen.progress_file and _derive_watermarks(
        spark, chosen.progress_file, config.settings.timeframe
    )
    listings = download(
        config.specs(spark),
        LiveListSource(vendor),
        f"{config.settings.folder}/listings",
    )
    options = {
        "inherited": watermarks_df,
        "again": chosen.again,
        "wave_requests": chosen.wave_calls * len(api_keys),
    }
    targets_df = crawl(config.settings, listings, vendor, **options)
    totals = (
        targets_df.groupBy("status")
        .agg(count("*").alias("targets"), F.sum("bars").alias("bars"))
        .collect()
    )
    if not totals:
        print(f"no targets; see the reports in {config.settings.folder}/universe")
        return 1
    for row in sorted(totals):
        print(f"{row.status}: {row.targets} targets, {row.bars} bars")
    statuses = {row.status for row in totals}
    return int("failed" in statuses and "ok" not in statuses)


def _compact(chosen: argparse.Namespace) -> int:
    Lake(session_builder().getOrCreate(), chosen.folder).compact()
    return 0


def _derive_watermarks(
    spark: SparkSession, path: str, timeframe: Timeframe
) -> DataFrame:
    if (export := ProgressExport(spark, path)).exists():
        return export.read()
    files_df = decode_progress_files(read_named_files(spark, [path]))
    (state,) = files_df.select("state").first()
    if state != "ok":
        raise ValueError(f"progress file {path} is {state}")
    return (
        explode_progress_entries(files_df, timeframe)
        .select(*WATERMARK_KEY, "last_day")
        .dropna()
    )
