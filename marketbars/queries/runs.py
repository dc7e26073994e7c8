"""Reports built from the job results log."""

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators import reports
from marketbars.operators.coverage import job_coverage
from marketbars.plans.lake import Lake
from marketbars.schemas import JOB
from marketbars.session import resolve_output_folder
from marketbars.sources.tables import read_table


def write_run_report(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write each run's successful series and its failures as JSON under `reports`, and read them back."""
    results = reports.deduplicate_results(
        _log(spark, data_dir), *JOB, "from_day", "to_day", "ok", "reason"
    )
    table = Lake(spark, resolve_output_folder(spark, out_dir)).reports
    table.write(reports.run_reports(results))
    return table.read()


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each run's success, failure and bar counts: overall, per series and per credential."""
    return reports.run_totals(
        reports.deduplicate_results(_log(spark, data_dir), *JOB, "lane", "ok", "bars")
    )


def failure_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's failures in a one-line alert message."""
    return reports.failure_digests(_log(spark, data_dir))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series with consecutive failures, such as delisted or forbidden symbols."""
    return reports.failure_streaks(_log(spark, data_dir))


def bar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each logged job's stored bar count with the maximum possible for its date range."""
    return job_coverage(
        _log(spark, data_dir), read_table(spark, data_dir, "stored_bars")
    )


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_results")
