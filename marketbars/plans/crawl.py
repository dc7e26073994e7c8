"""Crawl entry point: takes settings and configs, and writes packets, reports and progress to one folder."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from marketbars.functions.days import format_date_range
from marketbars.functions.timeframes import Timeframe
from marketbars.operators.watermarks import BACKFILL_YEARS, backfill_start
from marketbars.plans.cycle import Cycle
from marketbars.plans.lake import Lake
from marketbars.plans.targets import Listings, resolve
from marketbars.schemas import INSTRUMENT, SERIES
from marketbars.sinks.packets import PacketStore, packet_format
from marketbars.sources.vendors import Vendor

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CrawlSettings:
    """Crawl output and fetch settings. Invalid values raise ValueError on construction, before anything is written."""

    folder: str
    today: date
    file_format: str = "parquet"
    timespan: str = "minute"
    multiplier: int = 1
    backfill_years: int = BACKFILL_YEARS

    def __post_init__(self) -> None:
        packet_format(self.file_format)
        Timeframe(self.multiplier, self.timespan)
        backfill_start(self.today, self.backfill_years)

    @property
    def timeframe(self) -> Timeframe:
        """The timeframe of the bars to fetch."""
        return Timeframe(self.multiplier, self.timespan)


def crawl(
    settings: CrawlSettings,
    listings: Listings,
    vendor: Vendor,
    *,
    inherited: DataFrame | None = None,
    again: bool = False,
    wave_requests: int | None = None,
) -> DataFrame:
    """Resolve the targets and run one cycle on them. Instruments are deduplicated across configs.

    `again` and `wave_requests` are passed through to `Cycle`.

    Returns each target with its `status` (`current`, `ok` or `failed`), its count of new `bars` and its `packet` name.
    """
    spark = listings.specs.sparkSession
    targets = resolve(listings).publish(f"{settings.folder}/universe")
    series = (
        targets.select(*INSTRUMENT)
        .distinct()
        .withColumn("timeframe", lit(settings.timeframe.label))
    )
    packet_store = PacketStore(
        spark, f"{settings.folder}/packets", settings.file_format
    )
    lake = Lake(spark, settings.folder, inherited)
    options = {
        "backfill_years": settings.backfill_years,
        "again": again,
        "wave_requests": wave_requests,
    }
    cycle = Cycle(lake, vendor, settings.today, packets=packet_store, **options)
    outcomes = cycle.run(series)
    succeeded = col("ok")
    if alert := lake.digests.read(cycle.run_id).first():
        log.warning("run %d: %d failed: %s", alert.run_id, alert.failures, alert.digest)
    return series.join(outcomes, SERIES, "left").select(
        *SERIES,
        when(succeeded, "ok")
        .when(~succeeded, "failed")
        .otherwise("current")
        .alias("status"),
        coalesce("bars", lit(0)).alias("bars"),
        when(succeeded, packet_store.name(format_date_range("_to_"))).alias("packet"),
    )
