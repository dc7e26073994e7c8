"""The daily panel: one validated, split-adjusted bar per ticker and market day, merged across sources."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, explode, lead, sequence

from marketbars.operators.ordered import top_n_per_key
from marketbars.schemas import DEFAULT_SOURCE, PRICES


def daily_panel(
    adjusted: DataFrame, calendars: DataFrame, preferred_source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Merge valid bars (at most one per instrument and `day`) across sources and forward-fill missing market days.

    Each day uses the preferred source, falling back to the first by name. A market day is one that `calendars` marks as
    open for the asset class in any source. Each missing market day between a ticker's first and last bar gets a
    `filled` row with the previous close and zero volume. `source` and `bar_day` identify the bar that supplied a row's
    prices.
    """
    listing_keys = ["ticker", "asset_class"]
    deduplicated = top_n_per_key(
        adjusted,
        [*listing_keys, "day"],
        [col("source") != preferred_source, "source"],
        1,
    )
    until = coalesce(
        lead("day").over(Window.partitionBy(*listing_keys).orderBy("day")) - 1, "day"
    )
    spans = deduplicated.select(
        *listing_keys,
        "source",
        *PRICES,
        "v",
        col("day").alias("bar_day"),
        until.alias("until"),
    )
    market_days = (
        calendars.filter("is_open").select("asset_class", "day", "is_open").distinct()
    )
    return (
        spans.withColumn("day", explode(sequence("bar_day", "until")))
        .withColumn("filled", col("day") > col("bar_day"))
        .join(market_days, ["asset_class", "day"], "left")
        .filter("is_open OR NOT filled")
        .selectExpr(
            "asset_class",
            "ticker",
            "day",
            "source",
            "bar_day",
            *(f"IF(filled, c, {name}) AS {name}" for name in PRICES),
            "IF(filled, 0, v) AS v",
            "filled",
        )
    )
