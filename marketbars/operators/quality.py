"""Data quality checks for stored bars: row-level validation, and reconciliation across timeframes and sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    log,
    map_from_entries,
    max_by,
    struct,
    try_element_at,
    when,
)

from marketbars.functions.days import day_of
from marketbars.functions.numbers import is_positive_finite
from marketbars.functions.text import join_matching_names
from marketbars.functions.timeframes import ONE_DAY, Timeframe, label_grid_ms
from marketbars.operators.bars import current_bars, has_valid_prices
from marketbars.operators.joins import join_on_coarse_keys
from marketbars.operators.ordered import latest
from marketbars.schemas import INSTRUMENT, VERSION


def bar_rule_violations() -> Column:
    """Return the comma-separated names of the rules a bar violates, or an empty string for a valid bar."""

    def is_out_of_range(name: str) -> Column:
        return ~col(name).between(col("l"), col("h"))

    prices_valid = has_valid_prices()
    return join_matching_names(
        {
            "time": col("t") <= 0,
            "grid": col("t") % label_grid_ms() != 0,
            "price": ~prices_valid,
            "range": prices_valid & (is_out_of_range("o") | is_out_of_range("c")),
            "vwap": prices_valid & (col("vw") != 0) & is_out_of_range("vw"),
            "volume": (col("v") < 0) | (col("n") < 0),
        }
    )


def reconcile_with_daily(
    stored_bars: DataFrame, intraday: Timeframe, *, tolerance_percent: int = 1
) -> DataFrame:
    """Check each day of intraday bars against the daily bar's volume and close to find incomplete days."""
    with_day = stored_bars.filter("t > 0").withColumn("day", day_of("t"))
    keys = [*INSTRUMENT, "day"]
    totals = (
        current_bars(with_day, intraday)
        .groupBy(*keys)
        .agg(
            count("*").alias("bars"),
            F.sum("v").alias("intraday_v"),
            max_by("c", "t").alias("last_c"),
        )
    )
    daily = latest(
        with_day.filter(col("timeframe") == ONE_DAY.label), keys, VERSION
    ).select(*keys, col("v").alias("daily_v"), col("c").alias("daily_c"))
    daily_volume = col("daily_v").cast("decimal(20,0)")
    status = (
        when(daily_volume.isNull(), "no_daily")
        .when(
            F.abs(daily_volume - col("intraday_v")) * 100
            > F.abs(daily_volume) * tolerance_percent,
            "volume",
        )
        .when(col("daily_c") != col("last_c"), "close")
        .otherwise("ok")
    )
    return totals.join(daily, keys, "left").select(
        *keys, "bars", "intraday_v", "daily_v", status.alias("status")
    )


def source_agreement(
    stored_bars: DataFrame, *, max_log_ratio: float = 0.01
) -> DataFrame:
    """Compare bar coverage and closing prices for each pair of sources that provide the same series.

    Each timestamp has at most one current bar per source, so the pairwise fan-out is bounded by the number of vendors.
    Each source is also paired with itself to count its bars in the same pass.
    """
    listing_keys = ["asset_class", "ticker", "timeframe"]
    shared_listings = (
        stored_bars.select(*listing_keys, "source")
        .distinct()
        .groupBy(*listing_keys)
        .count()
        .filter("count > 1")
    )
    multi_source_bars = join_on_coarse_keys(
        stored_bars, shared_listings, listing_keys, "left_semi"
    )
    closes = current_bars(multi_source_bars).filter(
        (col("t") > 0) & is_positive_finite("c")
    )
    quotes = closes.groupBy(*listing_keys, "t").agg(
        collect_list(struct("source", "c")).alias("quotes")
    )
    a, b = col("a"), col("b")
    ratio = greatest(a["c"], b["c"]) / least(a["c"], b["c"])
    overlaps = (
        quotes.withColumn("a", explode("quotes"))
        .withColumn("b", explode("quotes"))
        .filter(a["source"] <= b["source"])
        .groupBy(
            *listing_keys, a["source"].alias("source_a"), b["source"].alias("source_b")
        )
        .agg(
            struct(
                count("*").alias("shared"),
                count_if(log(ratio) > max_log_ratio).alias("disputed"),
                F.max(ratio).alias("worst_ratio"),
            ).alias("overlap")
        )
        .groupBy(*listing_keys)
        .agg(
            collect_set("source_a").alias("sources"),
            map_from_entries(
                collect_list(struct(array("source_a", "source_b"), "overlap"))
            ).alias("of"),
        )
    )

    def get_overlap(left_col: str, right_col: str) -> Column:
        return try_element_at("of", array(left_col, right_col))

    pair_stats = get_overlap("source_a", "source_b")
    shared_count = coalesce(pair_stats["shared"], lit(0))
    return (
        overlaps.withColumn("source_a", explode("sources"))
        .withColumn("source_b", explode("sources"))
        .filter(col("source_a") < col("source_b"))
        .select(
            *listing_keys,
            "source_a",
            "source_b",
            shared_count.alias("shared"),
            (get_overlap("source_a", "source_a")["shared"] - shared_count).alias(
                "only_a"
            ),
            (get_overlap("source_b", "source_b")["shared"] - shared_count).alias(
                "only_b"
            ),
            coalesce(pair_stats["disputed"], lit(0)).alias("disputed"),
            pair_stats["worst_ratio"].alias("worst_ratio"),
        )
    )
