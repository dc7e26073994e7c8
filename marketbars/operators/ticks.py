"""Tick validation, deduplication and trade-level analytics."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lead,
    least,
    percentile_approx,
    size,
    unix_millis,
)

from marketbars.functions.days import HOUR_MS, day_of
from marketbars.functions.evaluation import with_computed
from marketbars.functions.numbers import array_median, floor_div, is_positive_finite
from marketbars.functions.timeframes import Timeframe
from marketbars.operators.blocks import (
    MAX_BLOCK_ROWS,
    asof_join,
    detect_skewed_blocks,
    deduplicate_in_blocks,
    with_sliding_window,
)
from marketbars.schemas import INSTRUMENT

TRADE_COLUMNS = ["seq", *INSTRUMENT, "ts", "price", "size"]


def is_valid_tick() -> Column:
    """Check that a tick has a positive, finite price and a non-negative size."""
    return is_positive_finite("price") & (col("size") >= 0)


def trade_day() -> Column:
    """Return the UTC date of a trade."""
    return day_of("unix_millis(ts)").alias("day")


def distinct_valid_trades(ticks: DataFrame) -> DataFrame:
    """Filter to valid ticks and deduplicate them.

    Rows that share a `seq` are exact duplicates, so a hash aggregate over whole rows removes them.
    """
    return ticks.filter(is_valid_tick()).select(*TRADE_COLUMNS).distinct()


def price_spikes(
    ticks: DataFrame,
    *,
    half_window: int = 10,
    factor: float = 4.0,
    max_block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Find trades priced more than `factor` times above or below the median of their neighbours.

    The neighbours are the instrument's `half_window` trades on either side. Trades with fewer than
    `half_window` neighbours in total are skipped.
    """
    offsets = {
        f"price_{i}": offset
        for i, offset in enumerate(range(-half_window, half_window + 1))
        if offset
    }

    def get_neighbour_prices(window: WindowSpec) -> dict[str, Column]:
        return {
            name: lead("price", offset).over(window) for name, offset in offsets.items()
        }

    def is_outlier(low: Column, high: Column) -> Column:
        return (col("price") > low * factor) | (col("price") < high / factor)

    bucketed = ticks.withColumn("block", floor_div(unix_millis("ts"), HOUR_MS))
    order_by = ["ts", "seq"]
    skewed_blocks = detect_skewed_blocks(bucketed, INSTRUMENT, max_block_rows)
    trades = deduplicate_in_blocks(
        bucketed.filter(is_valid_tick()),
        INSTRUMENT,
        order_by,
        ["seq"],
        crowded=skewed_blocks,
    )
    windowed = with_sliding_window(
        trades,
        INSTRUMENT,
        order_by,
        get_neighbour_prices,
        before=half_window,
        after=half_window,
    )
    # The median lies between the min and max, so prefiltering on those rules out nearly every trade without a sort.
    candidates = windowed.filter(is_outlier(least(*offsets), greatest(*offsets)))
    with_median = (
        with_computed(candidates, prices=f"array_compact(array({', '.join(offsets)}))")
        .filter(size("prices") >= half_window)
        .select(
            "seq", *INSTRUMENT, "price", array_median("prices").alias("median_price")
        )
    )
    return with_median.filter(is_outlier(col("median_price"), col("median_price")))


def with_last_closed_bar(
    ticks: DataFrame,
    bars: DataFrame,
    timeframe: Timeframe,
    *,
    max_block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """As-of join each trade to the latest `timeframe` bar closed by its timestamp. Expects current `bars`."""
    valid_bars = bars.filter(
        (col("timeframe") == timeframe.label) & (col("t") > 0) & is_positive_finite("c")
    )
    closes = valid_bars.select(
        *INSTRUMENT,
        (col("t") + timeframe.width_ms).alias("at"),
        col("t").alias("bar_t"),
        col("c").alias("bar_c"),
    )
    hour = floor_div("at", HOUR_MS)
    bucketed = ticks.withColumn("at", unix_millis("ts")).withColumn("block", hour)
    trades = bucketed.filter(is_valid_tick()).select(
        "seq", *INSTRUMENT, "price", "at", "block"
    )
    skewed_blocks = detect_skewed_blocks(bucketed, INSTRUMENT, max_block_rows)
    joined = asof_join(
        trades,
        closes.withColumn("block", hour),
        INSTRUMENT,
        "at",
        "seq",
        crowded=skewed_blocks,
    )
    return joined.drop("at").withColumn("price_ratio", col("price") / col("bar_c"))


def trade_quantiles(trades: DataFrame, *, rank_error: float = 0.001) -> DataFrame:
    """Estimate the median price and the 50th, 90th and 99th size percentiles per instrument and day.

    The estimates come from quantile sketches that are built map-side and merged. Each is an observed value whose
    rank is off by at most `rank_error` times the number of trades.
    """
    accuracy = round(1 / rank_error)
    percentiles = (50, 90, 99)
    size_quantiles = percentile_approx(
        "size", [percentile / 100 for percentile in percentiles], accuracy
    )
    return trades.groupBy(*INSTRUMENT, trade_day()).agg(
        count("*").alias("trades"),
        percentile_approx("price", 0.5, accuracy).alias("price_p50"),
        *(
            size_quantiles[i].alias(f"size_p{percentile}")
            for i, percentile in enumerate(percentiles)
        ),
    )


def busiest_instruments(trades: DataFrame, *, min_percent: float = 1) -> DataFrame:
    """Return the instruments that account for at least `min_percent` of a day's trades.

    Counts are exact: map-side aggregation already leaves one row per instrument and day, so a heavy-hitter
    sketch would offer no further savings.
    """
    counts = trades.groupBy(trade_day(), *INSTRUMENT).agg(count("*").alias("trades"))
    totals = counts.groupBy("day").agg(F.sum("trades").alias("day_trades"))
    return counts.join(totals, "day").filter(
        col("trades") * 100 >= col("day_trades") * min_percent
    )
