"""Operators on the stored bar table: version resolution, restatement detection and series filtering."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    explode,
    expr,
    floor,
    getbit,
    lag,
    lead,
    lit,
    rank,
    sequence,
    struct,
    trunc,
    when,
)

from marketbars.functions.days import HOUR_MS, day_of, end_ms, start_ms
from marketbars.functions.numbers import is_positive_finite, null_if_zero
from marketbars.functions.text import join_matching_names
from marketbars.functions.timeframes import Timeframe, label_grid_ms
from marketbars.operators.blocks import (
    MAX_BLOCK_ROWS,
    block_offsets,
    detect_skewed_blocks,
    deduplicate_in_blocks,
)
from marketbars.operators.ordered import MAX_MAP_SIDE_COUNT, latest, top_n_per_key
from marketbars.operators.ranges import monthly_day_masks
from marketbars.schemas import BAR, BAR_KEY, INSTRUMENT, MARKET, PRICES, SERIES, VERSION

# Width, in bar intervals, of the blocks that partition a series for window operations.
BLOCK_BARS = 4096
# Maximum number of tickers to push down to the scan as a filter.
MAX_PUSHED_TICKERS = 100


def has_valid_prices() -> Column:
    """Check that open, high, low and close are all positive and finite."""
    return is_positive_finite(*PRICES)


def is_valid_bar() -> Column:
    """Check that a bar has a positive timestamp, valid prices and a non-negative volume."""
    return expr("t > 0 AND v >= 0") & has_valid_prices()


def series_block() -> Column:
    """Return a bar's block index within its series. Timeframes without a grid use the hourly block width."""
    width = coalesce(label_grid_ms(), lit(HOUR_MS)) * BLOCK_BARS
    # Non-nullable, so a join on it infers no null filter that would prevent shuffle reuse between branches.
    return coalesce(floor(F.col("t") / width), lit(0))


def nullify_optional_zeros(bars: DataFrame) -> DataFrame:
    """Replace a zero VWAP or trade count with null."""
    return bars.withColumns({name: null_if_zero(name) for name in ("vw", "n")})


def with_defaults(bars: DataFrame) -> DataFrame:
    """Apply defaults to decoded bars: null required values become 0, and zero optional values become null."""
    required = {name: expr(f"coalesce({name}, 0)") for name in ("t", *PRICES, "v")}
    return nullify_optional_zeros(bars.withColumns(required))


def current_bars(stored: DataFrame, timeframe: Timeframe | None = None) -> DataFrame:
    """Return the latest row per series and timestamp, valid or not, optionally filtered to one timeframe."""
    if timeframe is not None:
        stored = stored.filter(F.col("timeframe") == timeframe.label)
    return latest(stored, BAR_KEY, VERSION)


def current_bars_in_blocks(
    stored: DataFrame, max_block_rows: int = MAX_BLOCK_ROWS
) -> DataFrame:
    """Return the current bars with a `block` column that splits each series into task-sized window partitions."""
    with_block = stored.withColumn("block", series_block())
    return deduplicate_in_blocks(
        with_block,
        SERIES,
        ["t"],
        VERSION,
        crowded=detect_skewed_blocks(with_block, SERIES, max_block_rows),
    )


def merge_runs(stored: DataFrame) -> DataFrame:
    """Return the current bars, each with the number of runs that wrote a version of it."""
    bar_window = Window.partitionBy(*BAR_KEY)
    with_counts = _deduplicate_per_run(stored).withColumns(
        {
            "versions": count("*").over(bar_window),
            "last_run_id": F.max("run_id").over(bar_window),
        }
    )
    return with_counts.filter(F.col("run_id") == F.col("last_run_id")).select(
        *SERIES, *BAR, "run_id", "versions"
    )


def find_restatements(stored: DataFrame) -> DataFrame:
    """Return bar versions that differ from the previous run's version, with the names of the changed columns."""
    value_cols = BAR[1:]
    run_window = Window.partitionBy(*BAR_KEY).orderBy("run_id")
    lagged = _deduplicate_per_run(stored).withColumn(
        "old", lag(struct("run_id", *value_cols)).over(run_window)
    )
    old = F.col("old")
    changed = join_matching_names(
        {
            col: expr(f"coalesce({col}, 0) != coalesce(old.{col}, 0)")
            for col in value_cols
        }
    )
    return lagged.filter(old.isNotNull() & (changed != "")).select(
        *SERIES,
        "t",
        "run_id",
        old["run_id"].alias("previous_run_id"),
        changed.alias("changed"),
        old["c"].alias("old_c"),
        F.col("c").alias("new_c"),
        old["v"].alias("old_v"),
        F.col("v").alias("new_v"),
    )


def diff_bars(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two snapshots of current bars: one row per bar whose `change` is `added`, `removed` or `restated`.

    Each row has the new values and `run_id`, plus the previous ones prefixed with `old_`. For restated bars, `changed`
    lists the columns that differ. Bars rewritten by another run with identical values are omitted.
    """
    value_cols, fields = BAR[1:], [*BAR[1:], "run_id"]
    before, after = (
        bars.select(*BAR_KEY, struct(*fields).alias(n))
        for n, bars in (("old", old), ("new", new))
    )
    change_type = expr(
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'restated' END"
    )
    changed = join_matching_names(
        {name: expr(f"old.{name} IS DISTINCT FROM new.{name}") for name in value_cols}
    )
    joined = before.join(after, list(BAR_KEY), "full").select(
        *SERIES,
        "t",
        change_type.alias("change"),
        when(change_type == "restated", changed).alias("changed"),
        "new.*",
        *(F.col(f"old.{name}").alias(f"old_{name}") for name in fields),
    )
    return joined.filter("changed IS DISTINCT FROM ''")


def bars_in_ranges(bars: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the bars whose day falls in at least one inclusive range (`from_day`, `to_day`) of their series.

    A series' ranges are merged into one bitmask of requested days per month, so overlapping ranges cause no join
    fan-out. The overall time bounds, and the tickers if there are few, are pushed down to the scan so that Parquet
    can skip row groups. If `bars` has the bar table's `month` column, the join also prunes partitions.
    """
    valid_ranges = ranges.filter("from_day <= to_day AND ticker IS NOT NULL")
    spans = valid_ranges.rollup("ticker").agg(
        F.min(start_ms("from_day")), F.max(end_ms("to_day"))
    )
    # The rollup's grand total row has a null ticker and sorts first.
    (_, first_t, last_t), *ticker_spans = spans.orderBy("ticker").take(
        MAX_PUSHED_TICKERS + 2
    ) or [(None, None, None)]
    candidates = bars.filter(F.col("t").between(first_t, last_t))
    if len(ticker_spans) <= MAX_PUSHED_TICKERS:
        candidates = candidates.filter(
            F.col("ticker").isin([span.ticker for span in ticker_spans])
        )

    # A sort-merge join sorts fastest when the highest-cardinality key comes first.
    day = day_of("t")
    join_keys = [
        "ticker",
        "timeframe",
        *MARKET,
        "first_day",
        *{"month"}.intersection(bars.columns),
    ]
    matched = candidates.withColumn("first_day", trunc(day, "month")).join(
        monthly_day_masks(ranges), join_keys
    )
    return matched.filter(getbit("wanted", F.day(day)) == 1).select(*bars.columns)


def earliest_bars(stored: DataFrame, limit: int = 50_000) -> DataFrame:
    """Return the first `limit` current bars of each series, with their `position` and a `truncated` flag.

    A small limit is applied on the map side. For a larger one, per-block counts identify the blocks that start within
    the limit, and only their bars are sorted.
    """
    if limit < 1:
        raise ValueError(f"limit must be at least 1, not {limit}")
    if limit < MAX_MAP_SIDE_COUNT:
        top_n = top_n_per_key(current_bars(stored), SERIES, ["t"], limit + 1)
        ranked = top_n.withColumn("total", count("*").over(Window.partitionBy(*SERIES)))
    else:
        keys = [*SERIES, "block"]
        with_block = stored.withColumn("block", series_block())
        offsets = block_offsets(
            with_block.select(*keys, "t").distinct(), SERIES, ["block"], lit(True)
        )
        pruned = current_bars(
            with_block.join(offsets.filter(F.col("offset") < limit), keys)
        )
        ranked = pruned.withColumn(
            "rank",
            F.col("offset") + rank().over(Window.partitionBy(*keys).orderBy("t")),
        )
    return ranked.filter(F.col("rank") <= limit).select(
        *SERIES,
        *BAR,
        F.col("rank").cast("int").alias("position"),
        (F.col("total") > limit).alias("truncated"),
    )


def fill_gaps(stored: DataFrame, timeframe: Timeframe) -> DataFrame:
    """Forward-fill the empty buckets of an intraday series with the previous close and zero volume.

    Gaps are filled between each day's first and last bar. Only grid-aligned bars are kept, which bounds rows per day.
    """
    width, t = timeframe.width_ms, F.col("t")
    valid = current_bars(stored, timeframe).filter(
        (t > 0) & (t % width == 0) & is_positive_finite("c")
    )
    next_t = lead("t").over(Window.partitionBy(*INSTRUMENT, day_of("t")).orderBy("t"))
    slots = valid.withColumn("until", coalesce(next_t - width, t)).withColumn(
        "slot", explode(sequence("t", "until", lit(width)))
    )
    is_filled = F.col("slot") != t
    return slots.select(
        *INSTRUMENT,
        F.col("slot").alias("t"),
        *(
            when(is_filled, F.col("c")).otherwise(F.col(name)).alias(name)
            for name in PRICES
        ),
        when(is_filled, 0).otherwise(F.col("v")).alias("v"),
        is_filled.alias("filled"),
    )


def _deduplicate_per_run(stored: DataFrame) -> DataFrame:
    """Keep the last row that each run wrote for a bar, leaving at most one row per bar and run."""
    return latest(stored, [*BAR_KEY, "run_id"], ["row_no"])
