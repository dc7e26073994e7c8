"""Daily closes and returns, and the screens built on them.

`daily_closes` returns one row per instrument and day. Downstream row counts per instrument are therefore bounded by
the number of days, so windows partitioned by instrument are safe regardless of skew in the stored table.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    collect_list,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    log,
    max_by,
    min_by,
    pmod,
    product,
    regr_slope,
    row_number,
    size,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)

from marketbars.functions.days import day_of
from marketbars.functions.numbers import array_median, is_positive_finite
from marketbars.functions.timeframes import ONE_DAY
from marketbars.operators.ordered import latest, cumulative_frame, top_n_per_key
from marketbars.operators.splits import with_later_splits
from marketbars.schemas import INSTRUMENT, MARKET, VERSION
from marketbars.session import checkpoint

# An absolute log return above this threshold is treated as a split or a bad print rather than a market move.
MAX_LOG_RETURN = 0.2
# Minimum number of returns needed for a meaningful comparison between instruments.
MIN_RETURNS = 30


def daily_window() -> WindowSpec:
    """Return a window partitioned by instrument and ordered by day."""
    return Window.partitionBy("ticker", *MARKET).orderBy("day")


def daily_bars(stored_bars: DataFrame) -> DataFrame:
    """Return the latest daily bar for each instrument and UTC `day`, including invalid bars."""
    daily = stored_bars.filter(col("timeframe") == ONE_DAY.label).withColumn(
        "day", day_of("t")
    )
    return latest(daily, ["ticker", "day", *MARKET], VERSION)


def daily_closes(stored_bars: DataFrame) -> DataFrame:
    """Return the `daily_bars` that have a positive timestamp and a positive, finite close."""
    return (
        daily_bars(stored_bars)
        .filter((col("t") > 0) & is_positive_finite("c"))
        .drop("timeframe", "t", *VERSION)
    )


def log_returns(closes: DataFrame) -> DataFrame:
    """Add close-to-close `growth` and its logarithm `log_return`, keeping only days within `MAX_LOG_RETURN`."""
    with_growth = closes.withColumn(
        "growth", col("c") / F.lag("c").over(daily_window())
    )
    return with_growth.withColumn("log_return", log("growth")).filter(
        F.abs("log_return") <= MAX_LOG_RETURN
    )


def adjusted_returns(closes: DataFrame, splits: DataFrame, today: date) -> DataFrame:
    """Return split-adjusted closes with their growth since the instrument's previous close, regardless of gaps."""
    adjusted = with_later_splits(closes, col("day"), splits, today).select(
        *INSTRUMENT, "day", try_divide("c", "factor").alias("adjusted_close")
    )
    return adjusted.withColumns(
        {
            "previous_day": F.lag("day").over(daily_window()),
            "growth": try_divide(
                "adjusted_close", F.lag("adjusted_close").over(daily_window())
            ),
        }
    )


def audit_splits(closes: DataFrame, splits: DataFrame, today: date) -> DataFrame:
    """Return the days on which splits took effect, with their combined `ratio`, or the adjusted close jumps.

    The `status` of a split is `confirmed` if the adjusted prices have no jump, `not_in_prices` if the raw prices have
    none, and `mismatch` otherwise. A jump without a split is a `spike` if it is offset by a jump on the instrument's
    previous or next day, and `unexplained` otherwise.
    """

    def lag(name: str, offset: int = 1) -> Column:
        return F.lag(name, offset).over(daily_window())

    def is_jump(growth: Column) -> Column:
        return (F.abs(log(growth)) > MAX_LOG_RETURN) | (growth == 0)

    growth = col("growth")
    has_split = col("ratio").isNotNull()
    reversals = [
        is_jump(col(name)) & ~is_jump(col(name) * growth)
        for name in ("growth_before", "growth_after")
    ]
    status = (
        when(has_split & ~is_jump(growth), "confirmed")
        .when(has_split & ~is_jump(col("raw_growth")), "not_in_prices")
        .when(has_split, "mismatch")
        .when(reversals[0] | reversals[1], "spike")
        .otherwise("unexplained")
    )
    adjusted = with_later_splits(closes, col("day"), splits, today).withColumn(
        "close", try_divide("c", "factor")
    )
    changes = adjusted.select(
        *INSTRUMENT,
        "day",
        lag("day").alias("previous_day"),
        when(
            lag("split_count") > col("split_count"), try_divide(lag("factor"), "factor")
        ).alias("ratio"),
        (col("c") / lag("c")).alias("raw_growth"),
        try_divide("close", lag("close")).alias("growth"),
    )
    with_adjacent_growth = changes.withColumns(
        {"growth_before": lag("growth"), "growth_after": lag("growth", -1)}
    )
    return with_adjacent_growth.filter(has_split | is_jump(growth)).select(
        *changes.columns, status.alias("status")
    )


def drawdowns(adjusted: DataFrame) -> DataFrame:
    """Return each instrument's total growth and its lowest and latest ratio of close to running peak."""
    close = col("adjusted_close")
    ratios = adjusted.withColumn(
        "ratio", try_divide(close, F.max(close).over(cumulative_frame(daily_window())))
    )
    return ratios.groupBy(*INSTRUMENT).agg(
        F.count("*").alias("days"),
        try_divide(max_by(close, "day"), min_by(close, "day")).alias("total_growth"),
        F.min("ratio").alias("worst_ratio"),
        max_by("ratio", "day").alias("last_ratio"),
    )


def trend_backtests(
    adjusted: DataFrame, rules: Sequence[tuple[int, int]], *, trade_cost: float = 0.001
) -> DataFrame:
    """Backtest a moving average crossover strategy for each instrument and `(fast, slow)` rule.

    The instrument is held while its fast average is above its slow average. Each close sets the next day's position,
    which avoids look-ahead bias. Every position change is a trade that costs `trade_cost` as a fraction of wealth.
    `wealth` starts at 1, and `worst_ratio` is its lowest ratio to its running peak. Instruments with fewer than `slow`
    days are omitted. All rules share one shuffle by instrument.
    """
    rounding_margin = 1 + 1e-9
    day_no = row_number().over(daily_window())

    def moving_average(days: int) -> Column:
        return avg("adjusted_close").over(daily_window().rowsBetween(1 - days, 0))

    def signal(fast: int, slow: int) -> Column:
        is_held = (col("day_no") >= slow) & (
            col(f"mean_{fast}") > col(f"mean_{slow}") * rounding_margin
        )
        return struct(
            lit(fast).alias("fast"),
            lit(slow).alias("slow"),
            is_held.eqNullSafe(True).alias("held"),
        )

    moving_averages = {
        f"mean_{days}": moving_average(days) for rule in rules for days in rule
    }
    window = Window.partitionBy("ticker", *MARKET, "fast", "slow").orderBy("day")
    traded = col("held") != col("was_held")
    growth = when(col("was_held"), col("growth")).otherwise(1.0) * when(
        traded, 1 - trade_cost
    ).otherwise(1.0)
    return (
        adjusted.withColumns({"day_no": day_no, **moving_averages})
        .select(
            *INSTRUMENT,
            "day",
            "growth",
            inline(array(*(signal(*rule) for rule in dict.fromkeys(rules)))),
        )
        .withColumn("was_held", F.lag("held", default=False).over(window))
        .withColumn("wealth", product(growth).over(cumulative_frame(window)))
        .withColumn(
            "ratio",
            col("wealth")
            / greatest(F.max("wealth").over(cumulative_frame(window)), lit(1.0)),
        )
        .groupBy(*INSTRUMENT, "fast", "slow")
        .agg(
            F.count("*").alias("days"),
            count_if(traded).alias("trades"),
            count_if("was_held").alias("days_held"),
            max_by("wealth", "day").alias("wealth"),
            F.min("ratio").alias("worst_ratio"),
        )
        .filter("days >= slow")
        .drop("days")
    )


def top_movers(closes: DataFrame, *, count: int = 10) -> DataFrame:
    """Return each day's top open-to-close gainers (`up`) and losers (`down`) per source and asset class."""
    growth = col("growth")
    movers = (
        closes.filter(is_positive_finite("o"))
        .withColumn("growth", try_divide("c", "o"))
        .filter(growth != 1)
        .withColumn("side", when(growth > 1, "up").otherwise("down"))
    )
    keys = [*MARKET, "day", "side"]
    largest_move_first = when(growth > 1, -growth).otherwise(growth)
    return top_n_per_key(movers, keys, [largest_move_first, "ticker"], count).select(
        *keys, "rank", "ticker", growth
    )


def unusual_volume(
    closes: DataFrame, *, days: int = 20, min_ratio: float = 3.0
) -> DataFrame:
    """Return days with at least `min_ratio` times the median volume of the instrument's previous `days` traded days."""
    trailing_volumes = collect_list("v").over(daily_window().rowsBetween(-days, -1))
    with_baseline = (
        closes.filter("v > 0")
        .withColumn("before", trailing_volumes)
        .filter(size("before") == days)
        .select(*INSTRUMENT, "day", "v", array_median("before").alias("usual_v"))
    )
    outliers = with_baseline.filter(col("v") >= col("usual_v") * min_ratio)
    return outliers.withColumn("relative_volume", col("v") / col("usual_v"))


def market_betas(returns: DataFrame) -> DataFrame:
    """Compute each instrument's volatility and its beta against the mean return of its source and asset class."""
    market_returns = returns.groupBy(*MARKET, "day").agg(
        avg("log_return").alias("market_return")
    )
    has_variance = F.max("market_return") > F.min("market_return")
    return (
        returns.join(market_returns, [*MARKET, "day"])
        .groupBy(*INSTRUMENT)
        .agg(
            F.count("*").alias("days"),
            stddev_samp("log_return").alias("volatility"),
            when(has_variance, regr_slope("log_return", "market_return")).alias("beta"),
        )
        .filter(col("days") >= MIN_RETURNS)
    )


def index_levels(
    members: DataFrame,
    returns: DataFrame,
    *,
    base: float = 100.0,
    returns_per_task: int = 1_000_000,
) -> DataFrame:
    """Compute equal-weight index levels with daily counts of advancers and decliners.

    `members` lists instruments; its other columns identify the index that each belongs to.

    The join fans out each member to one row per day, which size-based partitioning does not account for. Each member's
    history is therefore shuffled as a single row of arrays, with one task per `returns_per_task` exploded rows.
    If any index exceeds that limit, the indices are first pre-aggregated on a salted key.
    """
    index_keys = [name for name in members.columns if name not in INSTRUMENT]
    fields = ("day", "growth", "rose", "fell")
    history = expr(
        "collect_list(struct(day, growth, log_return > 0 AS rose, log_return < 0 AS fell)) AS history"
    )
    packed = (
        returns.groupBy(*INSTRUMENT)
        .agg(history)
        .select(*INSTRUMENT, *(f"history.{name}" for name in fields))
    )
    members, histories = checkpoint(members), checkpoint(
        packed.withColumn("_days", size("day"))
    )

    sizes = (
        members.join(histories, INSTRUMENT)
        .groupBy(*index_keys)
        .agg(F.sum("_days").alias("_days"))
    )
    min_tasks, num_salts = (
        math.ceil((n or 0) / returns_per_task)
        for n in sizes.agg(F.sum("_days"), F.max("_days")).first()
    )
    parallelism = members.sparkSession.sparkContext.defaultParallelism
    # A task can hold several times as many returns while they are packed into arrays.
    tasks = max(min_tasks, parallelism)
    join_tasks = max(min_tasks // 4, parallelism)
    joined = members.repartition(join_tasks, *INSTRUMENT).join(
        histories.repartition(join_tasks, *INSTRUMENT), INSTRUMENT
    )

    def sum_by_day(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        sum_cols = ("members", "advancers", "decliners", "growth")
        return df.groupBy(*keys, "day").agg(
            *(F.sum(name).alias(name) for name in sum_cols)
        )

    def explode_and_sum(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        exploded = df.repartition(tasks, *keys).select(
            *keys, inline(arrays_zip(*fields))
        )
        counts = {
            "members": lit(1),
            "advancers": col("rose").cast("int"),
            "decliners": col("fell").cast("int"),
        }
        return sum_by_day(exploded.withColumns(counts), keys)

    if num_salts > 1:
        salted = joined.withColumn(
            "_share", pmod(xxhash64(*INSTRUMENT), lit(num_salts))
        )
        totals = sum_by_day(
            explode_and_sum(salted, [*index_keys, "_share"]).repartition(
                tasks, *index_keys
            ),
            index_keys,
        )
    else:
        totals = explode_and_sum(joined, index_keys)
    level = (
        product(col("growth") / col("members")).over(
            cumulative_frame(Window.partitionBy(*index_keys).orderBy("day"))
        )
        * base
    )
    return totals.withColumn("level", level).drop("growth")
