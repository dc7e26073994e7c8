"""Portfolio backtests that select instruments by their cross-sectional rank within a market."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    lag,
    lit,
    max_by,
    product,
    trunc,
    try_divide,
    unix_date,
)

from marketbars.operators.blocks import with_row_positions
from marketbars.operators.ordered import cumulative_frame
from marketbars.schemas import INSTRUMENT, MARKET


def momentum_holdings(
    adjusted: DataFrame, *, lookback_weeks: int = 4, num_portfolios: int = 5
) -> DataFrame:
    """Assign each instrument to a 1-based momentum `portfolio` for each `week`, with its `growth` over that week.

    A market's instruments are ranked by descending growth over the `lookback_weeks` ending the previous week, then
    bucketed into equal-sized portfolios. To avoid look-ahead bias, the assignment does not even depend on whether an
    instrument still trades in the holding week: one with no close that week has a growth of 1. Weeks are identified by
    their Monday, and weeks with no close in the entire market are omitted.
    """
    if min(lookback_weeks, num_portfolios) < 1:
        raise ValueError("at least one week and one portfolio are required")
    weekly_window = Window.partitionBy("ticker", *MARKET).orderBy(unix_date("week"))

    def close_at_offset(weeks: int) -> Column:
        return F.max("close").over(weekly_window.rangeBetween(7 * weeks, 7 * weeks))

    last_close = max_by("adjusted_close", "day").alias("close")
    weekly = adjusted.groupBy(*INSTRUMENT, trunc("day", "week").alias("week")).agg(
        last_close
    )
    signals = weekly.select(
        *INSTRUMENT,
        date_add("week", 7).alias("held_in"),
        # Round so that floating-point error does not break ties.
        F.round(try_divide("close", close_at_offset(-lookback_weeks)), 9).alias(
            "momentum"
        ),
        coalesce(try_divide(close_at_offset(1), "close"), lit(1.0)).alias("growth"),
    )
    keys = [*MARKET, "week"]
    eligible = signals.filter("momentum IS NOT NULL").withColumnRenamed(
        "held_in", "week"
    )
    ranked = with_row_positions(
        eligible.join(weekly.select(keys).distinct(), keys),
        keys,
        [desc("momentum"), "ticker"],
    )
    return ranked.selectExpr(
        *INSTRUMENT,
        "week",
        f"int({num_portfolios:d} * place div total) + 1 AS portfolio",
        "growth",
    )


def portfolio_results(holdings: DataFrame) -> DataFrame:
    """Compute the `members` and `entered` counts, mean `growth` and `wealth` per market, week and portfolio.

    Wealth starts at 1 and is rebalanced to equal weights at the start of each week, with no transaction costs.
    """
    last_held = lag("week").over(
        Window.partitionBy("ticker", *MARKET, "portfolio").orderBy("week")
    )
    is_retained = datediff("week", last_held).eqNullSafe(7)
    grouped = holdings.withColumn("stayed", is_retained).groupBy(
        *MARKET, "week", "portfolio"
    )
    weekly_metrics = grouped.agg(
        count("*").alias("members"),
        count_if(~col("stayed")).alias("entered"),
        avg("growth").alias("growth"),
    )
    portfolio_window = cumulative_frame(
        Window.partitionBy(*MARKET, "portfolio").orderBy("week")
    )
    return weekly_metrics.withColumn("wealth", product("growth").over(portfolio_window))
