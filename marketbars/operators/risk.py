"""Daily risk and liquidity measures computed from intraday returns."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag, log

from marketbars.functions.days import day_of
from marketbars.functions.timeframes import has_valid_label
from marketbars.operators.bars import current_bars
from marketbars.operators.quality import bar_rule_violations
from marketbars.schemas import MARKET, SERIES


def realized_measures(stored_bars: DataFrame) -> DataFrame:
    """Compute realized measures from current, valid bars per minute series and UTC day with at least two log returns.

    `realized_variance` sums the squared returns, and `downside_variance` the squared negative returns.
    `bipower_variation` is a jump-robust variance estimate based on products of adjacent returns
    (Barndorff-Nielsen and Shephard, 2004). `illiquidity` is the mean absolute return per unit of `traded_value`
    (Amihud, 2002). Valid bars are aligned to their timeframe, so a day has at most 1,440 of them.
    """
    minute_bars = stored_bars.filter(
        col("timeframe").endswith("min") & has_valid_label()
    )
    valid_bars = (
        current_bars(minute_bars)
        .filter(bar_rule_violations() == "")
        .withColumn("day", day_of("t"))
    )
    day_window = Window.partitionBy("ticker", "timeframe", "day", *MARKET).orderBy("t")
    returns = valid_bars.withColumn("r", log(col("c") / lag("c").over(day_window)))
    agg_exprs = (
        "count(r) AS returns",
        "sum(r * r) AS realized_variance",
        "sum(IF(r < 0, r * r, 0)) AS downside_variance",
        f"sum(abs(r * r_before)) * {math.pi / 2}D AS bipower_variation",
        "sum(c * v) AS traded_value",
        "avg(try_divide(abs(r), c * v)) AS illiquidity",
    )
    returns_with_lag = returns.withColumn("r_before", lag("r").over(day_window))
    return (
        returns_with_lag.groupBy(*SERIES, "day")
        .agg(*map(expr, agg_exprs))
        .filter("returns >= 2")
    )
