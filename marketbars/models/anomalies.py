"""Anomaly detection for bars that pass the validation rules but are outliers for their asset class and timeframe.

The features are ratios that do not depend on an instrument's price or size. The model is each ratio's median and
spread per asset class and timeframe, both of which are robust to outliers.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    struct,
    try_divide,
)

from marketbars.functions.numbers import array_median
from marketbars.operators.bars import current_bars_in_blocks
from marketbars.operators.blocks import with_sliding_window
from marketbars.operators.joins import join_on_coarse_keys
from marketbars.operators.quality import bar_rule_violations
from marketbars.schemas import SERIES

PEER_GROUP_KEYS = ["asset_class", "timeframe"]
FEATURES = ("body", "range", "spike", "volume", "trade_size")
ANOMALY_THRESHOLD = 6.0

_WINDOW_RADIUS = 3
# Distance between the 5th and 95th percentiles of a normal distribution, in standard deviations.
_NORMAL_90_PERCENT = 3.29
_MIN_SPREAD = 1e-4


def extract_bar_features(stored_bars: DataFrame) -> DataFrame:
    """Compute log-ratio features for the current bars that pass all validation rules.

    `body` is close over open and `range` is high over low. `spike`, `volume` and `trade_size` compare the close,
    volume and volume per trade with their rolling median over the bar and three bars on either side. A persistent
    level shift, such as after a split, leaves those at 0.
    """
    log_values = {
        "spike": log("c"),
        "volume": log1p("v"),
        "trade_size": log(try_divide("v", "n")),
    }
    log_bars = (
        current_bars_in_blocks(stored_bars)
        .filter(bar_rule_violations() == "")
        .select(
            *SERIES,
            "block",
            "t",
            (log("c") - log("o")).alias("body"),
            (log("h") - log("l")).alias("range"),
            *(value.alias(name) for name, value in log_values.items()),
        )
    )

    def collect_window(window: WindowSpec) -> dict[str, Column]:
        return {
            f"{name}s": collect_list(name).over(
                window.rowsBetween(-_WINDOW_RADIUS, _WINDOW_RADIUS)
            )
            for name in log_values
        }

    windowed = with_sliding_window(
        log_bars,
        SERIES,
        ["t"],
        collect_window,
        before=_WINDOW_RADIUS,
        after=_WINDOW_RADIUS,
    )
    deviations = {name: col(name) - array_median(f"{name}s") for name in log_values}
    return windowed.withColumns(deviations).select(*SERIES, "t", *FEATURES)


def fit_feature_stats(features: DataFrame) -> DataFrame:
    """Estimate each feature's `NAME_centre` and `NAME_spread` per asset class and timeframe with mergeable sketches."""
    aggregations = []
    for name in FEATURES:
        quantiles = percentile_approx(name, [0.05, 0.5, 0.95], 1000)
        spread = greatest(
            (quantiles[2] - quantiles[0]) / _NORMAL_90_PERCENT, lit(_MIN_SPREAD)
        )
        aggregations += [
            quantiles[1].alias(f"{name}_centre"),
            spread.alias(f"{name}_spread"),
        ]
    return features.groupBy(*PEER_GROUP_KEYS).agg(
        count("*").alias("bars"), *aggregations
    )


def score_bars(
    features: DataFrame, stats: DataFrame, min_score: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each bar's largest absolute robust z-score as `score`, and the corresponding feature as `cause`.

    Scores are comparable across asset classes and timeframes, so they can be used to rank bars. Bars scoring at
    least `min_score` are flagged as `suspicious`.
    """
    z_scores = (
        struct(
            (F.abs(col(name) - col(f"{name}_centre")) / col(f"{name}_spread")).alias(
                "score"
            ),
            lit(name).alias("cause"),
        )
        for name in FEATURES
    )
    scored = join_on_coarse_keys(features, stats, PEER_GROUP_KEYS).withColumn(
        "strangest", greatest(*z_scores)
    )
    return scored.select(*SERIES, "t", "strangest.*").withColumn(
        "suspicious", col("score") >= min_score
    )
