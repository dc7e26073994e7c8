"""Next-day forecasts of volume and absolute return.

Both are linear models pooled across all instruments. Features are drawn from each instrument's trailing means over
the last day, week, month and quarter (Corsi, 2009) and from the day of the week.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lag,
    lit,
    log,
    row_number,
)

from marketbars.models.storage import save_model
from marketbars.operators.daily import daily_window
from marketbars.schemas import INSTRUMENT
from marketbars.session import cached
from marketbars.sinks.tables import publish

# Prior days required to train on or forecast a day. The `usual` column is the trailing mean over those days.
MIN_HISTORY = 20
_HORIZONS = (1, 2, 5, 10, 60)
_RIDGE = 1e-5


@dataclass(frozen=True)
class ForecastDataset:
    """One row per instrument and day with the `target`, its trailing mean (`usual`) and lookahead-free `features`.

    The model predicts the target's deviation from its trailing mean. `baseline` is the naive forecast it is
    evaluated against, and `floor` is the target's lower bound.
    """

    rows: DataFrame
    target: str
    baseline: Column
    floor: float = 0.0


def build_volume_dataset(closes: DataFrame) -> ForecastDataset:
    """Build the dataset for daily log volume, using the previous day's value as the baseline."""
    volumes = closes.filter("v > 0").withColumn("log_volume", log("v"))
    weekday = F.weekday("day")
    # Trailing means mix high- and low-volume days of the week, so encode both the weekday and the recent weekend share.
    calendar_features = [
        (weekday == day_index).cast("double") for day_index in range(1, 7)
    ]
    is_weekend = (weekday >= 5).cast("double")
    calendar_features += [
        _trailing_mean(is_weekend, num_days) for num_days in (1, 2, 5, MIN_HISTORY)
    ]
    return ForecastDataset(
        _with_features(volumes, "log_volume", calendar_features),
        "log_volume",
        col("previous"),
    )


def build_volatility_dataset(returns: DataFrame, cutoff: date) -> ForecastDataset:
    """Build the dataset for daily absolute returns, using their global mean before `cutoff` as the baseline."""
    abs_returns = returns.withColumn("move", F.abs("log_return"))
    (global_mean,) = abs_returns.filter(col("day") < cutoff).agg(avg("move")).first()
    extra_features = [_trailing_mean(col("move"), MIN_HISTORY)]
    return ForecastDataset(
        _with_features(abs_returns, "move", extra_features),
        "move",
        lit(global_mean).cast("double"),
    )


def backtest(dataset: ForecastDataset, cutoff: date, output_dir: str) -> DataFrame:
    """Train on the days before `cutoff`, and forecast each day from `cutoff` onward with the saved model.

    Writes the `model`, the `forecasts` and the forecast and baseline `errors` to `output_dir`. Without training
    data, the forecast falls back to the trailing mean.
    """
    target = col(dataset.target)
    rolling_mean = col("usual")
    with cached(dataset.rows) as rows:
        training = rows.filter(col("day") < cutoff).withColumn(
            "label", target - rolling_mean
        )
        scored = rows.filter(col("day") >= cutoff)
        if training.isEmpty():
            scored = scored.withColumn("prediction", lit(0.0))
        else:
            model_path = save_model(
                LinearRegression(solver="normal", regParam=_RIDGE).fit(training),
                output_dir,
            )
            scored = LinearRegressionModel.load(model_path).transform(scored)
        forecast = greatest(rolling_mean + col("prediction"), lit(dataset.floor))
        forecasts = publish(
            scored.select(
                *INSTRUMENT,
                "day",
                target,
                forecast.alias("forecast"),
                dataset.baseline.alias("baseline"),
            ),
            f"{output_dir}/forecasts",
        )
    errors = (
        avg((col(name) - target) ** 2).alias(f"{name}_mse")
        for name in ("forecast", "baseline")
    )
    publish(
        forecasts.agg(count("*").alias("forecasts"), *errors),
        f"{output_dir}/errors",
        file_format="json",
    )
    return forecasts.drop("baseline")


def _trailing_mean(value: Column, num_days: int) -> Column:
    return avg(value).over(daily_window().rowsBetween(-num_days, -1))


def _with_features(
    daily: DataFrame, target: str, extra_features: list[Column]
) -> DataFrame:
    value = col(target)
    rolling_mean = _trailing_mean(value, MIN_HISTORY)
    features = [
        _trailing_mean(value, horizon) - rolling_mean for horizon in _HORIZONS
    ] + extra_features
    feature_rows = daily.select(
        *INSTRUMENT,
        "day",
        value,
        row_number().over(daily_window()).alias("day_no"),
        lag(value).over(daily_window()).alias("previous"),
        rolling_mean.alias("usual"),
        array(*features).alias("features"),
    )
    return feature_rows.filter(col("day_no") > MIN_HISTORY).withColumn(
        "features", array_to_vector("features")
    )
