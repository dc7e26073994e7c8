"""Jobs that train, save and apply models."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from marketbars.functions.timeframes import FIVE_MINUTES
from marketbars.models import anomalies, factors, failures, forecasts, profiles, regimes
from marketbars.queries import inputs
from marketbars.session import cached, resolve_output_folder
from marketbars.sinks.tables import publish, publish_tables
from marketbars.sources.tables import read_table

VOLUME_FORECAST_CUTOFF = date(2025, 10, 1)
FAILURE_PREDICTION_CUTOFF = date(2025, 10, 30)


def forecast_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = VOLUME_FORECAST_CUTOFF,
    out_dir: str | None = None,
) -> DataFrame:
    """Train a next-day volume model and generate forecasts per instrument from `cutoff` onward."""
    dataset = forecasts.build_volume_dataset(inputs.closes(spark, data_dir))
    return forecasts.backtest(dataset, cutoff, resolve_output_folder(spark, out_dir))


def forecast_volatility(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = VOLUME_FORECAST_CUTOFF,
    out_dir: str | None = None,
) -> DataFrame:
    """Train a next-day volatility model and generate forecasts per instrument from `cutoff` onward."""
    dataset = forecasts.build_volatility_dataset(
        inputs.returns(spark, data_dir), cutoff
    )
    return forecasts.backtest(dataset, cutoff, resolve_output_folder(spark, out_dir))


def predict_job_failures(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = FAILURE_PREDICTION_CUTOFF,
    out_dir: str | None = None,
) -> DataFrame:
    """Train a model to predict fetch job failures so that limited API quota goes first to jobs likely to succeed."""
    cutoff_ts = datetime.combine(cutoff, time(), UTC)
    return failures.backtest(
        read_table(spark, data_dir, "job_results"),
        cutoff_ts,
        resolve_output_folder(spark, out_dir),
    )


def cluster_volume_profiles(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Cluster instruments by hourly volume profile and write the `mean_profiles` table."""
    clustered_df = profiles.with_clusters(
        profiles.volume_profiles(inputs.current_bars(spark, data_dir, FIVE_MINUTES))
    )
    publish(
        profiles.mean_profiles(clustered_df),
        f"{resolve_output_folder(spark, out_dir)}/mean_profiles",
    )
    return clustered_df.drop("profile")


def return_factors(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Fit a three-factor model to daily returns and write each instrument's factor loadings to `loadings`."""
    factor_model = factors.fit_return_factors(inputs.returns(spark, data_dir))
    publish(factor_model.loadings, f"{resolve_output_folder(spark, out_dir)}/loadings")
    return factor_model.weights


def score_bar_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    min_score: float = anomalies.ANOMALY_THRESHOLD,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit baseline feature statistics per asset class and timeframe, and compute an anomaly score for each bar.

    Writes the statistics to `norms`, then writes and returns the `scores` of all bars that pass rule-based validation.
    """
    folder = resolve_output_folder(spark, out_dir)
    with cached(
        anomalies.extract_bar_features(inputs.stored_bars(spark, data_dir))
    ) as features_df:
        stats_df = publish(anomalies.fit_feature_stats(features_df), f"{folder}/norms")
        return publish(
            anomalies.score_bars(features_df, stats_df, min_score),
            f"{folder}/scores",
            split_by=["suspicious"],
        )


def detect_volatility_regimes(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Fit low- and high-volatility regimes per asset class from daily returns, and label each day.

    Writes the labelled days to `days` and each asset class's fitted parameters to `model`.
    """
    regime_tables = regimes.volatility_regimes(inputs.returns(spark, data_dir))
    return publish_tables(
        resolve_output_folder(spark, out_dir), **regime_tables._asdict()
    )["days"]
