"""Tests for model holdout accuracy, data leakage, and recovery of synthetic signals."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from marketbars.functions.timeframes import FIVE_MINUTES
from marketbars.models import anomalies, factors, failures, forecasts, profiles, regimes
from marketbars.operators.daily import daily_closes
from marketbars.queries import bars_sql, inputs, inputs_sql, learning
from marketbars.schemas import INSTRUMENT, INSTRUMENT_DDL, SERIES
from tests.support import DAY, assert_matches_sql, make_df, parse_utc, run_sql, values

RETURNS_DDL = f"{INSTRUMENT_DDL}, day date, log_return double"
HOLDOUT_FILTER = f"day >= DATE '2025-10-01' AND row_number() OVER (PARTITION BY {inputs_sql.INSTRUMENT} ORDER BY day) > 20"


def test_volume_forecast_beats_previous_day_baseline(spark, data_dir, out_dir):
    result = learning.forecast_volume(spark, data_dir, out_dir=out_dir)
    daily_sql = f"SELECT {inputs_sql.INSTRUMENT}, day, ln(v) AS log_volume FROM {inputs_sql.CLOSES} WHERE v > 0"
    assert_matches_sql(
        result.drop("forecast"), f"{daily_sql} QUALIFY {HOLDOUT_FILTER}", data_dir
    )
    errors = spark.read.json(f"{out_dir}/errors").first()
    assert values(result, "avg(pow(forecast - log_volume, 2))") == [
        pytest.approx(errors.forecast_mse)
    ]
    assert errors.forecast_mse <= 0.85 * errors.baseline_mse


def test_volatility_forecast_beats_global_mean_baseline(spark, data_dir, out_dir):
    result = learning.forecast_volatility(spark, data_dir, out_dir=out_dir)
    daily_sql = (
        f"SELECT {inputs_sql.INSTRUMENT}, day, abs(r) AS move FROM {inputs_sql.RETURNS}"
    )
    assert_matches_sql(
        result.where("forecast >= 0").drop("forecast"),
        f"{daily_sql} QUALIFY {HOLDOUT_FILTER}",
        data_dir,
    )
    errors = spark.read.json(f"{out_dir}/errors").first()
    assert errors.forecast_mse <= 0.9 * errors.baseline_mse


def test_forecast_has_no_lookahead_bias(spark, data_dir, out_dir):
    cutoff = date(2025, 10, 1)
    closes = inputs.closes(spark, data_dir)
    perturbed_closes = closes.withColumn(
        "v", when(col("day") >= cutoff, col("v") * 50).otherwise(col("v"))
    )
    backtests = (
        forecasts.backtest(forecasts.build_volume_dataset(df), cutoff, out_dir)
        for df in (closes, perturbed_closes)
    )
    original, perturbed = (
        values(result.where(col("day") == cutoff), "forecast") for result in backtests
    )
    assert original and perturbed == pytest.approx(original)


@pytest.mark.parametrize("cutoff", [date(1970, 1, 1), date(1970, 1, 26)])
def test_forecast_falls_back_to_typical_value_with_insufficient_training_data(
    spark, out_dir, cutoff
):
    closes = daily_closes(
        make_df(
            spark, "stored_bars", [{"t": day * DAY, "v": 100} for day in range(1, 30)]
        )
    )
    result = forecasts.backtest(forecasts.build_volume_dataset(closes), cutoff, out_dir)
    assert set(values(result, "round(exp(forecast))")) == {100}


def test_risk_scores_rank_hard_failures_higher(spark, data_dir, out_dir):
    risks = learning.predict_job_failures(spark, data_dir, out_dir=out_dir)
    holdout_sql = """
        SELECT DISTINCT result_id, NOT ok AND reason IS DISTINCT FROM 'no data' AS hard_failure
        FROM job_results WHERE finished_at >= TIMESTAMPTZ '2025-10-30 00:00:00+00'"""
    assert_matches_sql(
        risks.where("risk BETWEEN 0 AND 1").drop("risk"), holdout_sql, data_dir
    )
    positives, negatives = (
        np.array(values(risks.where(condition), "risk"))
        for condition in ("hard_failure", "NOT hard_failure")
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert auc >= 0.75
    assert spark.read.json(f"{out_dir}/quality").first().auc == pytest.approx(
        auc, abs=1e-3
    )


def test_risk_score_has_no_leakage_from_same_run(spark, out_dir):
    outcomes = [
        ("A", 1, True),
        ("B", 1, True),
        ("A", 2, True),
        ("B", 2, False),
        ("B", 2, False),
        ("NEW", 2, False),
    ]
    rows = [
        {
            "result_id": n,
            "ticker": ticker,
            "run_id": run,
            "ok": ok,
            "finished_at": parse_utc(f"2024-01-0{run}"),
        }
        for n, (ticker, run, ok) in enumerate(outcomes)
    ]
    scored = failures.backtest(
        make_df(spark, "job_results", rows), parse_utc("2024-01-02"), out_dir
    )
    risks = dict(values(scored, "result_id", "risk"))
    assert risks[2] == risks[3] == risks[4] and 0 <= risks[5] <= 1


def test_instruments_are_assigned_to_nearest_centroid(spark, data_dir, out_dir):
    clusters = (
        learning.cluster_volume_profiles(spark, data_dir, out_dir=out_dir)
        .toPandas()
        .set_index(INSTRUMENT)
    )
    hourly_sql = f"""
        SELECT {inputs_sql.INSTRUMENT}, hour(epoch_ms(t)) AS hour, v::DOUBLE AS v
        FROM {inputs_sql.CURRENT_BARS} WHERE timeframe = '5min' AND t > 0 AND v > 0"""
    volumes = (
        run_sql(hourly_sql, data_dir)
        .to_pandas()
        .pivot_table("v", INSTRUMENT, "hour", "sum", fill_value=0)
    )
    shares = volumes.div(volumes.sum(axis=1), axis=0).reindex(
        clusters.index, columns=range(24), fill_value=0
    )
    centroids = shares.groupby(clusters.cluster).mean()
    distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        len(clusters) == len(volumes)
        and (clusters.peak_hour == shares.idxmax(axis=1)).all()
    )
    assert (
        centroids.index[distances.argmin(axis=1)] == clusters.cluster
    ).mean() >= 0.95
    assert (
        distances.min(axis=1).sum()
        <= 0.6 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    )
    saved_profiles = values(
        spark.read.parquet(f"{out_dir}/mean_profiles"), "cluster", "profile"
    )
    np.testing.assert_allclose([profile for _, profile in saved_profiles], centroids)


def test_single_instrument_forms_one_cluster(spark):
    bars = make_df(spark, "stored_bars", [{"timeframe": FIVE_MINUTES.label, "t": DAY}])
    assert values(
        profiles.with_clusters(profiles.volume_profiles(bars)), "peak_hour", "cluster"
    ) == [(0, 0)]


def test_factor_fit_raises_when_not_converged(spark, data_dir):
    with pytest.raises(ArithmeticError):
        factors.fit_return_factors(inputs.returns(spark, data_dir), max_passes=2)


def test_factors_are_the_leading_singular_vectors(spark, data_dir):
    model = factors.fit_return_factors(inputs.returns(spark, data_dir))
    eligible_sql = f"FROM {inputs_sql.RETURNS} QUALIFY count(*) OVER (PARTITION BY {inputs_sql.INSTRUMENT}) >= 30"
    matrix = (
        run_sql(eligible_sql, data_dir)
        .to_pandas()
        .pivot_table("r", INSTRUMENT, "day", fill_value=0)
    )
    weights = model.weights.toPandas().pivot(
        index="day", columns="factor", values="weight"
    )
    np.testing.assert_allclose(weights.T @ weights, np.eye(3), atol=1e-9)
    np.testing.assert_allclose(
        ((matrix @ weights) ** 2).sum(), np.linalg.svd(matrix).S[:3] ** 2, rtol=1e-4
    )
    loadings = model.loadings.toPandas().pivot(
        index=INSTRUMENT, columns="factor", values="loading"
    )
    np.testing.assert_allclose(loadings.loc[matrix.index], matrix @ weights, atol=1e-12)


def test_scores_every_bar_and_flags_injected_anomalies_but_not_stock_splits(spark):
    rng = np.random.default_rng(0)
    closes = np.exp(rng.normal(0, 0.01, 500).cumsum())
    volumes = rng.integers(900, 1100, 500)
    closes[100] *= 10
    closes[300:] /= 4
    volumes[200] *= 1000
    rows = [
        {"t": (day + 1) * DAY, "v": int(volume), **dict.fromkeys("ohlc", close)}
        for day, (close, volume) in enumerate(zip(closes, volumes))
    ]
    features = anomalies.extract_bar_features(make_df(spark, "stored_bars", rows))
    scores = anomalies.score_bars(features, anomalies.fit_feature_stats(features))
    assert scores.count() == len(rows)
    assert values(scores.where("suspicious"), "t div 86400000 - 1", "cause") == [
        (100, "spike"),
        (200, "volume"),
    ]


def test_recovers_synthetic_regimes(spark):
    rng = np.random.default_rng(0)
    days = np.arange(300)
    turbulent = (days // 50) % 3 == 1
    rows = [
        {
            "ticker": str(n),
            "day": date(2024, 1, 1) + timedelta(days=int(day)),
            "log_return": log_return,
        }
        for day in days
        for n, log_return in enumerate(
            rng.normal(0, 0.02 if turbulent[day] else 0.01, 8)
        )
    ]
    flat_row = {"asset_class": "flat", "day": date(2024, 1, 1), "log_return": 0.0}
    labelled, model = regimes.volatility_regimes(
        make_df(spark, RETURNS_DDL, [flat_row, *rows])
    )
    flat_is_turbulent, *predicted = (
        row[-1]
        for row in values(labelled, "asset_class", "day", "regime = 'turbulent'")
    )
    assert not flat_is_turbulent and np.mean(predicted == turbulent) >= 0.97
    assert values(model, "turbulent_level / calm_level") == [
        None,
        pytest.approx(2, rel=0.1),
    ]


def test_adding_high_volatility_instruments_does_not_trigger_turbulent_regime(spark):
    rng = np.random.default_rng(0)
    rows = [
        {
            "ticker": str(n),
            "day": date(2024, 1, 1) + timedelta(days=day),
            "log_return": rng.normal(0, volatility),
        }
        for n, (first_day, volatility) in enumerate(
            [(0, 0.01)] * 30 + [(100, 0.04)] * 30
        )
        for day in range(first_day, 200)
    ]
    labelled = regimes.volatility_regimes(make_df(spark, RETURNS_DDL, rows)).days
    assert values(labelled, "regime").count("turbulent") <= 10


def test_growing_asset_class_stays_calm_despite_idiosyncratic_volatility(spark):
    rng, rows = np.random.default_rng(0), []
    for n in range(120):
        volatilities = np.repeat(0.01 * np.exp(rng.normal(0, 0.5, 20)), 25)
        for day in range(max(0, int(130 * np.log((n + 1) / 4))), 500):
            log_return = rng.normal(0, volatilities[day - n])
            rows.append(
                {
                    "ticker": str(n),
                    "day": date(2024, 1, 1) + timedelta(days=day),
                    "log_return": log_return,
                }
            )
    labelled, model = regimes.volatility_regimes(make_df(spark, RETURNS_DDL, rows))
    assert set(values(labelled, "regime")) == {"calm"} and values(
        model, "turbulent_level"
    ) == [None]


def test_anomaly_job_scores_every_valid_bar(spark, data_dir, out_dir):
    scores = learning.score_bar_anomalies(spark, data_dir, out_dir=out_dir)
    faults_sql = f"({bars_sql.BAR_FAULTS}) USING ({inputs_sql.SERIES}, run_id, row_no)"
    valid_bars_sql = f"SELECT {inputs_sql.SERIES}, t FROM {inputs_sql.CURRENT_BARS} ANTI JOIN {faults_sql}"
    assert_matches_sql(scores.select(*SERIES, "t"), valid_bars_sql, data_dir)
    assert (
        0 < values(scores, "avg(double(suspicious))")[0] < 0.05
        and spark.read.parquet(f"{out_dir}/norms").count()
    )


def test_regime_job_labels_each_asset_class_and_day_once_and_saves_model(
    spark, data_dir, out_dir
):
    keys = values(
        learning.detect_volatility_regimes(spark, data_dir, out_dir=out_dir),
        "asset_class",
        "day",
    )
    assert len(keys) == len(set(keys)) > 100
    assert set(values(spark.read.parquet(f"{out_dir}/model"), "asset_class")) == {
        asset_class for asset_class, _ in keys
    }
