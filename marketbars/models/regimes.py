"""Calm and turbulent volatility regimes per asset class, from a two-state hidden Markov model (Hamilton, 1989).

Spark aggregates the returns to one volatility per asset class and day. The row count is bounded by the number of
days, so each class is then fitted in a single task. A class gets a turbulent state only if two states fit its data
clearly better than one.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit, try_divide, when

from marketbars.operators.daily import daily_window
from marketbars.operators.ranges import period_index
from marketbars.schemas import INSTRUMENT
from marketbars.session import checkpoint

_MODEL_COLUMNS = [
    "calm_level",
    "turbulent_level",
    "stay_calm",
    "stay_turbulent",
    "evidence",
]
_MAX_ITERATIONS = 2000
_TOLERANCE = 1e-3
# Squared coefficient of variation of the absolute value of a normally distributed return.
_SINGLE_INSTRUMENT_NOISE = np.pi / 2 - 1
_MIN_COMMON_NOISE = 0.01
# Minimum ratio of turbulent to mean volatility, so a quiet period does not cause normal days to be labelled turbulent.
_MIN_TURBULENCE_RATIO = 1.2
# Pseudocounts added to the expected transition counts so that regimes persist for weeks.
_PRIOR_TRANSITIONS = np.array([[500.0, 5.0], [15.0, 500.0]])
# A gain in the Bayesian information criterion that counts as very strong evidence (Kass and Raftery, 1995).
_EVIDENCE_THRESHOLD = 10.0


class Regimes(NamedTuple):
    """The labelled `days` and the fitted `model` for each asset class.

    A model holds each state's volatility level and self-transition probability, and the `evidence` (BIC gain) for two
    states over one. If the evidence is below the threshold, the turbulent state's parameters are null.
    """

    days: DataFrame
    model: DataFrame


def volatility_regimes(returns: DataFrame) -> Regimes:
    """Estimate the `relative_volatility`, `turbulent_chance` and `regime` for each asset class and day.

    Absolute returns are normalized by their instrument's mean, so a class is not labelled turbulent just because
    more volatile instruments were added to it. Labels use the full history, including later days, so they are
    retrospective and are not forecasts.
    """
    abs_return = F.abs("log_return")
    mean_abs = avg(abs_return).over(
        daily_window().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    normalized = returns.select(
        *INSTRUMENT,
        "day",
        coalesce(try_divide(abs_return, mean_abs), lit(1.0)).alias("relative"),
    )
    aggregations = count("*").alias("instruments"), avg("relative").alias(
        "relative_volatility"
    )
    daily = checkpoint(normalized.groupBy("asset_class", "day").agg(*aggregations))
    fitted_ddl = ", ".join(
        [
            daily.schema.toDDL(),
            *(f"{name} double" for name in ["turbulent_chance", *_MODEL_COLUMNS]),
        ]
    )
    daily_with_variance = daily.join(
        _idiosyncratic_variance(normalized, daily), "asset_class"
    )
    fitted = checkpoint(
        daily_with_variance.groupBy("asset_class").applyInPandas(_fit_class, fitted_ddl)
    )
    regime = when(col("turbulent_chance") > 0.5, "turbulent").otherwise("calm")
    return Regimes(
        fitted.drop(*_MODEL_COLUMNS).withColumn("regime", regime),
        fitted.select("asset_class", *_MODEL_COLUMNS).distinct(),
    )


def _idiosyncratic_variance(
    normalized_returns: DataFrame, daily: DataFrame
) -> DataFrame:
    """Estimate, per asset class, the daily variance of instrument residuals from their sums over whole periods.

    Instrument-specific volatility can persist for weeks, so residuals accumulate over a period instead of cancelling.
    Capturing this keeps noise in periods with few instruments from being mistaken for a class-wide regime.
    """
    return (
        normalized_returns.join(daily, ["asset_class", "day"])
        .groupBy(*INSTRUMENT, period_index("day"))
        .agg(
            expr("sum(relative - relative_volatility) AS departure"),
            expr("sum(1 - 1 / instruments) AS days"),
        )
        .groupBy("asset_class")
        .agg(
            expr(
                f"greatest(try_divide(sum(departure * departure), sum(days)), {_SINGLE_INSTRUMENT_NOISE}D) AS own_noise"
            )
        )
    )


def _fit_class(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day")
    levels = np.maximum(days["relative_volatility"].to_numpy(), _TOLERANCE)
    precisions = _precisions(
        levels, days["instruments"].to_numpy(), days.pop("own_noise").iloc[0]
    )
    mean_level = np.average(levels, weights=precisions)
    turbulent_probs, means, transition_matrix = _fit_two_states(
        levels, precisions, mean_level
    )
    log_likelihood_gain = (
        _log_likelihood(
            _negative_log_density(levels, precisions, means), transition_matrix
        )
        + _negative_log_density(levels, precisions, mean_level).sum()
    )
    # The BIC penalty covers the second state's three extra parameters: one level and two transition probabilities.
    bic_gain = 2 * log_likelihood_gain - 3 * np.log(len(levels))
    if bic_gain < _EVIDENCE_THRESHOLD:
        return days.assign(
            turbulent_chance=0.0,
            **dict(zip(_MODEL_COLUMNS, [mean_level, np.nan, 1.0, np.nan, bic_gain])),
        )
    return days.assign(
        turbulent_chance=turbulent_probs,
        **dict(zip(_MODEL_COLUMNS, [*means, *transition_matrix.diagonal(), bic_gain])),
    )


def _precisions(
    levels: np.ndarray, sample_sizes: np.ndarray, idiosyncratic_var: float
) -> np.ndarray:
    """Return the precision (inverse variance) of each day's volatility level.

    Idiosyncratic noise averages out over the day's instruments. The remaining noise is common to all of them, and
    is estimated from the differences between consecutive days.
    """
    sampling_var = _SINGLE_INSTRUMENT_NOISE / sample_sizes
    weights = np.minimum(sample_sizes[1:], sample_sizes[:-1])
    excess_var = (
        np.diff(levels / levels.mean()) ** 2 - sampling_var[1:] - sampling_var[:-1]
    )
    common_var = excess_var @ weights / max(2 * weights.sum(), 1)
    return 1 / (idiosyncratic_var / sample_sizes + max(common_var, _MIN_COMMON_NOISE))


def _negative_log_density(
    levels: np.ndarray, precisions: np.ndarray, means: np.ndarray | float
) -> np.ndarray:
    """Return the gamma negative log density for each day and state, up to a per-day constant."""
    return precisions[:, None] * (levels[:, None] / means + np.log(means))


def _fit_two_states(
    levels: np.ndarray, precisions: np.ndarray, mean_level: float
) -> tuple[np.ndarray, ...]:
    """Estimate daily turbulence probabilities, state means and the transition matrix by expectation-maximization."""
    posteriors = np.column_stack([levels <= mean_level, levels > mean_level]).astype(
        float
    )
    expected_counts = 0
    for _ in range(_MAX_ITERATIONS):
        weights = precisions[:, None] * (posteriors + 1e-9)
        means = np.clip(
            levels @ weights / weights.sum(axis=0),
            [0, mean_level * _MIN_TURBULENCE_RATIO],
            [mean_level, np.inf],
        )
        transition_counts = expected_counts + _PRIOR_TRANSITIONS
        transition_matrix = transition_counts / transition_counts.sum(
            axis=1, keepdims=True
        )
        nll = _negative_log_density(levels, precisions, means)
        prev_posteriors = posteriors
        posteriors, expected_counts = _forward_backward(
            np.exp(nll.min(axis=1, keepdims=True) - nll), transition_matrix
        )
        if np.abs(posteriors - prev_posteriors).max() < _TOLERANCE:
            return posteriors[:, 1], means, transition_matrix
    raise ArithmeticError(f"the regimes have not settled after {_MAX_ITERATIONS} steps")


def _log_likelihood(emission_nll: np.ndarray, transition_matrix: np.ndarray) -> float:
    log_forward = np.log([0.5, 0.5])
    for day_nll in emission_nll:
        log_forward = (
            np.logaddexp.reduce(log_forward[:, None] + np.log(transition_matrix))
            - day_nll
        )
    return np.logaddexp.reduce(log_forward)


def _forward_backward(
    likelihoods: np.ndarray, transition_matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm and return daily state posteriors and expected transition counts."""
    forward = likelihoods.copy()
    backward = np.ones_like(likelihoods)
    for day in range(1, len(likelihoods)):
        forward[day] *= forward[day - 1] @ transition_matrix / forward[day - 1].sum()
        weighted_backward = likelihoods[-day] * backward[-day]
        backward[-day - 1] = (
            transition_matrix @ weighted_backward / weighted_backward.sum()
        )
    marginals = forward * backward
    joint = (
        forward[:-1, :, None]
        * transition_matrix
        * (likelihoods * backward)[1:, None, :]
    )
    return marginals / marginals.sum(axis=1, keepdims=True), (
        joint / joint.sum(axis=(1, 2), keepdims=True)
    ).sum(axis=0)
