"""Compute an anomaly score for each trip from its distance, duration, pay and tip.

Fixed thresholds miss cases such as a two-mile trip that paid 60 dollars. Instead, each measure is
regressed on preceding measures: minutes on miles, pay on miles and minutes, and so on. The
regressions use a log scale, and their residuals are standardized to z-scores. They are fitted
twice, excluding the first fit's outliers from the second, so that bad data does not inflate the
baseline variance. Missing pay and absent tips are not treated as anomalies.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill.functions.rules import is_tipped
from ridemill.models.training import log_scale
from ridemill.schemas import MEASURES

# The predictors used in each target measure's regression.
PREDICTORS_BY_TARGET = {
    "miles": (),
    "minutes": ("miles",),
    "pay": ("miles", "minutes"),
    "tip": ("miles", "minutes"),
}

# Trips beyond this many standard deviations are excluded from the second fit.
TRIM_Z_SCORE = 4.0
ANOMALY_THRESHOLD = 6.0

# Minimum residual standard deviation (about 1% of a value); keeps scores finite for a perfect fit.
MIN_STDDEV = 0.01


@dataclass(frozen=True)
class Norm:
    """A baseline regression: coefficients (intercept first) and residual standard deviation."""

    coefficients: Sequence[float]
    spread: float

    @classmethod
    def from_moments(cls, moments: np.ndarray) -> "Norm":
        """Fit from the second-moment matrix of (1, predictors, target)."""
        coefficients = np.linalg.lstsq(
            moments[:-1, :-1], moments[:-1, -1], rcond=1e-10
        )[0]
        variance = moments[-1, -1] - coefficients @ moments[:-1, -1]
        return cls(coefficients.tolist(), float(max(variance, MIN_STDDEV**2) ** 0.5))


def _regression_terms(target: str) -> list[Column]:
    return [F.lit(1.0), *map(F.col, PREDICTORS_BY_TARGET[target])]


def _z_score(target: str, baseline: Norm) -> Column:
    expected = sum(
        term * coef
        for term, coef in zip(_regression_terms(target), baseline.coefficients)
    )
    return (F.col(target) - expected) / baseline.spread


def _add_log_features(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {
            "miles": log_scale("trip_miles"),
            "minutes": log_scale("trip_duration_minutes"),
            "pay": log_scale("driver_pay"),
            "tip": F.when(is_tipped(), log_scale("tips")),
        }
    )


def _fit_regressions(df: DataFrame, filters: Mapping[str, Column]) -> dict[str, Norm]:
    """Fit all regressions in one pass, each on the rows matching its entry in `filters`."""

    def upper_triangle_moments(target: str) -> Column:
        terms = [*_regression_terms(target), F.col(target)]
        pairs = zip(*np.triu_indices(len(terms)))
        is_included = F.col(f"use_{target}")
        return F.array(
            *(F.avg(F.when(is_included, terms[i] * terms[j])) for i, j in pairs)
        )

    flagged_df = df.withColumns(
        {f"use_{target}": condition for target, condition in filters.items()}
    )
    baselines = {}
    for target, means in zip(
        PREDICTORS_BY_TARGET,
        flagged_df.agg(*map(upper_triangle_moments, PREDICTORS_BY_TARGET)).first(),
    ):
        moments = np.zeros((len(PREDICTORS_BY_TARGET[target]) + 2,) * 2)
        moments[np.triu_indices_from(moments)] = [mean or 0.0 for mean in means]
        baselines[target] = Norm.from_moments(moments + np.triu(moments, 1).T)
    return baselines


def fit_baselines(trips: DataFrame) -> dict[str, Norm]:
    """Fit the baseline regressions in two passes, shuffling only partial aggregates."""
    features_df = _add_log_features(trips)
    initial_fits = _fit_regressions(
        features_df, {target: F.isnotnull(target) for target in PREDICTORS_BY_TARGET}
    )
    return _fit_regressions(
        features_df,
        {
            target: F.abs(_z_score(target, initial_fits[target])) <= TRIM_Z_SCORE
            for target in PREDICTORS_BY_TARGET
        },
    )


def score_trips(trips: DataFrame, baselines: Mapping[str, Norm]) -> DataFrame:
    """Return each trip's z-score per target, combined `score` and most anomalous target."""
    z_scores = {
        f"{target}_z": _z_score(target, baseline)
        for target, baseline in baselines.items()
    }
    abs_z_scores = {
        target: F.coalesce(F.abs(f"{target}_z"), F.lit(0.0)) for target in baselines
    }
    score = F.sqrt(sum(z * z for z in abs_z_scores.values()))
    max_z = F.greatest(*abs_z_scores.values())
    return (
        _add_log_features(trips)
        .withColumns(z_scores)
        .select(
            "trip_key",
            *MEASURES,
            *z_scores,
            score.alias("score"),
            F.coalesce(
                *(F.when(z == max_z, target) for target, z in abs_z_scores.items())
            ).alias("main_reason"),
            (score > ANOMALY_THRESHOLD).alias("unusual"),
        )
    )
