"""Shared definitions of all report metrics.

A *base aggregate* is additive: its values for subsets of trips sum to its value for all trips.
A *metric*, such as a mean or a rate, is a formula over base aggregates. A metric can therefore be
computed from trips or from any pre-aggregated table, with the same result.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridemill.functions import rules
from ridemill.functions.hundredths import TOTAL_TYPE, exact_sum

AggregateResolver = Callable[[str], Column]
MetricFormula = Callable[[AggregateResolver], Column]


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two columns as doubles, returning null when the denominator is zero."""
    return F.try_divide(
        F.col(numerator).cast("double"), F.col(denominator).cast("double")
    )


def _pay_per_mile() -> Column:
    return safe_divide("driver_pay", "trip_miles")


BASE_AGGREGATES: dict[str, Callable[[], Column]] = {
    "trips": lambda: F.count("*"),
    "total_miles": lambda: exact_sum("trip_miles"),
    "total_minutes": lambda: exact_sum("trip_duration_minutes"),
    "total_driver_pay": lambda: exact_sum("driver_pay"),
    "total_tips": lambda: exact_sum("tips"),
    "pay_count": lambda: F.count("driver_pay"),
    "tip_count": lambda: F.count("tips"),
    "pay_per_mile_count": lambda: F.count(_pay_per_mile()),
    "pay_per_mile_sum": lambda: F.coalesce(F.sum(_pay_per_mile()), F.lit(0.0)),
    "tipped_trips": lambda: F.count_if(rules.is_tipped()),
    "zero_tip_trips": lambda: F.count_if(rules.has_zero_tip()),
    "trips_over_90min": lambda: F.count_if(rules.is_long_trip()),
    "trips_over_30mi": lambda: F.count_if(rules.is_far_trip()),
    "high_pay_trips": lambda: F.count_if(rules.is_highly_paid()),
}


def _mean_formula(total_name: str, count_name: str) -> MetricFormula:
    return lambda get_agg: F.try_divide(
        get_agg(total_name).cast("double"), get_agg(count_name)
    )


def _null_if_no_trips(name: str, result_type: str = "long") -> MetricFormula:
    return lambda get_agg: F.when(get_agg("trips") > 0, get_agg(name).cast(result_type))


METRIC_FORMULAS: dict[str, MetricFormula] = {
    "trips": lambda get_agg: F.coalesce(get_agg("trips"), F.lit(0)),
    "avg_trip_miles": _mean_formula("total_miles", "trips"),
    "avg_duration_min": _mean_formula("total_minutes", "trips"),
    "avg_driver_pay": _mean_formula("total_driver_pay", "pay_count"),
    "avg_tip": _mean_formula("total_tips", "tip_count"),
    "avg_pay_per_mile": _mean_formula("pay_per_mile_sum", "pay_per_mile_count"),
    "tip_rate": _mean_formula("tipped_trips", "trips"),
    "total_miles": _null_if_no_trips("total_miles", TOTAL_TYPE.simpleString()),
    "total_minutes": _null_if_no_trips("total_minutes", TOTAL_TYPE.simpleString()),
    "total_driver_pay": _null_if_no_trips(
        "total_driver_pay", TOTAL_TYPE.simpleString()
    ),
    "total_tips": _null_if_no_trips("total_tips", TOTAL_TYPE.simpleString()),
    "trips_over_90min": _null_if_no_trips("trips_over_90min"),
    "trips_over_30mi": _null_if_no_trips("trips_over_30mi"),
    "zero_tip_trips": _null_if_no_trips("zero_tip_trips"),
    "high_pay_trips": _null_if_no_trips("high_pay_trips"),
}


def build_base_aggregates(*names: str) -> list[Column]:
    """Build the named base aggregates over trips, defaulting to all of them."""
    return [BASE_AGGREGATES[name]().alias(name) for name in names or BASE_AGGREGATES]


def figures_of_trips(*names: str) -> list[Column]:
    """Build aggregate expressions that compute the named metrics from trip rows."""
    get_agg = cache(lambda name: BASE_AGGREGATES[name]())
    return [METRIC_FORMULAS[name](get_agg).alias(name) for name in names]


def figures_of_tallies(*names: str) -> list[Column]:
    """Build aggregate expressions that compute the named metrics from pre-aggregated rows."""
    return [METRIC_FORMULAS[name](F.sum).alias(name) for name in names]
