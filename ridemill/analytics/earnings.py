"""Trip earnings by operator, zone and time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemill.functions.measures import figures_of_tallies
from ridemill.operators.grouping import tally
from ridemill.schemas import LICENSE

SUBTOTAL_KEYS = ("pickup_month", LICENSE, "pu_location_id")
SUBTOTAL_METRICS = ("trips", "total_miles", "total_driver_pay", "total_tips")

# Relative tolerance for comparing means of ratios; smaller differences come from summation order.
FLOAT_TOLERANCE = 1e-12


def compute_earnings_subtotals(fact: DataFrame) -> DataFrame:
    """Sum trips, miles, pay and tips by month, licence and zone, with subtotals and a grand total.

    `grain` identifies each row's aggregation level. The rollup runs on totals pre-aggregated at
    the finest grain, so each trip is aggregated once instead of four times.
    """
    with_month = fact.withColumn("pickup_month", F.trunc("pickup_date", "month"))
    grain = (
        F.when(F.grouping("pu_location_id") == 0, "zone")
        .when(F.grouping(LICENSE) == 0, "license")
        .when(F.grouping("pickup_month") == 0, "month")
        .otherwise("all")
    )
    return (
        tally(with_month, SUBTOTAL_KEYS, SUBTOTAL_METRICS)
        .rollup(*SUBTOTAL_KEYS)
        .agg(grain.alias("grain"), *figures_of_tallies(*SUBTOTAL_METRICS))
        .select("grain", *SUBTOTAL_KEYS, *SUBTOTAL_METRICS)
    )


def find_incentive_zones(fact: DataFrame) -> DataFrame:
    """Find zone-hours with above-average trips and below-average pay per mile for that hour."""
    zone_hours = tally(
        fact,
        ["pu_location_id", "pickup_hour"],
        ["trips", "pay_per_mile_sum", "pay_per_mile_count"],
    )
    by_hour = Window.partitionBy("pickup_hour")
    zone_metrics = zone_hours.select(
        "pu_location_id",
        "pickup_hour",
        "trips",
        F.try_divide("pay_per_mile_sum", "pay_per_mile_count").alias(
            "avg_pay_per_mile"
        ),
        F.try_divide(
            F.sum("pay_per_mile_sum").over(by_hour),
            F.sum("pay_per_mile_count").over(by_hour),
        ).alias("hour_pay_per_mile"),
        (
            F.col("trips") * F.count("*").over(by_hour) > F.sum("trips").over(by_hour)
        ).alias("busy"),
    )
    shortfall = F.col("hour_pay_per_mile") - F.col("avg_pay_per_mile")
    is_underpaid = shortfall > F.abs("hour_pay_per_mile") * FLOAT_TOLERANCE
    return zone_metrics.filter(F.col("busy") & is_underpaid).drop("busy")
