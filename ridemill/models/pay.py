"""Estimate each operator's effective per-trip, per-mile and per-minute pay by least squares.

A single pass computes exact integer sums of the products of miles, minutes and pay per licence.
Each licence's three normal equations are also solved exactly, so singular systems are detected
without a tolerance and the result is independent of row order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill.functions.hundredths import to_hundredths
from ridemill.schemas import LICENSE

MIN_TRIPS = 30

# The variables of the regression z = base + a*x + b*y.
VARIABLES = {"x": "trip_miles", "y": "trip_duration_minutes", "z": "driver_pay"}
PRODUCTS = ("xx", "xy", "xz", "yy", "yz", "zz")

# In hundredths. Offset products stay below 2^20, so a long can sum 2^43 of them without overflow.
CELL_SIZE = 1024

FIT_TYPE = "base_pay double, pay_per_mile double, pay_per_minute double, rmse double"


def _solve_least_squares(sums: Column) -> Column:
    """Compute the fit from a licence's sums, in a Python UDF because products exceed 38 digits."""

    @F.udf(FIT_TYPE, useArrow=False)
    def solve(row):
        totals = {name: int(value) for name, value in row.asDict().items()}
        n = totals["trips"]
        xx, xy, xz, yy, yz, zz = (
            n * totals[a + b] - totals[a] * totals[b] for a, b in PRODUCTS
        )
        determinant = xx * yy - xy * xy
        if not determinant:
            return None, None, None, None
        per_mile = xz * yy - yz * xy
        per_minute = yz * xx - xz * xy
        intercept = (
            totals["z"] * determinant
            - per_mile * totals["x"]
            - per_minute * totals["y"]
        )
        scaled_rss = zz * determinant - per_mile * xz - per_minute * yz
        return (
            intercept / (determinant * n * 100),
            per_mile / determinant,
            per_minute / determinant,
            (scaled_rss / (determinant * n * n)) ** 0.5 / 100,
        )

    return solve(sums)


def _exact_sums(paid_trips: DataFrame) -> DataFrame:
    """Return the trip count and the sums of the variables and their pairwise products per licence.

    Products can overflow a long, and high-precision decimals are five times slower. The
    aggregation therefore has two stages: bucket trips into grid cells and sum their small offsets
    from the cell origin as longs, then combine the per-cell results as decimals.
    """
    values = {name: to_hundredths(column) for name, column in VARIABLES.items()}
    offsets = {name: F.pmod(value, F.lit(CELL_SIZE)) for name, value in values.items()}
    cell_keys = [
        (values[name] - offsets[name]).alias(f"corner_{name}") for name in VARIABLES
    ]
    cell_sums_df = paid_trips.groupBy(LICENSE, *cell_keys).agg(
        F.count("*").alias("trips"),
        *(F.sum(offsets[a]).alias(a) for a in VARIABLES),
        *(F.sum(offsets[a] * offsets[b]).alias(a + b) for a, b in PRODUCTS),
    )
    origins = {
        name: F.col(f"corner_{name}").cast("decimal(11,0)") for name in VARIABLES
    }
    totals = {name: origins[name] * F.col("trips") + F.col(name) for name in VARIABLES}
    return cell_sums_df.groupBy(LICENSE).agg(
        F.sum("trips").alias("trips"),
        *(F.sum(totals[a]).alias(a) for a in VARIABLES),
        *(
            F.sum(origins[a] * totals[b] + origins[b] * F.col(a) + F.col(a + b)).alias(
                a + b
            )
            for a, b in PRODUCTS
        ),
    )


def fit_driver_pay(fact_df: DataFrame, min_trips: int = MIN_TRIPS) -> DataFrame:
    """Return pay rates and RMSE per licence with enough paid trips; null if the fit is singular."""
    sums_df = _exact_sums(fact_df.filter(F.isnotnull("driver_pay"))).filter(
        F.col("trips") >= min_trips
    )
    fit = _solve_least_squares(F.struct("trips", *VARIABLES, *PRODUCTS))
    return sums_df.withColumn("fit", fit).select(LICENSE, "trips", "fit.*")
