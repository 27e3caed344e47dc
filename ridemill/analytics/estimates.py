"""Approximate metrics from sketches and samples, for when exact results are too expensive."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.functions.clock import week_start
from ridemill.functions.sketches import distinct_sketch
from ridemill.operators.grouping import summarise
from ridemill.operators.sampling import Sample, stratified_sample
from ridemill.schemas import LICENSE, MAX_ZONES, MEASURES

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 4000

SAMPLE_FRACTION = Fraction(1, 10)

# Maps each metric computed on the sample to its output column name.
SAMPLE_ESTIMATES = {
    "trips": "sampled_trips",
    "avg_trip_miles": "est_avg_trip_miles",
    "avg_duration_min": "est_avg_duration_min",
    "tip_rate": "est_tip_rate",
}


def estimate_zone_percentiles(fact: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each measure per pickup zone."""
    summaries = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("value_count"),
            F.percentile_approx(name, list(PERCENTILES.values()), PERCENTILE_ACCURACY)
            .cast("array<decimal(10,2)>")
            .alias("estimates"),
        )
        for name in MEASURES
    ]
    estimates = [
        F.col("estimates")[index].alias(name) for index, name in enumerate(PERCENTILES)
    ]
    return (
        fact.groupBy("pu_location_id")
        .agg(F.array(*summaries).alias("summaries"))
        .select("pu_location_id", F.inline("summaries"))
        .filter(F.col("value_count") > 0)
        .select("pu_location_id", "measure", "value_count", *estimates)
    )


def build_daily_route_sketches(fact: DataFrame) -> DataFrame:
    """Build a trip count and a mergeable HyperLogLog sketch of routes per licence and date."""
    route_key = F.col("pu_location_id").cast("long") * MAX_ZONES + F.col(
        "do_location_id"
    )
    return fact.groupBy(LICENSE, "pickup_date").agg(
        F.count("*").alias("trips"), distinct_sketch(route_key).alias("routes")
    )


def estimate_route_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct routes per licence and week; a null week marks the licence total."""
    return (
        sketches.withColumn("week_start", week_start("pickup_date"))
        .groupingSets([[LICENSE, "week_start"], [LICENSE]], LICENSE, "week_start")
        .agg(
            F.sum("trips").alias("trips"),
            F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("approx_routes"),
        )
    )


def sample_per_license(fact: DataFrame, fraction: Fraction = SAMPLE_FRACTION) -> Sample:
    """Draw a deterministic stratified sample with the same fraction of each operator's trips."""
    return stratified_sample(fact, LICENSE, "trip_key", fraction)


def estimate_kpis_from_sample(sample: Sample) -> DataFrame:
    """Return each licence's exact trip count and the KPIs estimated from its sample."""
    estimates = summarise(sample.rows, [LICENSE], list(SAMPLE_ESTIMATES))
    exact_counts = sample.strata.withColumnRenamed("size", "trips")
    return exact_counts.join(estimates.withColumnsRenamed(SAMPLE_ESTIMATES), LICENSE)
