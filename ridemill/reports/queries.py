"""Named reports and exports over a data directory. Writes go to the shared scratch directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ridemill.operators.filters import ALL_TRIPS, TripFilter
from ridemill.operators.merging import select_rows_to_insert
from ridemill.plans.database_load import copy_into_database, create_scratch_database
from ridemill.plans.recovery import filter_valid_batches
from ridemill.reports import metrics, rankings, selections, summaries
from ridemill.schemas import LICENSE
from ridemill.sources import dataset, deliveries
from ridemill.sources.scratch import new_scratch_path, create_scratch_namespace

NOVEMBER_DAYTIME = TripFilter(
    start_date=date(2025, 11, 1),
    end_date=date(2025, 11, 30),
    hours=(6, 21),
    licenses=("RH0101", "RH0103"),
)

AUTUMN_WAKING_HOURS = TripFilter(
    start_date=date(2025, 10, 15),
    end_date=date(2025, 12, 15),
    hours=(5, 22),
    licenses=("RH0101", "RH0102", "RH'0107"),
)


def raw_preview(
    spark: SparkSession, data_dir: str, num_rows: int = deliveries.PREVIEW_ROWS
) -> DataFrame:
    """Return the first rows of a raw delivery with all its columns, before any cleaning."""
    return deliveries.preview(dataset.load_delivery(spark, data_dir), num_rows)


def filter_trips(
    spark: SparkSession, data_dir: str, selection: TripFilter = NOVEMBER_DAYTIME
) -> DataFrame:
    """Filter the fact table by date range, hour range and licences."""
    return selection.apply(dataset.fact(spark, data_dir))


def kpis(
    spark: SparkSession, data_dir: str, selection: TripFilter = ALL_TRIPS
) -> DataFrame:
    """Return the KPIs: trip count, distance, duration, pay, tips, tip rate and pay per mile."""
    return metrics.kpis(dataset.fact(spark, data_dir), selection)


def daily_metrics(
    spark: SparkSession, data_dir: str, selection: TripFilter = ALL_TRIPS
) -> DataFrame:
    """Return the trip count and average duration, pay and tip by pickup date."""
    return metrics.daily_metrics(dataset.fact(spark, data_dir), selection)


def hourly_metrics(
    spark: SparkSession, data_dir: str, selection: TripFilter = ALL_TRIPS
) -> DataFrame:
    """Return the trip count and average distance, duration, pay and tip by pickup hour."""
    return metrics.hourly_metrics(dataset.fact(spark, data_dir), selection)


def revenue_by_hour(
    spark: SparkSession, data_dir: str, selection: TripFilter = ALL_TRIPS
) -> DataFrame:
    """Return the average driver pay and tip by pickup hour."""
    return metrics.revenue_by_hour(dataset.fact(spark, data_dir), selection)


def avg_tips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average tip by pickup hour."""
    return metrics.avg_tips_by_hour(dataset.fact(spark, data_dir))


def miles_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average per-trip speed by pickup hour."""
    return metrics.miles_per_minute(dataset.fact(spark, data_dir))


def quality_flags(
    spark: SparkSession, data_dir: str, selection: TripFilter = ALL_TRIPS
) -> DataFrame:
    """Count long-duration, long-distance, zero-tip and high-pay trips."""
    return metrics.quality_flags(dataset.fact(spark, data_dir), selection)


def quality_ratios(
    spark: SparkSession, data_dir: str, selection: TripFilter = ALL_TRIPS
) -> DataFrame:
    """Return the percentages of long-duration, long-distance and zero-tip trips."""
    return metrics.quality_ratios(dataset.fact(spark, data_dir), selection)


def top_pickup_zones(
    spark: SparkSession, data_dir: str, selection: TripFilter = ALL_TRIPS
) -> DataFrame:
    """Return the top 15 pickup zones by trip count, with driver pay metrics."""
    return rankings.top_pickup_zones(dataset.fact(spark, data_dir), selection)


def revenue_zones(
    spark: SparkSession, data_dir: str, selection: TripFilter = ALL_TRIPS
) -> DataFrame:
    """Return the top 15 pickup zones by trip count, re-ranked by total driver pay."""
    return rankings.revenue_zones(dataset.fact(spark, data_dir), selection)


def top_routes(
    spark: SparkSession, data_dir: str, selection: TripFilter = ALL_TRIPS
) -> DataFrame:
    """Return the top 20 routes by trip count, with average distance, duration and pay."""
    return rankings.top_routes(dataset.fact(spark, data_dir), selection)


def top_zones_by_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 pickup zones by trip count."""
    return rankings.top_zones_by_trips(dataset.fact(spark, data_dir))


def top_earning_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 pickup zones by total driver pay."""
    return rankings.top_earning_zones(dataset.fact(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pickup hours by trip count."""
    return rankings.peak_hours(dataset.fact(spark, data_dir))


def latest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 latest trips by pickup time."""
    return rankings.latest_trips(dataset.fact(spark, data_dir))


def sample_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 arbitrary trips from the fact table."""
    return rankings.sample_trips(dataset.fact(spark, data_dir))


def kpis_per_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for each saved dashboard filter."""
    summary_df = summaries.dashboard_summary(dataset.fact(spark, data_dir))
    return selections.kpis_per_filter(
        summary_df, dataset.load_saved_filters(spark, data_dir)
    )


def top_routes_per_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 routes by trip count for each saved dashboard filter."""
    filters_df = dataset.load_saved_filters(spark, data_dir)
    return selections.top_routes_per_filter(dataset.fact(spark, data_dir), filters_df)


def build_dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the additive summary by date, hour and licence."""
    fact_df = dataset.fact(spark, data_dir)
    return summaries.build_dashboard_summary(fact_df, create_scratch_namespace(spark))


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily summary, add new trips from all valid staged batches and return it."""
    fact_df = dataset.fact(spark, data_dir)
    summary = summaries.DailySummary(create_scratch_namespace(spark))
    summary.rebuild(fact_df)
    staged_df = filter_valid_batches(dataset.load_staged_trips(spark, data_dir))
    summary.add(select_rows_to_insert(staged_df, fact_df, precedence=["loaded_at"]))
    return summary.read()
