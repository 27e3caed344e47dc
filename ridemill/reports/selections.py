"""Reports for a table of saved filters, computed in a single pass over the trips.

A saved filter has the same semantics as a `TripFilter`. Trips are pre-aggregated to the grain of
the filter columns, so the cost of the join does not grow with the number of trips.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill.functions.clock import HOURS_PER_DAY
from ridemill.functions.hundredths import TOTAL_TYPE, from_hundredths
from ridemill.operators.filters import FILTER_COLUMNS
from ridemill.operators.grouping import summarise, tally
from ridemill.operators.lineage import prepare_lookup
from ridemill.operators.ranking import trips_desc_order, top_n_per_group
from ridemill.reports.metrics import KPI_METRICS
from ridemill.reports.rankings import ROUTE_METRICS, ROUTE_ADDITIVE_METRICS, TOP_ROUTES
from ridemill.schemas import LICENSE, ROUTE


def match_filters(df: DataFrame, filters_df: DataFrame) -> DataFrame:
    """Return each row once per matching saved filter, tagged with its `filter_id`.

    Filters are exploded to one row per hour they cover, which allows a hash join on the hour.
    """

    def clamp_hour(col_name: str) -> Column:
        return F.least(F.greatest(col_name, F.lit(0)), F.lit(HOURS_PER_DAY - 1))

    hours = F.sequence(clamp_hour("hour_from"), clamp_hour("hour_to"))
    hourly_filters_df = prepare_lookup(
        filters_df.withColumn("listed_hour", F.explode(hours))
    )
    no_date_filter = F.isnull("start_date") | F.isnull("end_date")
    no_license_filter = F.isnull("licenses") | (F.size("licenses") == 0)
    join_condition = (
        (clamp_hour("pickup_hour") == F.col("listed_hour"))
        & F.col("pickup_hour").between(F.col("hour_from"), F.col("hour_to"))
        & (
            no_date_filter
            | F.col("pickup_date").between(F.col("start_date"), F.col("end_date"))
        )
        & (no_license_filter | F.array_contains("licenses", F.col(LICENSE)))
    )
    return df.join(hourly_filters_df, join_condition).select("filter_id", *df.columns)


def kpis_per_filter(summary_df: DataFrame, filters_df: DataFrame) -> DataFrame:
    """Compute the KPIs for each saved filter from the dashboard summary's additive metrics."""
    # Add a row of null metrics per filter so that filters with no matches stay in the result.
    matched_df = match_filters(summary_df, filters_df).unionByName(
        filters_df.select("filter_id"), allowMissingColumns=True
    )
    return summarise(matched_df, ["filter_id"], KPI_METRICS)


def top_routes_per_filter(
    trips: DataFrame, filters_df: DataFrame, count: int = TOP_ROUTES
) -> DataFrame:
    """Return the top routes by trip count for each saved filter that matches at least one trip."""
    agg_df = tally(trips, [*FILTER_COLUMNS, *ROUTE], ROUTE_ADDITIVE_METRICS)
    # Each row is summed once per matching filter, which is much cheaper in integer hundredths.
    decimal_columns = [
        field.name for field in agg_df.schema if field.dataType == TOTAL_TYPE
    ]
    scaled_df = agg_df.withColumns(
        {name: (F.col(name) * 100).cast("long") for name in decimal_columns}
    )
    totals_df = (
        match_filters(scaled_df, filters_df)
        .groupBy("filter_id", *ROUTE)
        .agg(*(F.sum(name).alias(name) for name in ROUTE_ADDITIVE_METRICS))
        .withColumns({name: from_hundredths(F.col(name)) for name in decimal_columns})
    )
    routes_df = summarise(totals_df, ["filter_id", *ROUTE], ROUTE_METRICS)
    return top_n_per_group(routes_df, "filter_id", trips_desc_order(*ROUTE), count)
