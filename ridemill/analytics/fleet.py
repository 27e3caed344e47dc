"""Exact concurrent trip counts at microsecond precision.

Concurrency is a running sum of +1 for each pickup and -1 for each dropoff. A global running sum
would run in a single task, so it is computed hierarchically: within each minute, across the
minutes of each date, and across dates. At every level a *span* of time has these columns:

- `starts`: the timestamp of its first event,
- `change`: the net change in concurrency over the span,
- `rise` and `rise_at`: the maximum increase over its opening count from `starts` onward, and the
  earliest timestamp at which it is reached.

Spans merge into longer spans with the same schema, so a window partition holds at most one
minute's distinct timestamps, one day's minutes or one row per date. Events are pre-aggregated by
minute, and only the few candidate minutes for each daily peak are shuffled and sorted by timestamp.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from ridemill.functions.clock import hours_since_epoch
from ridemill.operators.lineage import checkpoint_and_aggregate, broadcast_if_small


def _explode_trip_events(fact: DataFrame) -> DataFrame:
    def build_event(time_col: str, change: int) -> Column:
        return F.struct(F.col(time_col).alias("starts"), F.lit(change).alias("change"))

    return fact.filter(F.col("dropoff_datetime") > F.col("pickup_datetime")).select(
        F.inline(
            F.array(
                build_event("pickup_datetime", 1), build_event("dropoff_datetime", -1)
            )
        )
    )


def _cumulative_change_before(window: WindowSpec) -> Column:
    frame = window.orderBy("starts").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum("change").over(frame) - F.col("change")


def _merge_spans(spans: DataFrame, parent_span: Column) -> DataFrame:
    relative_peak = _cumulative_change_before(Window.partitionBy("span")) + F.col(
        "rise"
    )
    peak_sort_key = F.when(F.isnotnull("height"), F.struct(-F.col("height"), "rise_at"))
    return (
        spans.withColumn("span", parent_span)
        .withColumn("height", relative_peak)
        .groupBy("span")
        .agg(
            F.min("starts").alias("starts"),
            F.sum("change").alias("change"),
            F.max("height").alias("rise"),
            F.min(peak_sort_key)["rise_at"].alias("rise_at"),
        )
    )


def _build_minute_spans(fact: DataFrame) -> DataFrame:
    """Build a span for each minute with an event; `rise` is null if it cannot hold the daily peak.

    A minute is ruled out if its upper bound (opening count plus all its pickups) is below the
    closing count of another minute on the same date.
    """
    starts, change = F.col("starts"), F.col("change")
    minute = hours_since_epoch(starts) * 60 + F.minute(starts)
    events = _explode_trip_events(fact).withColumn("span", minute)
    totals = events.groupBy("span").agg(
        F.min(starts).alias("starts"),
        F.sum(change).alias("change"),
        F.count_if(change > 0).alias("pickups"),
    )
    by_date = Window.partitionBy(starts.cast("date"))
    opening = F.col("opening")
    is_candidate = opening + F.col("pickups") >= F.max(opening + change).over(by_date)
    totals = totals.withColumn("opening", _cumulative_change_before(by_date))
    totals, (candidate_count,) = checkpoint_and_aggregate(
        totals.select("span", starts, change, is_candidate.alias("contends")),
        F.count_if("contends"),
    )

    candidates = broadcast_if_small(
        totals.filter("contends").select("span"), candidate_count
    )
    deltas = events.join(candidates, "span", "left_semi").groupBy("starts")
    deltas = deltas.agg(F.sum(change).alias("change"))
    candidate_spans = _merge_spans(
        deltas.withColumns({"rise": change, "rise_at": starts}), minute
    )
    return candidate_spans.unionByName(
        totals.filter("NOT contends"), allowMissingColumns=True
    )


def peak_concurrent_trips(fact: DataFrame) -> DataFrame:
    """Return peak concurrency and its earliest timestamp for each date with an active trip.

    A trip is active from pickup (inclusive) to dropoff (exclusive), including across midnight.
    """
    starts = F.col("starts")
    daily_spans = _merge_spans(_build_minute_spans(fact), starts.cast("date"))

    # Trips can span entire dates with no pickup or dropoff events; fill in those dates here.
    date = F.col("span")
    opening = F.col("opening")
    closing = F.col("opening") + F.col("change")
    window = Window.orderBy("starts")
    end_date = F.when(closing > 0, F.date_sub("next_date", 1)).otherwise(date)
    service_dates = daily_spans.withColumns(
        {
            "opening": _cumulative_change_before(window),
            "next_date": F.lead(date).over(window),
        }
    ).withColumn("service_date", F.explode(F.sequence(date, end_date)))

    midnight = F.col("service_date").cast("timestamp_ntz")

    def build_peak(trips: Column, timestamp: Column) -> Column:
        return F.struct(trips.alias("peak_trips"), timestamp.alias("peak_at"))

    daily_peak = (
        F.when(F.col("service_date") > date, build_peak(closing, midnight))
        .when((starts > midnight) & (F.col("rise") <= 0), build_peak(opening, midnight))
        .otherwise(build_peak(opening + F.col("rise"), F.col("rise_at")))
    )
    peaks = service_dates.withColumn("peak", daily_peak).select(
        "service_date", "peak.*"
    )
    return peaks.filter(F.col("peak_trips") > 0)
