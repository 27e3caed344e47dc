"""Tests for the physical plan properties that job performance at scale depends on."""

import re
from datetime import date
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from ridemill.analytics.estimates import sample_per_license
from ridemill.graph.travel_times import ZONE_PAIR_KEYS, extend_improved_chains
from ridemill.named_queries import discover_queries
from ridemill.operators import lineage, ranking
from ridemill.operators.cleaning import to_stored_types, valid_trips
from ridemill.operators.filters import TripFilter
from ridemill.operators.layout import row_count_and_days_aggs
from ridemill.operators.merging import find_candidate_matches, filter_new_trips
from ridemill.plans.current_rides import get_staged_versions
from ridemill.plans.load import deduplicate_with_counts, counterparts_in
from ridemill.quality.deliveries import combine_delivery_trips
from ridemill.reports.metrics import avg_tips_by_hour
from ridemill.sources import dataset
from tests.faults import with_read_counter
from tests.rows import (
    create_fact_df,
    fact_trip,
    create_df,
    raw_trips,
    create_staging_df,
    staged_trip,
)

QUERIES = discover_queries()


@pytest.fixture
def plan_of(capsys, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 2000)

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


def test_cleaning_reads_eight_columns_without_shuffle_or_python_udfs(
    spark, data_dir, plan_of
):
    plan = plan_of(QUERIES["clean_trips"](spark, data_dir))
    assert len(get_scanned_columns(plan)) == 8
    assert "Exchange" not in plan and "Python" not in plan


def test_filtered_report_uses_partition_pruning_and_predicate_pushdown(
    warehouse, plan_of
):
    trip_filter = TripFilter(date(2026, 1, 1), date(2026, 1, 2), (6, 9), ["A", "B"])
    plan = plan_of(avg_tips_by_hour(warehouse.fact.read(), trip_filter))
    assert re.search(
        r"PartitionFilters: \[[^\]]*>= 2026-01-01[^\]]*<= 2026-01-02", plan
    )
    assert (
        "GreaterThanOrEqual(pickup_hour,6)" in plan and "In(hvfhs_license_num" in plan
    )
    assert get_scanned_columns(plan) == {"hvfhs_license_num", "pickup_hour", "tips"}


@pytest.mark.parametrize(
    "name",
    [
        "kpis",
        "quality_flags",
        "top_pickup_zones",
        "revenue_zones",
        "top_routes",
        "corrected_trips",
    ],
)
def test_report_uses_one_scan_and_one_shuffle_of_partial_aggregates(
    spark, data_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, data_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert re.search(r"Exchange.*\n.*HashAggregate.*partial_", plan)


@pytest.mark.parametrize(
    "name",
    ["kpis_per_filter", "top_routes_per_filter", "demand_spikes", "delivery_diff"],
)
def test_queries_avoid_nested_loop_and_cartesian_joins(spark, data_dir, plan_of, name):
    assert not re.search(
        "NestedLoop|Cartesian", plan_of(QUERIES[name](spark, data_dir))
    )


@pytest.mark.parametrize("limit, broadcasts", [(300, 2), (200, 0)])
def test_merge_prunes_partitions_and_broadcasts_only_small_batches(
    spark, warehouse, plan_of, set_conf, monkeypatch, limit, broadcasts
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(lineage, "MAX_BROADCAST_BYTES", limit)
    batch_df = to_stored_types(valid_trips(create_df(spark, raw_trips(3))))
    row_count, days = batch_df.agg(*row_count_and_days_aggs()).first()
    candidates_df = find_candidate_matches(
        batch_df, warehouse.fact.read(), row_count, days
    )
    plan = plan_of(filter_new_trips(batch_df, candidates_df))
    assert re.search(r"PartitionFilters: \[[^\]]*= 2026-01-05", plan)
    assert get_scanned_columns(plan) == {
        "trip_key",
        "pickup_datetime",
        "hvfhs_license_num",
    }
    assert plan.count("BroadcastExchange") == broadcasts


def test_large_batch_prefilters_stored_keys_before_shuffle(
    spark, plan_of, set_conf, monkeypatch
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(lineage, "MAX_BROADCAST_BYTES", 1000)
    original_checkpoint = lineage.checkpoint
    plans = []

    def explain_and_checkpoint(df):
        plans.append(plan_of(df))
        return original_checkpoint(df)

    monkeypatch.setattr(lineage, "checkpoint", explain_and_checkpoint)
    rows = [fact_trip() for _ in range(5050)]
    stored_df = create_fact_df(spark, rows[:5000])
    batch_df = create_fact_df(spark, rows[4950:])
    candidates_df = find_candidate_matches(
        batch_df, stored_df, *batch_df.agg(*row_count_and_days_aggs()).first()
    )
    assert (
        candidates_df.count(),
        filter_new_trips(batch_df, candidates_df).count(),
    ) == (50, 50)
    (plan,) = plans
    assert re.search(
        r"Exchange hashpartitioning\(trip_key.*\n.*BroadcastHashJoin.*LeftSemi", plan
    )


def test_derived_time_columns_are_not_shuffled(spark, plan_of):
    plan = plan_of(deduplicate_with_counts(create_df(spark, raw_trips(3))))
    shuffle_input = re.search(r"Exchange.*\n(.*partial_.*)", plan)[1]
    assert not re.search(
        "pickup_date#|pickup_hour|trip_duration_minutes", shuffle_input
    )


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, warehouse, set_conf):
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    warehouse.fact.append(create_fact_df(spark, [fact_trip() for _ in range(10_000)]))
    assert len(warehouse.fact.read().inputFiles()) > 2


def test_merge_into_new_partitions_skips_join(spark, warehouse, plan_of):
    warehouse.fact.append(
        create_fact_df(spark, [fact_trip(pickup_date=date(2020, 1, 1))])
    )
    batch_df = to_stored_types(valid_trips(create_df(spark, raw_trips(3))))
    candidates_df = counterparts_in(
        warehouse.fact, batch_df, *batch_df.agg(*row_count_and_days_aggs()).first()
    )
    assert "Join" not in plan_of(filter_new_trips(batch_df, candidates_df))


@pytest.mark.parametrize("width, broadcasts", [(10, 1), (1000, 0)])
def test_broadcast_size_estimate_accounts_for_value_width(
    spark, plan_of, monkeypatch, width, broadcasts
):
    monkeypatch.setattr(lineage, "MAX_BROADCAST_BYTES", 1000)
    lookup_df = spark.range(2).withColumn(
        "names", F.array(F.struct(F.lit("x" * width)))
    )
    plan = plan_of(spark.range(9).join(lineage.prepare_lookup(lookup_df), "id"))
    assert plan.count("BroadcastExchange") == broadcasts


def test_skewed_duplicates_are_aggregated_before_first_shuffle(
    spark, plan_of, set_conf, monkeypatch
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(lineage, "MAX_BROADCAST_BYTES", -1)

    def replicate_rows(df):
        return df.withColumn("copy", F.explode(F.array_repeat(F.lit(0), 50_000))).drop(
            "copy"
        )

    staged_df = replicate_rows(create_staging_df(spark, [staged_trip("a")]))
    raw_df = replicate_rows(create_df(spark, raw_trips(1)))
    for result_df in get_staged_versions(
        staged_df, create_fact_df(spark, [fact_trip()])
    ), combine_delivery_trips(raw_df, raw_df):
        above_explode, *between_explodes, _ = plan_of(result_df).split("Generate")
        assert "partial_" in above_explode.rpartition("Exchange")[2]
        assert not any("Exchange" in fragment for fragment in between_explodes)
        assert result_df.count() == 1


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("flagged_trips", "Or(Or(GreaterThan(trip_duration_minutes,90"),
        ("filter_trip_ranges", "LessThanOrEqual(trip_miles,200"),
        ("clean_trips", "GreaterThan(trip_miles,0"),
    ],
)
def test_threshold_predicates_are_pushed_down(spark, data_dir, plan_of, name, pushed):
    assert pushed in plan_of(QUERIES[name](spark, data_dir))


def test_peak_concurrency_filters_to_candidate_minutes_before_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(QUERIES["peak_concurrent_trips"](spark, data_dir))
    assert plan.count("FileScan") == 1
    assert "LeftSemi" in plan.partition("FileScan")[0].rpartition("Exchange hash")[2]


@pytest.mark.parametrize("limit", [10, 1000])
def test_prefix_sum_is_correct_with_and_without_range_partitioning(
    spark, set_conf, monkeypatch, limit
):
    monkeypatch.setattr(ranking, "MAX_ROWS_IN_ONE_TASK", limit)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    result_df = ranking.with_exclusive_prefix_sum(
        spark.range(499, -1, -1), 500, "id", F.col("id") % 7, "sum"
    )
    expected = accumulate((n % 7 for n in range(499)), initial=0)
    assert sorted(result_df.collect()) == list(enumerate(expected))


def test_chain_extension_repartitions_for_join_fan_out(spark, plan_of):
    chains_df = (
        spark.range(9)
        .select("id", "id", "id", F.lit(True))
        .toDF(*ZONE_PAIR_KEYS, "cost", "improved")
    )
    plan = plan_of(extend_improved_chains(chains_df, 60_000, chains_df, 10_000))
    assert re.search(
        r"hashpartitioning\(from_location_id#\w+, 12\), REPARTITION_BY_NUM", plan
    )


def test_sampling_uses_two_passes_and_shuffle_free_filter(spark, data_dir, plan_of):
    fact_df = dataset.fact(spark, data_dir)
    instrumented_df, read_counter = with_read_counter(fact_df)
    sample = sample_per_license(instrumented_df)
    assert read_counter.value == 2 * fact_df.count()
    plan = plan_of(sample.rows)
    assert plan.count("FileScan") == 1 and "Exchange hash" not in plan
    assert "FileScan" not in plan_of(sample.strata)
