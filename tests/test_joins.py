from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridemill.operators import joins


@pytest.fixture
def visits(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and some have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 100 != 1, F.col("id") % 4000
    )
    return spark.range(30_000, numPartitions=4).select("id", key.alias("key"))


@pytest.fixture
def names(spark):
    """Return a lookup table for keys below 3000, with key 0 duplicated and one null key."""
    key = F.when(F.col("id") < 3000, F.greatest("id", F.lit(0)))
    return spark.range(-1, 3001).select(
        key.alias("key"), F.col("id").cast("string").alias("name")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_plain_join(visits, names, how, either_join):
    actual = joins.join_lookup(visits, names, ["key"], how)
    expected = visits.join(names, "key", how)
    assert actual.columns == expected.columns
    assert Counter(actual.collect()) == Counter(expected.collect())


def test_join_lookup_matches_int_and_long_keys(visits, names, either_join):
    int_key_df = names.withColumn("key", F.col("key").cast("int"))
    assert (
        joins.join_lookup(visits, int_key_df, ["key"]).count()
        == visits.join(names, "key").count()
    )


def test_join_lookup_handles_empty_inputs(visits, names, either_join):
    assert joins.join_lookup(visits.limit(0), names, ["key"], "left").count() == 0
    assert joins.join_lookup(visits, names.limit(0), ["key"], "left").count() == 30_000


def test_salted_join_reduces_skew_without_aqe(visits, names, set_conf, monkeypatch):
    set_conf("spark.sql.adaptive.enabled", False)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.shuffle.partitions", 32)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 200)

    def get_max_partition_rows(df) -> int:
        return max(
            count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
        )

    assert get_max_partition_rows(visits.join(names, "key", "left_semi")) >= 10_000
    assert (
        get_max_partition_rows(joins.salted_join(visits, names, ["key"], "left_semi"))
        < 2_500
    )


def test_salted_join_rejects_full_outer_join(visits, names):
    with pytest.raises(ValueError, match="full"):
        joins.salted_join(visits, names, ["key"], "full")
