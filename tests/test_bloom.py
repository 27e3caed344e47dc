import pytest
from pyspark.sql import functions as F

from ridemill.operators import lineage
from ridemill.operators.bloom import apply_bloom_filter
from tests.rows import values


@pytest.mark.parametrize(
    "limit, most_others", [(64 << 20, 200), (1024, 4000), (0, 19_000)]
)
def test_no_false_negatives_at_any_filter_size(spark, monkeypatch, limit, most_others):
    monkeypatch.setattr(lineage, "MAX_BROADCAST_BYTES", limit)
    df = spark.range(-10_000, 10_000)
    keys_df = spark.range(-10_000, 10_000, 20)
    candidates = values(apply_bloom_filter(df, keys_df, 1000))
    assert sorted(key for key in candidates if key % 20 == 0) == values(keys_df)
    assert len(candidates) <= 1000 + most_others


def test_preserves_rows_with_duplicate_null_and_boundary_keys(spark):
    ids = [-(2**63), 0, 0, 2**63 - 1]
    keys_df = spark.createDataFrame([(key,) for key in (*ids, None)], "id long")
    df = keys_df.dropna().withColumn("other", F.lit("kept"))
    assert sorted(values(apply_bloom_filter(df, keys_df, 5))) == [
        (key, "kept") for key in ids
    ]
