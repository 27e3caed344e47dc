"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage takes the session, the previous stage's output, and the data directory containing the
`labels` and `benchmark` tables. Any model a stage needs is fitted on its own input. All stages
but the last filter documents without changing the schema. Null ids, null texts, duplicate rows
and empty tables are handled as documented by each operator; null or empty texts are dropped no
later than the quality stage.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from ridemill.llm import decontamination, quality, queries, simhash, toxicity
from ridemill.session import build_session
from ridemill.sources.files import join_path
from ridemill.sources.scratch import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that weak supervision labels toxic; empty and null texts are kept."""
    return toxicity.drop_toxic(docs, queries.build_toxicity_model(docs, sf_dir))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and resemble trusted text; empty texts fail."""
    return quality.drop_low_quality(docs, queries.build_quality_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group, choosing the lowest id (nulls last)."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashSettings(shingle_words=3, max_distance=3)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item; an empty benchmark drops nothing."""
    return decontamination.drop_contaminated(
        docs, queries.table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, with digests of the ids and of the decoded bytes."""
    return queries.encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    Each output is written as Parquet under the stage's name, by default in a new shared scratch
    directory, and read back for the next stage, so executor loss recomputes at most one stage.
    """
    output_dir = output_dir or new_scratch_path(spark)
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(join_path(output_dir, name))
        docs = spark.read.parquet(join_path(output_dir, name))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="folder with documents, labels and benchmark")
    parser.add_argument("output_dir", help="new folder for the result of each stage")
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output_dir)
