"""Queries that run the operators with production settings on the tables in a data directory.

The directory contains `documents` (doc_id, text), `labels` (doc_id, quality, toxic) for a subset
of the documents, `benchmark` (item_id, text) and `pages` (page_id, url, html). Vocabulary files
are read from the directory set in the `TOKENIZER_DIR` environment variable.
"""

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.errors import SettingsError
from ridemill.llm import bpe, decontamination, quality, simhash, toxicity, warc
from ridemill.llm.html_extraction import extract_main_text
from ridemill.llm.token_counts import TokenCounter, count_tokens
from ridemill.llm.url_filter import UrlRule, classify_urls
from ridemill.sources import dataset
from ridemill.sources.scratch import new_scratch_path

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

ENCODING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
COUNTING_VOCABULARY = "byte_bpe_50k.json"

NUM_FOLDS = 5


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full Parquet table from the data directory."""
    return spark.read.parquet(dataset.path(data_dir, name))


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under `TOKENIZER_DIR`."""
    if "TOKENIZER_DIR" not in os.environ:
        raise SettingsError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL that defines the expected result of the named query."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout split used to evaluate the toxicity model."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def build_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on `docs`, excluding held-out labels."""
    labels = table(docs.sparkSession, data_dir, "labels")
    return toxicity.fit_toxicity_model(docs, labels.filter(~held_out()))


def build_quality_model(docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """Fit a quality model on `docs`, using those labelled high quality as the trusted set."""
    positive_labels = table(docs.sparkSession, data_dir, "labels").filter("quality = 1")
    return quality.fit_quality_model(
        quality.filter_trusted_docs(docs, positive_labels), docs
    )


def encode_documents(docs: DataFrame) -> DataFrame:
    """Return each document's `token_ids`, token count, and digests of the ids and decoded text."""
    vocabulary = bpe.Vocabulary.from_file(get_tokenizer_path(ENCODING_VOCABULARY))
    token_ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return bpe.encode_texts(docs, vocabulary, with_decoded=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(token_ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to host reputation."""
    return classify_urls(table(spark, data_dir, "pages"), URL_RULES)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weakly supervised toxicity score, prediction and holdout flag."""
    docs = table(spark, data_dir, "documents")
    scores = toxicity.score_toxicity(docs, build_toxicity_model(docs, data_dir))
    predicted = (
        (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    return scores.select("doc_id", held_out().alias("held_out"), "score", predicted)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, quality score and filter result."""
    docs = table(spark, data_dir, "documents")
    return quality.evaluate_quality(docs, build_quality_model(docs, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_documents(table(spark, data_dir, "documents")).drop("token_ids")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive pages as normalised WARC records, read them back and return the record metadata."""
    archive_dir = new_scratch_path(spark)
    warc.archive_pages(table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_pages(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and the path of its container element."""
    texts = extract_main_text(table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, flagging those over the 1,024-token context length."""
    counter = TokenCounter.from_file(get_tokenizer_path(COUNTING_VOCABULARY))
    return count_tokens(table(spark, data_dir, "documents"), counter)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item ids."""
    docs, benchmark = (
        table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
