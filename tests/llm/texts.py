"""Synthetic texts and DataFrame builders for the LLM tests."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridemill.sources.literals import create_small_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ñé".split()

# Names the operators use for their own output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    """count found id identity row score kept n_words fingerprint root component_id
    token_ids n_tokens hit_words label chance host path rule verdict sha1 payload original block
    paths message problems step link source calls call_id col""".split()
)


def prose(seed: int, num_words: int = 120) -> str:
    """Generate text in a small synthetic language with skewed word frequencies."""
    rng = random.Random(seed)
    lengths = rng.choices([1, 2, 3], [3, 4, 2], k=num_words)
    return " ".join("".join(rng.choices(SYLLABLES, k=length)) for length in lengths)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "two words",
    "ÄÖÜ İstanbul ǅ ß ﬁ, naïve\u00a0café\u2003x\u0085y\x1cz\x00",
    "漢字かな交じり文 🙂🙂🙂 👩‍👩‍👧 ٣٤٥ ½",
    "it's we'LL they've   spaced \n\n  out  \n",
    "<|endoftext|> a<|endoftext|><|endoftext|>  <|endoftext|",
    "same line\nsame line\n \n \n\nsame line\r\nsame line",
    "a" * 3001 + " " + "=" * 1025 + " " * 2000 + "ab" * 700,
    "# * $ % & | < > " + "la " * 40,
    prose(0, 450_000),
]


def table(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """Create a multi-partition DataFrame with dummy columns to expose name collisions."""
    schema = StructType.fromDDL(ddl)
    df = create_small_df(spark, [dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = [
        name for name in (*CONFLICTING_COLUMN_NAMES, "a.b") if name not in schema.names
    ]
    return df.coalesce(3).withColumns(dict.fromkeys(extra_columns, F.lit("clash")))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, "page_id long, url string, html string")


def edge_case_documents() -> list[tuple]:
    """Return the edge-case texts with IDs, plus a duplicate row, a duplicate ID and a null ID."""
    return [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (4, prose(1)), (None, prose(2))]


def to_multiset(data) -> Counter:
    """Convert a DataFrame or iterable of rows to a multiset for order-independent comparison."""
    rows = data.collect() if isinstance(data, DataFrame) else data
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )
