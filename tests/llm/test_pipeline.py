"""Test that each pipeline stage drops the documents it targets. All documents are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from ridemill.llm import bpe, queries
from tests.llm.texts import to_multiset, prose

COLUMNS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "score": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}


def write_dataset(output_dir, **tables: list[tuple]) -> str:
    for name, columns in COLUMNS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def test_each_stage_drops_expected_rows_and_clean_documents_are_encoded(
    spark, tmp_path
):
    clean_rows = [(n, prose(n)) for n in range(60)] + [
        (None, prose(60)),
        (61, prose(61, 30_000)),
    ]
    dropped_by_stage = {
        "toxicity": [
            (100 + n, f"{prose(100 + n)} stupid pathetic clown") for n in range(8)
        ],
        "quality_rules": [
            (200, None),
            (201, ""),
            (202, prose(202, 500).replace(" ", "$$$ ")),
        ],
        "simhash_near_dedup": [
            clean_rows[0],
            (300, prose(1)),
            (301, clean_rows[-1][1] + " ba"),
        ],
        "benchmark_decontamination": [(400, f"{prose(400)} {prose(999, 12)}")],
    }
    remaining = clean_rows + [row for rows in dropped_by_stage.values() for row in rows]
    labels = [(n, 1, 0) for n in [*range(40), 61]] + [(100 + n, 1, 1) for n in range(5)]
    labels += [(41, None, None), (None, 1, 1), labels[0]]
    input_dir = write_dataset(
        tmp_path, documents=remaining, labels=labels, benchmark=[(1, prose(999, 12))]
    )

    encoded_df = corpus_pipeline.run(spark, input_dir, str(tmp_path / "stages"))
    remaining = to_multiset(remaining)
    for stage, rows in dropped_by_stage.items():
        stage_df = spark.read.parquet(str(tmp_path / "stages" / stage))
        remaining -= to_multiset(rows)
        assert stage_df.columns == list(COLUMNS["documents"]), stage
        assert to_multiset(stage_df.drop("score")) == remaining, stage
    vocabulary = bpe.Vocabulary.from_file(
        queries.get_tokenizer_path(queries.ENCODING_VOCABULARY)
    )
    assert to_multiset(bpe.decode_ids(encoded_df, vocabulary)) == to_multiset(
        (i, text.encode()) for i, text in clean_rows
    )


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_dataset(tmp_path)).collect() == []
