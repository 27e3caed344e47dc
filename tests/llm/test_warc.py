"""Test that WARC archives round-trip exactly and each index entry points to one complete record."""

import base64
import gzip
import hashlib
import json
import random
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from ridemill.errors import SettingsError
from ridemill.llm import queries, warc, warc_members
from ridemill.sources.stores import Stores
from tests.llm.texts import EDGE_CASE_TEXTS, to_multiset, pages

# Synthetic page content that mimics a WARC record boundary.
EMBEDDED_WARC_RECORD = (
    "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)

SUMMARY_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def expected_summary(rows: list[tuple], min_bytes: int = 0) -> list[tuple]:
    summary = []
    for id_, _, html in rows:
        payload = (html or "").encode()
        matching_ids = [
            i for i, _, other in rows if (other or "") == (html or "") and i is not None
        ]
        canonical_id = (
            max(matching_ids, default=None) if len(payload) >= min_bytes else id_
        )
        type_and_ref = (
            ("response", None) if canonical_id == id_ else ("revisit", canonical_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        summary.append((id_, len(payload), digest, *type_and_ref))
    return summary


def make_warc_record(record_type: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nNote: a\r\n b\r\nContent-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_indexed_members(archive_dir) -> list[bytes]:
    members = []
    for index_path in sorted(archive_dir.glob("*.idx")):
        archive = index_path.with_suffix("").read_bytes()
        end = 0
        for entry in map(json.loads, index_path.read_text().splitlines()):
            assert entry["offset"] == end
            end += entry["length"]
            members.append(gzip.decompress(archive[entry["offset"] : end]))
        assert end == len(archive)
    return members


@pytest.mark.parametrize("min_bytes", [0, 4])
def test_edge_case_pages_round_trip(spark, tmp_path, min_bytes, either_join):
    rows = [
        (n, f"http://a.org/{n}", html)
        for n, html in enumerate([*EDGE_CASE_TEXTS, EMBEDDED_WARC_RECORD])
    ]
    rows += [
        (30, None, EMBEDDED_WARC_RECORD),
        (30, None, EMBEDDED_WARC_RECORD),
        (-1, "a b\r\n\r\nPage-ID: 7", "one"),
    ]
    rows += [(None, "", EMBEDDED_WARC_RECORD), (None, "", "no id"), (None, "", "no id")]
    archive_dir = tmp_path / "new archive"
    warc.archive_pages(
        pages(spark, rows),
        str(archive_dir),
        datetime(2026, 1, 2, tzinfo=UTC),
        min_bytes,
    )

    actual_df = warc.read_pages(spark, str(archive_dir))
    expected = expected_summary(rows, min_bytes)
    assert to_multiset(actual_df.select(*SUMMARY_COLUMNS, "payload")) == to_multiset(
        (*summary, (html or "").encode() if summary[3] == "response" else None)
        for summary, (_, _, html) in zip(expected, rows)
    )
    members = read_indexed_members(archive_dir)
    headers = [
        warc_members.parse_header_fields(member.split(b"\r\n\r\n")[0])
        for member in members
    ]
    response_ids = {
        h["warc-record-id"] for h in headers if h["warc-type"] == "response"
    }
    assert {
        h["warc-refers-to"] for h in headers if h["warc-type"] == "revisit"
    } <= response_ids
    assert {h["warc-date"] for h in headers} == {"2026-01-02T00:00:00Z"}
    uris = {h["warc-target-uri"] for h in headers}
    assert {"about:blank", "a%20b%0D%0A%0D%0APage-ID:%207"} < uris


def test_normalise_preserves_third_party_records_byte_for_byte(spark, tmp_path):
    blocks = {
        "warcinfo": b"",
        "resource": random.Random(0).randbytes(3 << 20),
        "request": b"\r\n",
    }
    records = [
        make_warc_record(record_type, block) for record_type, block in blocks.items()
    ]
    stream = b"".join(records)
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    (input_dir / "a.1.warc.gz").write_bytes(gzip.compress(stream, 1))
    (input_dir / "a.2.warc.gz").write_bytes(
        gzip.compress(stream[:99]) + gzip.compress(stream[99:], 1)
    )
    (input_dir / "empty.warc.gz").write_bytes(gzip.compress(b""))

    summary_df = warc_members.normalise_archives(spark, str(input_dir), str(output_dir))
    assert sorted(row.records for row in summary_df.collect()) == [0, 3, 3]
    assert read_indexed_members(output_dir) == records * 2
    index_df = warc_members.read_index(spark, str(output_dir)).filter(
        "record_type != 'resource'"
    )
    records_df = warc_members.read_records(index_df.orderBy("offset", ascending=False))
    assert to_multiset(records_df.select("headers.note", "block")) == to_multiset(
        [("a b", b""), ("a b", b"\r\n")] * 2
    )
    with pytest.raises(SettingsError, match="already exists"):
        warc_members.normalise_archives(spark, str(input_dir), str(output_dir))


def test_corrupt_source_is_reported_and_leaves_no_output(spark, tmp_path):
    # Deliberately truncate the second record.
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress((make_warc_record("resource", b"x" * 50) * 2)[:-20])
    )
    with pytest.raises(PythonException, match="cut.warc.gz is damaged after 1 records"):
        warc_members.normalise_archives(
            spark, str(tmp_path / "cut.warc.gz"), str(tmp_path / "out")
        )
    assert not list((tmp_path / "out").iterdir())


def test_task_retry_is_idempotent_and_partial_output_is_ignored(spark, tmp_path):
    input_path = tmp_path / "a.warc.gz"
    output_dir = tmp_path / "out"
    input_path.write_bytes(gzip.compress(make_warc_record("resource", b"x") * 3))
    output_dir.mkdir()
    (output_dir / ".draft-of-a-lost-task").write_bytes(b"half a record")
    snapshots = []
    for _ in range(2):
        warc_members.normalise_file(
            Stores.of(spark), f"file:{input_path}", f"file:{output_dir}"
        )
        snapshots.append(
            {file.name: file.read_bytes() for file in output_dir.iterdir()}
        )
    assert snapshots[0] == snapshots[1] and len(snapshots[0]) == 3
    assert warc_members.read_index(spark, str(output_dir)).count() == 3


def test_empty_input(spark, tmp_path):
    warc.archive_pages(pages(spark, []), str(tmp_path / "out"))
    assert warc.read_pages(spark, str(tmp_path / "out")).collect() == []


def test_query_round_trips_all_pages(spark, data_dir):
    rows = queries.table(spark, data_dir, "pages").collect()
    assert to_multiset(queries.warc_round_trip(spark, data_dir)) == to_multiset(
        expected_summary(rows)
    )
