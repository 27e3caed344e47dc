"""Convert single-stream gzip WARC files into archives that support random access by record.

A single gzip stream is not splittable, so one task must read it from the start. Normalisation
decompresses it once, writes each record as a separate gzip member, and stores the member offsets
in a JSON Lines sidecar index. Tasks can then read just the records they need, in parallel. Spark
has no raw binary writer, so tasks open these files directly, using the session's storage settings.
"""

import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.errors import SettingsError, SourceError
from ridemill.llm import blocks
from ridemill.operators.lineage import checkpoint
from ridemill.sources.files import absolute_path, join_path, make_folder, path_exists
from ridemill.sources.stores import Stores

HEADER_TERMINATOR = b"\r\n\r\n"
INDEX_SUFFIX = ".idx"
INDEX_SCHEMA = (
    "archive string, offset long, length long, record_type string, target_uri string"
)

GZIP_WBITS = 16 + zlib.MAX_WBITS
COMPRESSION_LEVEL = 4
CHUNK_BYTES = 1 << 20

RECORD_SCHEMA = pa.schema(
    {"headers": pa.map_(pa.string(), pa.string()), "block": pa.binary()}
)


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after a record's version line into a dict keyed by lowercase name."""
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    fields = (line.partition(":") for line in lines if line)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _read_next_header(stream: BinaryIO) -> bytes:
    """Read the next record's header and terminating blank line, or return empty bytes at EOF."""
    while (line := stream.readline(CHUNK_BYTES)).isspace():
        continue
    if line and not line.startswith(b"WARC/"):
        raise ValueError("a record does not start with its version")
    lines = [line]
    while line and line != b"\r\n":
        if not (line := stream.readline(CHUNK_BYTES)):
            raise EOFError("the file ends inside a header")
        lines.append(line)
    return b"".join(lines)


def write_gzip_members(source: BinaryIO, target: BinaryIO) -> Iterator[dict]:
    """Write each record of a decompressed stream as a gzip member and yield its index entry.

    Records are streamed in chunks, so memory usage is independent of record and file size.
    """
    offset = 0
    while header := _read_next_header(source):
        fields = parse_header_fields(header)
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record has no Content-Length")
        compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=GZIP_WBITS)
        length = target.write(compressor.compress(header))
        remaining = int(fields["content-length"])
        while remaining:
            if not (chunk := source.read(min(remaining, CHUNK_BYTES))):
                raise EOFError("the file ends inside a record")
            length += target.write(compressor.compress(chunk))
            remaining -= len(chunk)
        length += target.write(
            compressor.compress(HEADER_TERMINATOR) + compressor.flush()
        )
        record_type = fields.get("warc-type")
        uri = fields.get("warc-target-uri")
        yield {
            "offset": offset,
            "length": length,
            "record_type": record_type,
            "target_uri": uri,
        }
        offset += length


@contextmanager
def _atomic_write(stores: Stores, folder: str, filename: str) -> Iterator[BinaryIO]:
    """Yield a stream to a hidden temporary file that is renamed to `filename` on success."""
    fs, fs_path = stores.locate(folder)
    temp_path = join_path(fs_path, f".{uuid.uuid4().hex}")
    stream = fs.open_output_stream(temp_path, compression=None, buffer_size=CHUNK_BYTES)
    try:
        with stream:
            yield stream
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, join_path(fs_path, filename))


def normalise_file(stores: Stores, source: str, folder: str) -> dict:
    """Write one source file's archive and sidecar index within a task, and return a summary."""
    stem = source.rpartition("/")[2].partition(".")[0]
    filename = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    fs, fs_path = stores.locate(source)
    record_count = 0
    with (
        fs.open_input_stream(fs_path, compression=None) as compressed,
        _atomic_write(stores, folder, filename + INDEX_SUFFIX) as index,
        _atomic_write(stores, folder, filename) as archive,
    ):
        try:
            for entry in write_gzip_members(
                gzip.GzipFile(fileobj=compressed, mode="rb"), archive
            ):
                index.write(json.dumps({"archive": filename, **entry}).encode() + b"\n")
                record_count += 1
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            raise SourceError(
                f"{source} is damaged after {record_count} records: {error}"
            ) from error
    return {
        "source": source,
        "archive": join_path(folder, filename),
        "records": record_count,
    }


def normalise_archives(spark: SparkSession, source_path: str, folder: str) -> DataFrame:
    """Rewrite the gzipped WARC files at `source_path` to a new `folder`, with sidecar indexes.

    Returns the `source`, `archive` and number of `records` for each file. Record bytes and order
    are preserved regardless of the source's gzip member boundaries. Output names and contents are
    deterministic and each file is written atomically, so tasks can safely fail or be retried. A
    corrupt source fails the job with an error naming it; an empty one produces an empty archive.
    """
    if path_exists(spark, folder):
        raise SettingsError(f"{folder} already exists; archives go into a new folder")
    files = spark.read.format("binaryFile").load(source_path).select("path")
    make_folder(spark, folder)
    folder, stores = absolute_path(spark, folder), Stores.of(spark)

    def normalise_partition(batches: blocks.Batches) -> blocks.Batches:
        for batch in batches:
            for source in batch["path"].to_pylist():
                yield pa.RecordBatch.from_pylist(
                    [normalise_file(stores, source, folder)]
                )

    summary_schema = "source string, archive string, records long"
    return checkpoint(blocks.map_batches(files, normalise_partition, summary_schema))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's sidecar indexes: one row per record, with its `archive` path."""
    reader = spark.read.schema(INDEX_SCHEMA).option(
        "pathGlobFilter", f"*{INDEX_SUFFIX}"
    )
    archive_path = F.concat(F.lit(absolute_path(spark, folder) + "/"), "archive")
    return reader.json(folder, mode="FAILFAST").withColumn("archive", archive_path)


def _fetch_records(stores: Stores, entries: list[dict]) -> Iterator[dict]:
    for archive, members in groupby(entries, itemgetter("archive")):
        fs, fs_path = stores.locate(archive)
        with fs.open_input_file(fs_path) as file:
            buffer_start, buffer = 0, b""
            for offset, length in map(itemgetter("offset", "length"), members):
                # Read ahead so that adjacent records are fetched in a single request.
                if not buffer_start <= offset <= buffer_start + len(buffer) - length:
                    buffer_start, buffer = offset, file.read_at(
                        max(length, CHUNK_BYTES), offset
                    )
                member = buffer[offset - buffer_start : offset - buffer_start + length]
                header, _, body = zlib.decompress(member, GZIP_WBITS).partition(
                    HEADER_TERMINATOR
                )
                yield {
                    "headers": parse_header_fields(header),
                    "block": body[: -len(HEADER_TERMINATOR)],
                }


def read_records(index: DataFrame) -> DataFrame:
    """Read `headers` (keyed by lowercase name) and `block` for any subset of index rows."""
    stores = Stores.of(index.sparkSession)

    def read_partition(batches: blocks.Batches) -> blocks.Batches:
        records, buffered_bytes = [], 0
        for batch in batches:
            for record in _fetch_records(stores, batch.to_pylist()):
                records.append(record)
                buffered_bytes += len(record["block"])
                if buffered_bytes >= blocks.BLOCK_BYTES or len(records) >= len(batch):
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    members = index.select("archive", "offset", "length")
    return blocks.map_batches(
        members, read_partition, "headers map<string, string>, block binary"
    )
