"""Read and write WARC archives as DataFrames of payload chunks.

Each payload is split into rows of `record_id`, `chunk_no` and at most `CHUNK_BYTES` bytes. The
writer and reader stream these rows through gzip and an incremental digest, so neither holds a whole
record in memory, and a payload can exceed Spark's size limit for a single value.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from io import BufferedReader
from itertools import chain, count, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat,
    explode,
    greatest,
    isnull,
    length,
    lit,
    nullif,
    regexp_replace,
    sequence,
    sha1,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shiftlens.llm.texts import text_key, sanitize_text
from shiftlens.operators.joins import lookup
from shiftlens.sources import storage
from shiftlens.sources.files import open_folder
from shiftlens.workspace import materialize_as_table

CHUNK_BYTES = 64 * 2**10
ARCHIVE_BYTES = 256 * 2**20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_GZIP_LEVEL = 4
_GZIP_WBITS = 31
_MAX_HEADER_BYTES = 16 * 2**20
_BATCH_BYTES = 4 * 2**20
_ROW_BYTES = 512

# A group of duplicates is deduplicated before the shuffle if it exceeds 1 / _COSTLY_GROUPS of the
# total bytes. Fewer than this many groups can qualify, which bounds the broadcast of their keys.
_COSTLY_GROUPS = 2**16

_FILES_SCHEMA = pa.schema(
    {"file_path": pa.string(), "size_bytes": pa.int64(), "records": pa.int64()}
)
_CHUNKS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "chunk": pa.binary(),
        "is_last": pa.bool_(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "file_path": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
    }
)


def archive_pages(
    pages: DataFrame,
    folder: str,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Write one record per page to a new `folder` and return the `write_archives` file listing.

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the smallest id
    is written as a response record and the rest as revisit records. The id is stored in the
    `Source-ID` header.

    A null payload is treated as empty and a null URL as `about:blank`. A null id sorts last and gets
    no `Source-ID` header. Large payloads are stored in full and processed in chunks of
    `chunk_bytes`. Rows with the same id, URL and payload are deduplicated into one record. Empty
    input produces no files, and other columns are ignored.

    Heavily duplicated payloads and rows are deduplicated map-side, so each is shuffled about once.
    The writer drops the few remaining duplicates.
    """
    content_key = text_key(payload_column)
    captures = pages.select(
        _record_id(col(id_column), col(url_column), content_key).alias("record_id"),
        col(id_column).alias("source_id"),
        col(url_column).alias("target_uri"),
        content_key.alias("content"),
        sanitize_text(payload_column).cast("binary").alias("payload"),
    )
    payload_size = length("payload").cast("long")
    with_metadata = captures.withColumns(
        {"payload_bytes": payload_size, "sha1": unhex(sha1("payload"))}
    )
    metadata = with_metadata.drop("payload")
    headers = materialize_as_table(metadata.groupBy(*metadata.columns).count())

    shuffle_bytes = col("count") * (col("payload_bytes") + _ROW_BYTES)
    threshold_bytes = (
        headers.agg(F.sum(shuffle_bytes)).first()[0] or 0
    ) // _COSTLY_GROUPS
    sort_key = struct(isnull("source_id").alias("unnamed"), "source_id", "record_id")
    originals = materialize_as_table(
        headers.where(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.min(sort_key)["record_id"].alias("original"),
            F.count("*").alias("captures"),
            (F.sum(shuffle_bytes) > threshold_bytes).alias("is_costly"),
        )
        .where(col("captures") > 1)
    )
    hot_payloads = originals.where("is_costly").select("content", "original")
    captures_to_chunk = captures.join(broadcast(hot_payloads), "content", "left").where(
        nullif("original", "record_id").isNull()
    )
    hot_records = headers.where((col("count") > 1) & (shuffle_bytes > threshold_bytes))
    chunks = _chunk_payloads(
        captures_to_chunk, hot_records.select("record_id"), chunk_bytes
    )

    headers = lookup(headers, originals, ["content"], spread_by=["record_id"])
    headers = headers.withColumn("refers_to", nullif("original", "record_id"))
    return write_archives(headers, chunks, folder)


def write_archives(
    headers: DataFrame,
    chunks: DataFrame,
    folder: str,
    *,
    content_type: str = "text/html; charset=utf-8",
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write records to a new `folder` and return each file's `file_path`, `size_bytes` and
    number of `records`.

    `headers` has `record_id`, `source_id`, `target_uri`, `payload_bytes`, the payload's `sha1` and
    `refers_to` (the original record's id, for revisits). `chunks` has `record_id`, a zero-based
    `chunk_no` and `chunk`. The job fails if chunks do not match their header's length and digest.

    Each file covers about `archive_bytes` of payloads, counting revisits, with one gzip member per
    record. Files are renamed to their final path only once complete, and task retries write
    identical bytes.
    """
    spark = headers.sparkSession
    if storage.child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    uri = storage.qualify_path(spark, folder)
    date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _iter_rows(batches)
        if (first_row := next(rows, None)) is None:
            return
        file_system, root = open_folder(uri)
        file_system.create_dir(root)
        name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
        temp_path = f"{root}/{name}.{uuid.uuid4().hex}.open"
        with file_system.open_output_stream(temp_path, buffer_size=2**20) as file:
            records = groupby(chain([first_row], rows), itemgetter("record_id"))
            for record_count, (_, record_rows) in enumerate(records, 1):
                _write_gzip_member(
                    file, _serialize_record(record_rows, date, content_type)
                )
            size = file.tell()
        file_system.move(temp_path, f"{root}/{name}")
        yield pa.record_batch([[name], [size], [record_count]], schema=_FILES_SCHEMA)

    # Revisit records need no chunks, but any they have are still shuffled and sorted.
    total_bytes = headers.agg(F.sum(col("payload_bytes") + _ROW_BYTES)).first()[0] or 0
    num_files = max(
        total_bytes // archive_bytes + 1, spark.sparkContext.defaultParallelism
    )
    source_id = col("source_id").cast("string").alias("source_id")
    header = struct(source_id, "target_uri", "payload_bytes", "sha1", "refers_to")
    return materialize_as_table(
        headers.select("record_id", lit(-1).alias("chunk_no"), header.alias("header"))
        .unionByName(
            chunks.select("record_id", "chunk_no", "chunk"), allowMissingColumns=True
        )
        .repartition(num_files, "record_id")
        .sortWithinPartitions("record_id", "chunk_no")
        .mapInArrow(write_partition, from_arrow_schema(_FILES_SCHEMA))
    )


def read_chunks(
    listing: DataFrame, folder: str, *, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the plain or gzipped archives in `listing`, whose `file_path` is relative to `folder`.

    Each row has `record_id`, `chunk_no`, `chunk` and `file_path`, plus the payload's cumulative
    length (`bytes_so_far`) and base32 SHA-1 (`digest_so_far`). Every record has at least one row.
    The row flagged `is_last` also has the record's `headers`, keyed by lowercase name. For HTTP
    records, the payload excludes the HTTP headers. A corrupt or truncated archive fails the job with
    an error naming the file.
    """
    uri = storage.qualify_path(listing.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = open_folder(uri)
        for path in (row["file_path"] for row in _iter_rows(batches)):
            with file_system.open_input_stream(
                f"{root}/{path}", compression=None
            ) as file:
                stream = (
                    gzip.open(file) if path.endswith(".gz") else BufferedReader(file)
                )
                try:
                    yield from _to_record_batches(
                        _iter_chunk_rows(stream, path, chunk_bytes)
                    )
                except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                    raise ValueError(
                        f"{path} is no sound WARC archive: {error}"
                    ) from error

    paths = listing.select("file_path").repartitionByRange(
        max(listing.count(), 1), "file_path"
    )
    return paths.mapInArrow(read_partition, from_arrow_schema(_CHUNKS_SCHEMA))


def index_records(chunks: DataFrame) -> DataFrame:
    """Return one row per `read_chunks` record, with its actual `payload_bytes` and `payload_digest`.

    Revisit records take these values from the original record, whose `source_id` is in `refers_to`.
    They are null if the original is not in `chunks`. `digest_ok` indicates whether the computed
    digest matches the declared one.
    """
    headers = col("headers")
    records = materialize_as_table(
        chunks.where("is_last").select(
            "record_id",
            "file_path",
            headers["source-id"].alias("source_id"),
            headers["warc-type"].alias("record_type"),
            headers["warc-target-uri"].alias("target_uri"),
            headers["warc-payload-digest"].alias("declared"),
            headers["warc-refers-to"].alias("original"),
            col("bytes_so_far").alias("payload_bytes"),
            col("digest_so_far").alias("payload_digest"),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    payload_columns = ["payload_bytes", "payload_digest"]
    non_revisits = records.where(~is_revisit)
    originals = non_revisits.select(
        col("record_id").alias("original"),
        col("source_id").alias("refers_to"),
        *payload_columns,
    )
    revisits = lookup(
        records.where(is_revisit).drop(*payload_columns),
        originals.dropDuplicates(["original"]),
        ["original"],
        spread_by=["record_id"],
        table_fits=False,
    )
    digest_ok = col("declared") == concat(lit("sha1:"), "payload_digest")
    all_records = revisits.unionByName(non_revisits, allowMissingColumns=True)
    return all_records.withColumn("digest_ok", digest_ok).drop("original", "declared")


def _chunk_payloads(
    captures: DataFrame, hot_record_ids: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Split payloads into chunk rows, deduplicating those of the few `hot_record_ids` map-side."""

    def split_into_chunks(rows: DataFrame) -> DataFrame:
        last_chunk_no = greatest(ceil(length("payload") / chunk_bytes) - 1, lit(0))
        first_byte = (col("chunk_no") * chunk_bytes + 1).cast("int")
        return rows.withColumn(
            "chunk_no", explode(sequence(lit(0), last_chunk_no))
        ).select(
            "record_id",
            "chunk_no",
            substring("payload", first_byte, chunk_bytes).alias("chunk"),
        )

    if hot_record_ids.isEmpty():
        return split_into_chunks(captures)
    broadcast_ids = broadcast(hot_record_ids)
    deduplicated = split_into_chunks(
        captures.join(broadcast_ids, "record_id", "semi")
    ).distinct()
    return split_into_chunks(captures.join(broadcast_ids, "record_id", "anti")).union(
        deduplicated
    )


def _record_id(*key_columns: Column) -> Column:
    """Build a name-based UUID, so that record ids are stable across task retries."""
    fields = (column.alias(str(index)) for index, column in enumerate(key_columns))
    uuid_pattern = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    digest = sha2(to_json(struct(*fields)), 256)
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _iter_rows(
    batches: Iterable[pa.RecordBatch], slice_size: int = 64
) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), slice_size):
            yield from batch.slice(offset, slice_size).to_pylist()


def _write_gzip_member(file: pa.NativeFile, chunks: Iterable[bytes]) -> None:
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_WBITS)
    for chunk in chunks:
        file.write(compressor.compress(chunk))
    file.write(compressor.flush())


def _serialize_record(
    rows: Iterator[dict], date: str, content_type: str
) -> Iterator[bytes]:
    """Serialize one record from its header row and chunk rows, skipping duplicate rows."""
    rows = (next(duplicates) for _, duplicates in groupby(rows, itemgetter("chunk_no")))
    first_row = next(rows)
    record_id = first_row["record_id"]
    header = first_row["header"]
    if header is None:
        raise ValueError(f"Record {record_id} has chunks but no header")
    size = header["payload_bytes"]
    original_id = header["refers_to"]
    http_header = _header_block(
        "HTTP/1.1 200 OK", {"Content-Type": content_type, "Content-Length": size}
    )
    fields = {
        "WARC-Type": "revisit" if original_id else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            header["target_uri"] or "about:blank", _URI_PUNCTUATION
        ),
        "WARC-Payload-Digest": f"sha1:{_base32(header['sha1'])}",
        "WARC-Refers-To": original_id,
        "WARC-Profile": original_id and _REVISIT_PROFILE,
        "Source-ID": header["source_id"]
        and quote(header["source_id"], _URI_PUNCTUATION),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + (0 if original_id else size),
    }
    yield _header_block("WARC/1.1", fields) + http_header
    if not original_id:
        digest = hashlib.sha1()
        for row in rows:
            digest.update(row["chunk"])
            size -= len(row["chunk"])
            yield row["chunk"]
        if size or digest.digest() != header["sha1"]:
            raise ValueError(
                f"The chunks of record {record_id} do not match its header"
            )
    yield b"\r\n\r\n"


def _header_block(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _iter_chunk_rows(stream: BinaryIO, path: str, chunk_bytes: int) -> Iterator[tuple]:
    while first_line := stream.readline(_MAX_HEADER_BYTES):
        if first_line.isspace():
            continue
        if not first_line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {first_line[:40]!r}")
        headers = _parse_fields(_read_header_lines(stream, _MAX_HEADER_BYTES))
        if not headers.get("content-length", "").isdecimal():
            raise ValueError("a record has no length")
        remaining = int(headers["content-length"])
        if headers.get("content-type", "").startswith("application/http"):
            remaining -= sum(
                map(len, _read_header_lines(stream, min(remaining, _MAX_HEADER_BYTES)))
            )

        digest, bytes_read = hashlib.sha1(), 0
        for chunk_no in count():
            chunk = stream.read(min(remaining, chunk_bytes))
            if remaining and not chunk:
                raise EOFError("it ends inside a record")
            digest.update(chunk)
            bytes_read = bytes_read + len(chunk)
            remaining = remaining - len(chunk)
            metadata = (
                not remaining,
                bytes_read,
                _base32(digest.digest()),
                path,
                None if remaining else headers,
            )
            yield headers.get("warc-record-id"), chunk_no, chunk, *metadata
            if not remaining:
                break


def _read_header_lines(stream: BinaryIO, limit: int) -> Iterator[bytes]:
    """Yield lines up to and including the next blank line, reading at most `limit` bytes."""
    while line := stream.readline(limit):
        yield line
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            return


def _parse_fields(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse header fields. A line starting with whitespace continues the previous field."""
    fields: dict[str, str] = {}
    name = None
    for line in (raw.decode(errors="replace") for raw in lines):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        elif ":" in line:
            raw_name, value = line.split(":", 1)
            name = raw_name.lower()
            fields[name] = value.strip()
    return fields


def _to_record_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    batch, size = [], 0
    for row in chain(rows, [None]):
        if batch and (row is None or size >= _BATCH_BYTES):
            yield pa.record_batch(list(map(list, zip(*batch))), schema=_CHUNKS_SCHEMA)
            batch, size = [], 0
        if row:
            batch.append(row)
            size += len(row[2]) + _ROW_BYTES


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()
