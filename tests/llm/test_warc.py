"""WARC archives round-trip losslessly through chunked writes and reads."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import zlib
from itertools import groupby
from unittest import mock

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from shiftlens.llm import warc
from shiftlens.llm.queries import read_corpus_table, run_archived_pages
from shiftlens.llm.warc import archive_pages, index_records, read_chunks, write_archives
from tests.llm.corpus import pages, make_prose
from tests.support.compare import collect_sorted_tuples

# Handwritten to mimic a third-party crawler: WARC 1.0, a folded header field, no compression.
THIRD_PARTY_ARCHIVE = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:a>\r\nContent-Length: 4\r\n\r\n"
    b"info\r\n\r\n"
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:b>\r\n"
    b"WARC-Target-URI:\r\n http://example.org/\r\nWARC-Payload-Digest: sha1:WRONG\r\n"
    b"Content-Type: application/http;msgtype=response\r\nContent-Length: 22\r\n\r\n"
    b"HTTP/1.0 200 OK\r\n\r\n\xff\x00\n\r\n\r\n"
)

HEADER_COLUMNS = (
    "record_id string, source_id int, target_uri string, payload_bytes long, sha1 binary, "
    "refers_to string"
)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_listing_df(spark, file_path: str):
    return spark.createDataFrame([(file_path,)], "file_path string")


def test_edge_case_pages_round_trip_in_chunks_with_running_digests(spark, tmp_path):
    long_text = "é" + make_prose(random.Random(1), 30_000)
    embedded_warc = "a\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n"
    rows = [
        (10, "http://example.org/a", long_text),
        (9, "http://example.org/b c\r\nWARC-Type: forged", long_text),
        (None, "http://example.org/d", long_text),
        (3, None, None),
        (4, "http://example.org/e", ""),
        *[(5, "http://example.org/f", embedded_warc)] * 2,
    ]
    files_df = archive_pages(pages(spark, rows), str(tmp_path), chunk_bytes=1001)
    chunks_df = read_chunks(files_df, str(tmp_path), chunk_bytes=4096)

    payloads = []
    sorted_chunks = chunks_df.orderBy("record_id", "chunk_no").collect()
    for _, record_chunks in groupby(sorted_chunks, lambda row: row.record_id):
        payload = b""
        for chunk_no, row in enumerate(record_chunks):
            payload += row.chunk
            assert row.chunk_no == chunk_no and len(row.chunk) <= 4096
            assert (row.bytes_so_far, row.digest_so_far) == (
                len(payload),
                digest(payload),
            )
        assert row.is_last
        payloads.append(payload.decode())
    assert sorted(payloads) == sorted([long_text, embedded_warc, "", "", "", ""])

    size = len(long_text.encode())
    index_df = index_records(chunks_df)
    assert collect_sorted_tuples(
        index_df, "source_id", "record_type", "refers_to", "payload_bytes"
    ) == [
        (None, "revisit", "9", size),
        ("10", "revisit", "9", size),
        ("3", "response", None, 0),
        ("4", "revisit", "3", 0),
        ("5", "response", None, len(embedded_warc)),
        ("9", "response", None, size),
    ]
    assert collect_sorted_tuples(index_df.select("digest_ok").distinct()) == [(True,)]


def test_writes_one_gzip_member_per_record_and_skips_dedup_of_small_payloads(
    spark, tmp_path
):
    duplicates_df = pages(spark, [(n, "http://example.org/", "same") for n in range(6)])
    files = archive_pages(duplicates_df, str(tmp_path), min_revisit_bytes=5).collect()
    assert sorted(row.file_path for row in files) == sorted(
        f.name for f in tmp_path.iterdir()
    )
    members = []
    for file in tmp_path.iterdir():
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert len(members) == sum(row.records for row in files) == 6
    for record in members:
        header, block = record.split(b"\r\n\r\n", 1)
        assert header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
        assert block.endswith(b"\r\n\r\nsame\r\n\r\n")
    with pytest.raises(FileExistsError):
        archive_pages(duplicates_df, str(tmp_path))


def test_reads_third_party_archive_and_flags_digest_mismatch(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(THIRD_PARTY_ARCHIVE)
    index_df = index_records(
        read_chunks(make_listing_df(spark, "a.warc"), str(tmp_path))
    )
    assert collect_sorted_tuples(
        index_df, "record_type", "target_uri", "payload_digest", "digest_ok"
    ) == [
        ("response", "http://example.org/", digest(b"\xff\x00\n"), False),
        ("warcinfo", None, digest(b"info"), None),
    ]


# These archives are intentionally corrupt.
@pytest.mark.parametrize(
    "name, content",
    [
        ("cut.warc", THIRD_PARTY_ARCHIVE[:-6]),
        ("cut.warc.gz", gzip.compress(THIRD_PARTY_ARCHIVE)[:-20]),
        ("text.warc", b"no archive"),
    ],
    ids=["cut", "cut gzip", "text"],
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, name, content):
    (tmp_path / name).write_bytes(content)
    with pytest.raises(PythonException, match=f"{name} is no sound WARC archive"):
        read_chunks(make_listing_df(spark, name), str(tmp_path)).collect()


def test_missing_chunk_fails_without_committing_archive(spark, tmp_path):
    headers_df = spark.createDataFrame(
        [("<urn:a>", 1, None, 4, hashlib.sha1(b"abcd").digest(), None)], HEADER_COLUMNS
    )
    chunks_df = spark.createDataFrame(
        [("<urn:a>", 0, b"ab")], ["record_id", "chunk_no", "chunk"]
    )
    with pytest.raises(PythonException, match="do not match"):
        write_archives(headers_df, chunks_df, str(tmp_path))
    assert not list(tmp_path.glob("*.warc.gz"))


def test_revisit_payloads_are_distributed_across_tasks(spark, tmp_path):
    payload = b"x" * 10_000
    size_and_sha1 = len(payload), hashlib.sha1(payload).digest()
    rows = [
        (f"<urn:{n}>", n, None, *size_and_sha1, "<urn:0>" if n else None)
        for n in range(99)
    ]
    headers_df = spark.createDataFrame(rows, HEADER_COLUMNS)
    chunks_df = headers_df.select(
        "record_id", lit(0).alias("chunk_no"), lit(payload).alias("chunk")
    )
    files_df = write_archives(
        headers_df, chunks_df, str(tmp_path), archive_bytes=10 * len(payload)
    )
    record_counts = [row.records for row in files_df.collect()]
    assert sum(record_counts) == len(rows) and max(record_counts) < 20


@pytest.mark.parametrize(
    ("costly_groups", "chunk_rows"), [(2**16, 4), (10, 6), (1, 704)]
)
def test_frequent_duplicates_are_dropped_before_the_shuffle(
    spark, tmp_path, monkeypatch, costly_groups, chunk_rows
):
    monkeypatch.setattr(warc, "_COSTLY_GROUPS", costly_groups)
    revisit_rows = [(n, "http://example.org/", "x" * 1500) for n in range(200)]
    duplicate_rows = [(200, None, "y" * 900)] * 301
    rare_rows = [(201, None, "z"), (201, None, "z"), (202, None, "z")]
    pages_df = pages(spark, revisit_rows + duplicate_rows + rare_rows)
    with mock.patch.object(warc, "write_archives", wraps=write_archives) as write_spy:
        files_df = archive_pages(pages_df, str(tmp_path), chunk_bytes=1000)
    assert write_spy.call_args.args[1].count() == chunk_rows

    index_df = index_records(read_chunks(files_df, str(tmp_path)))
    expected = [(str(n), "0" if n else None, digest(b"x" * 1500)) for n in range(200)]
    expected += [("200", None, digest(b"y" * 900)), ("201", None, digest(b"z"))]
    expected += [("202", "201", digest(b"z"))]
    assert collect_sorted_tuples(
        index_df, "source_id", "refers_to", "payload_digest"
    ) == sorted(expected)


def test_empty_input_produces_no_records(spark, tmp_path):
    files_df = archive_pages(pages(spark, []), str(tmp_path))
    assert index_records(read_chunks(files_df, str(tmp_path))).isEmpty()


def test_sample_pages_round_trip_with_matching_digests(spark, sample_dir):
    rows = read_corpus_table(spark, sample_dir, "pages").collect()
    expected = sorted(
        (r.page_id, len(r.html.encode()), digest(r.html.encode())) for r in rows
    )
    index_df = run_archived_pages(spark, sample_dir)
    assert (
        collect_sorted_tuples(index_df, "page_id", "payload_bytes", "payload_digest")
        == expected
    )
