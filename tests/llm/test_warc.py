"""Test WARC round trips, file format and streaming, and compare revisits with the reference SQL."""

import gzip
import hashlib
import io
import tracemalloc
from pathlib import Path

import duckdb
import pytest

from claimlake.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from claimlake.llm.warc import archive_pages, build_page_chunks, build_record_index
from claimlake.llm.warc_files import read_archives, read_chunks, write_archives
from claimlake.settings import RUN_TIME
from tests.comparing import assert_same_rows, connect, collect_rows, to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    prose,
    save,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic record that mimics the output of a third-party WARC writer.
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: resource\r\nwarc-record-id: <urn:x:1>\r\nNote: one\r\n two\r\n"
    b"Note: three\r\ncontent-length: 7\r\n\r\nab\r\n\r\nc\r\n\r\n"
)


def run_reference_sql(connection: duckdb.DuckDBPyConnection):
    return connection.sql(ARCHIVED_PAGES_SQL).to_arrow_table().to_pylist()


def test_query_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        collect_rows(archived_pages(spark, str(small_dir))),
        run_reference_sql(connect(small_dir)),
    )


def test_edge_case_pages_match_reference_sql(many_tasks, tmp_path):
    large_html = prose(1, 400)
    threshold_html = "é" * 500
    small_html = "x" * 999
    rows = [
        (page_id, None, html)
        for page_id, html in enumerate([*EDGE_CASE_TEXTS, THIRD_PARTY_WARC.decode()])
    ]
    rows += [
        (page_id, "http://a.test/", large_html) for page_id in (10, 12, 12, 11, None)
    ]
    rows += [
        (20, "a", threshold_html),
        (21, "b\r\nWARC-Type: revisit", threshold_html),
        (30, "", small_html),
    ]
    rows += [
        (31, "c", small_html),
        (40, "d", "ü" * 1_500_000),
        (41, "e", "ü" * 1_500_000),
    ]
    pages_df = with_conflicting_columns(
        make_df(many_tasks, rows, PAGES_SCHEMA), "payload", "digest", "copy"
    )
    result_df = archived_pages(many_tasks, save(tmp_path, pages=pages_df))
    assert_same_rows(collect_rows(result_df), run_reference_sql(connect(tmp_path)))
    revisits = to_sorted_tuples(
        result_df.filter("record_type = 'revisit'"), "page_id", "refers_to"
    )
    assert revisits == [(None, 12), (10, 12), (11, 12), (12, 12), (20, 21), (40, 41)]


def test_writes_standard_warc_records(spark, tmp_path):
    pages_df = make_df(spark, [(7, "http://a.test/", "né")], PAGES_SCHEMA)
    ((path, record_count, file_size),) = to_sorted_tuples(
        archive_pages(pages_df, str(tmp_path / "a b"), RUN_TIME)
    )
    file = Path(path.removeprefix("file:"))
    assert (record_count, file_size) == (1, file.stat().st_size)
    header, _, body = gzip.decompress(file.read_bytes()).partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert version == "WARC/1.1" and fields.pop("WARC-Record-ID").startswith(
        "<urn:uuid:"
    )
    assert fields == {
        "WARC-Type": "response",
        "WARC-Date": "2024-02-01T00:00:00Z",
        "WARC-Target-URI": "http://a.test/",
        "WARC-Payload-Digest": "sha1:" + hashlib.sha1("né".encode()).hexdigest(),
        "Page-Key": "7",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body) - 4),
    }
    assert body.startswith(b"HTTP/1.1 200") and body.endswith(
        "\r\n\r\nné\r\n\r\n".encode()
    )


def test_shuffled_chunks_round_trip_with_running_digests(spark, tmp_path):
    texts = ["", "x" * 100, prose(1, 300, "de"), prose(2, 50, "ru")]
    pages_df = make_df(
        spark,
        [(page_id, "u", text) for page_id, text in enumerate(texts)],
        PAGES_SCHEMA,
    )
    chunks_df = build_page_chunks(pages_df, RUN_TIME, chunk_bytes=33).repartition(5)
    files_df = write_archives(chunks_df, f"file://{tmp_path}", file_bytes=1)
    assert files_df.count() == len(texts)

    payloads = {}
    for chunk in collect_rows(
        read_archives(files_df, chunk_bytes=50).orderBy("record_id", "chunk_no")
    ):
        payload_prefix = payloads.get(chunk["record_id"], b"") + chunk["data"]
        payloads[chunk["record_id"]] = payload_prefix
        assert (
            chunk["bytes_so_far"] == len(payload_prefix) <= 50 * (chunk["chunk_no"] + 1)
        )
        assert chunk["sha1_so_far"] == hashlib.sha1(payload_prefix).hexdigest()
        assert chunk["is_last"] == (payload_prefix in map(str.encode, texts))
    assert sorted(payloads.values()) == sorted(map(str.encode, texts))


def test_writer_rejects_record_with_missing_chunk(spark, tmp_path):
    chunks_df = build_page_chunks(
        make_df(spark, [(1, "u", "abcdef")], PAGES_SCHEMA), RUN_TIME, chunk_bytes=2
    )
    with pytest.raises(Exception, match="incomplete or out of order"):
        write_archives(chunks_df.filter("chunk_no != 1"), str(tmp_path))


def test_reads_large_record_with_bounded_memory(tmp_path):
    path = tmp_path / "huge.warc"
    with path.open("wb") as file:
        file.truncate(
            file.write(b"WARC/1.1\r\nContent-Length: 67108864\r\n\r\n") + 2**26
        )
    tracemalloc.start()
    with path.open("rb") as stream:
        cumulative_sizes = [chunk.bytes_so_far for chunk in read_chunks(stream)]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (len(cumulative_sizes), cumulative_sizes[-1]) == (
        64,
        2**26,
    ) and peak_bytes < 2**22


def test_reads_third_party_warc_files(spark, tmp_path):
    (tmp_path / "other.warc").write_bytes(THIRD_PARTY_WARC)
    chunks_df = read_archives(
        make_df(spark, [(str(tmp_path / "other.warc"),), (None,)], "path string")
    )
    assert to_sorted_tuples(chunks_df, "headers.Note", "data") == [
        ("one two, three", b"ab\r\n\r\nc")
    ]
    index_df = build_record_index(chunks_df)
    assert to_sorted_tuples(
        index_df, "record_id", "record_type", "payload_bytes", "url", "verified"
    ) == [("<urn:x:1>", "resource", 7, None, False)]


@pytest.mark.parametrize(
    "damaged",
    [THIRD_PARTY_WARC[:-6], THIRD_PARTY_WARC[:30], THIRD_PARTY_WARC + b"stray"],
)
def test_reader_rejects_corrupt_archives(damaged):
    with pytest.raises(ValueError):
        list(read_chunks(io.BytesIO(damaged)))
