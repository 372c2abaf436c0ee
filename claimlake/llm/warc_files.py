"""Read and write WARC 1.1 files as a table of chunks.

Each record has one row per payload chunk, keyed by ``record_id`` and ``chunk_no``. Tasks stream
between files and rows, so only a few chunks are in memory regardless of record size.

=================  ===========================================================================
``is_last``        Whether this is the record's last chunk. An empty payload has one empty chunk.
``headers``        WARC header fields; set on the first and last chunk.
``http_head``      HTTP status line and headers preceding the payload; set on the first chunk.
``data``           Raw payload bytes of this chunk.
``bytes_so_far``   Cumulative payload length, including this chunk; set on read.
``sha1_so_far``    Running hex SHA-1, covering the full payload on the last chunk; set on read.
=================  ===========================================================================

Executors open files through PyArrow, which supports mounted directories, HDFS and object stores.
"""

import hashlib
import io
import os
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, count
from typing import Any, BinaryIO, NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from claimlake.llm.frames import stored
from claimlake.sources.files import qualify_path

CHUNK_BYTES = 2**20
FILE_BYTES = 2**28

_MAX_HEADER_BYTES = 2**24
_BATCH_BYTES = 2**22
_RECORD_END = b"\r\n\r\n"
_GZIP_WBITS = 31
_CHUNK_ARROW_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "sha1_so_far": pa.string(),
    }
)


class Chunk(NamedTuple):
    record_id: str | None
    chunk_no: int
    is_last: bool
    headers: dict[str, str] | None
    http_head: bytes | None
    data: bytes
    bytes_so_far: int
    sha1_so_far: str


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if urlsplit(path).scheme in ("", "file"):
        return pyarrow.fs.LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))
    return pyarrow.fs.FileSystem.from_uri(path)


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first empty line, limited to ``max_bytes``."""
    header = bytearray()
    while line := stream.readline(min(max_bytes, _MAX_HEADER_BYTES) - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _fields(header: bytes) -> dict[str, str]:
    """Parse header fields, unfolding continuation lines and comma-joining repeated fields."""
    unfolded = (
        header.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ").decode(errors="replace")
    )
    fields: dict[str, str] = {}
    for line in unfolded.strip().split("\n"):
        name, _, value = line.partition(":")
        fields[name] = (
            f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
        )
    return fields


def read_chunks(stream: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Yield chunks from an uncompressed WARC stream. Raise ``ValueError`` if it is corrupt."""
    while version := stream.readline(_MAX_HEADER_BYTES):
        if version.isspace():
            continue
        headers = _fields(_read_header(stream, _MAX_HEADER_BYTES))
        normalized_headers = {name.lower(): value for name, value in headers.items()}
        record_id = normalized_headers.get("warc-record-id")
        length = normalized_headers.get("content-length", "")
        if not version.startswith(b"WARC/") or not length.isdecimal():
            raise ValueError(f"No WARC record starts at {version[:40]!r}.")
        is_http = (
            normalized_headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        )
        http_head = _read_header(stream, int(length)) if is_http else b""
        payload_size = int(length) - len(http_head)
        bytes_read = 0
        digest = hashlib.sha1()
        for chunk_no in count():
            read_size = min(chunk_bytes, payload_size - bytes_read)
            if len(data := stream.read(read_size)) < read_size:
                raise ValueError(f"The record {record_id} is cut off.")
            bytes_read += read_size
            digest.update(data)
            yield Chunk(
                record_id=record_id,
                chunk_no=chunk_no,
                is_last=bytes_read == payload_size,
                headers=(
                    headers if chunk_no == 0 or bytes_read == payload_size else None
                ),
                http_head=None if chunk_no else http_head,
                data=data,
                bytes_so_far=bytes_read,
                sha1_so_far=digest.hexdigest(),
            )
            if bytes_read == payload_size:
                break


def _to_record_batches(chunks: Iterator[Chunk]) -> Iterator[pa.RecordBatch]:
    for first_chunk in chunks:
        rows, estimated_bytes = [], 0
        for chunk in chain([first_chunk], chunks):
            rows.append(chunk)
            estimated_bytes += len(chunk.data) + 1024
            if estimated_bytes >= _BATCH_BYTES:
                break
        yield pa.record_batch(
            [list(values) for values in zip(*rows)], schema=_CHUNK_ARROW_SCHEMA
        )


def read_archives(files_df: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the WARC files in the ``path`` column into a chunk table, decompressing ``.gz`` files.

    Null paths are skipped. A corrupt file fails the job with an error naming the file rather than
    silently dropping records.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            fs, fs_path = _resolve_filesystem(path)
            with fs.open_input_stream(fs_path) as stream:
                try:
                    yield from _to_record_batches(
                        read_chunks(io.BufferedReader(stream, 2**16), chunk_bytes)
                    )
                except (OSError, ValueError) as error:
                    raise ValueError(f"{path} is damaged: {error}") from error

    paths_df = files_df.select("path").dropna()
    return paths_df.repartition(max(paths_df.count(), 1)).mapInArrow(
        read_partition, from_arrow_schema(_CHUNK_ARROW_SCHEMA)
    )


def _write_record(
    file: BinaryIO, chunks: Iterator[dict[str, Any]], record_id: str
) -> None:
    """Write the next record as a separate gzip member so that readers can seek to it."""
    compressor = zlib.compressobj(1, wbits=_GZIP_WBITS)
    for expected_chunk_no, chunk in enumerate(chunks):
        if (chunk["record_id"], chunk["chunk_no"]) != (record_id, expected_chunk_no):
            break
        file.write(compressor.compress(chunk["content"]))
        if chunk["is_last"]:
            file.write(compressor.compress(_RECORD_END) + compressor.flush())
            return
    raise ValueError(f"The chunks of {record_id} are incomplete or out of order.")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for start in range(0, len(batch), 16):
            yield from batch[start : start + 16].to_pylist()


def write_archives(
    chunks_df: DataFrame,
    output_dir: str,
    file_bytes: int = FILE_BYTES,
    in_order: bool = False,
) -> DataFrame:
    """Eagerly write a chunk table and return a file manifest: ``path``, ``records`` and ``bytes``.

    Files roll over once they reach ``file_bytes``. Set ``in_order`` to skip a shuffle when each
    record's chunks are already contiguous and ordered within a partition. Each task attempt writes
    uniquely named files and only successful attempts appear in the manifest, so read from the
    manifest instead of listing the directory. Empty input writes no files.
    """
    output_dir = qualify_path(chunks_df.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, fs_path = _resolve_filesystem(output_dir)
        fs.create_dir(fs_path)
        rows = _iter_rows(batches)
        for first_row in rows:
            file_name = f"{uuid.uuid4().hex}.warc.gz"
            num_records = 0
            with fs.open_output_stream(
                f"{fs_path}/{file_name}", None, buffer_size=2**20
            ) as file:
                for first_chunk in chain([first_row], rows):
                    _write_record(
                        file, chain([first_chunk], rows), first_chunk["record_id"]
                    )
                    num_records += 1
                    if (file_size := file.tell()) >= file_bytes:
                        break
            manifest_entry = {
                "path": f"{output_dir}/{file_name}",
                "records": num_records,
                "bytes": file_size,
            }
            yield pa.RecordBatch.from_pylist([manifest_entry])

    if not in_order:
        chunks_df = chunks_df.repartition("record_id").sortWithinPartitions(
            "record_id", "chunk_no"
        )
    header_lines = F.transform(
        F.map_entries("headers"),
        lambda field: F.concat(
            field.key, F.lit(": "), F.translate(field.value, "\r\n", "  ")
        ),
    )
    warc_header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), header_lines, F.lit("\r\n")
    ).cast("binary")
    data_with_headers = F.concat(
        warc_header, F.coalesce("http_head", F.lit(b"")), "data"
    )
    content = F.when(F.col("chunk_no") == 0, data_with_headers).otherwise(F.col("data"))
    serialized_df = chunks_df.select(
        "record_id", "chunk_no", "is_last", content.alias("content")
    )
    return stored(
        serialized_df.mapInArrow(
            write_partition, "path string, records long, bytes long"
        )
    )
