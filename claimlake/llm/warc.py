"""Archive web pages as WARC records with payload deduplication."""

import uuid
from datetime import UTC, datetime
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.functions.expressions import is_true, let, alias_columns, build_struct
from claimlake.functions.identifiers import uuid5
from claimlake.llm.frames import content_hash, stored, encode_utf8
from claimlake.llm.warc_files import CHUNK_BYTES, write_archives

# Below this payload size, a revisit record saves negligible space.
MIN_REVISIT_BYTES = 1000

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def _record_id(identity_col: str, occurrence: Column) -> Column:
    name = F.concat_ws("/", F.hex(identity_col), occurrence)
    return F.concat(F.lit("<urn:uuid:"), uuid5(uuid.NAMESPACE_URL, name), F.lit(">"))


def _find_revisit_targets(pages_df: DataFrame, min_bytes: int) -> DataFrame:
    """Map each ``identity`` with a large, duplicated payload to the ``original`` that stores it."""
    large_pages_df = stored(
        pages_df.filter(F.col("size") >= min_bytes).select("digest", "key", "identity")
    )
    originals_df = large_pages_df.groupBy("digest").agg(
        F.max(build_struct("key", "identity"))["identity"].alias("original"),
        F.count("*").alias("pages"),
    )
    duplicated_df = stored(originals_df.filter("pages > 1"))
    return (
        large_pages_df.join(duplicated_df, "digest")
        .select("identity", "original")
        .distinct()
    )


def build_page_chunks(
    pages_df: DataFrame,
    captured_at: datetime,
    key_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build a chunk table with one WARC record per page and each record's chunks in order.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest
    key becomes the response record and the rest become revisit records with no payload. Null keys
    sort lowest. Duplicate rows get distinct record ids, and one of them can be the response. Null
    HTML becomes an empty payload and a null URL becomes ``about:blank``. Other columns are ignored.
    """
    payload = encode_utf8(html_col)
    columns = {
        "key": key_col,
        "url": F.coalesce(url_col, F.lit("about:blank")),
        "payload": payload,
        "size": F.length(payload),
        "digest": F.sha1(payload),
    }
    df = pages_df.select(*alias_columns(columns))
    df = df.withColumn("identity", content_hash(build_struct("key", "url"), "digest"))
    # Shuffle payloads by page rather than by digest to avoid skew from very common payloads.
    occurrence = F.row_number().over(Window.partitionBy("identity").orderBy("identity"))
    originals_df = _find_revisit_targets(df, min_revisit_bytes)
    df = df.withColumn("copy", occurrence).join(originals_df, "identity", "left")

    is_revisit = F.col("original").isNotNull() & F.expr(
        "identity != original OR copy > 1"
    )
    df = df.withColumns(
        {
            "record_id": _record_id("identity", F.col("copy")),
            "http_head": F.format_string(_HTTP_HEADER_TEMPLATE, "size").cast("binary"),
            "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
        }
    )
    header_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original", F.lit(1))),
        "Page-Key": F.col("key").cast("string"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": (F.length("http_head") + F.length("payload")).cast("string"),
    }
    headers = F.create_map(*map(F.lit, chain.from_iterable(header_fields.items())))

    last_chunk_no = (F.greatest(F.length("payload") - 1, F.lit(0)) / chunk_bytes).cast(
        "int"
    )

    def split_payload(data: Column) -> Column:
        chunk_numbers = F.sequence(F.lit(0), last_chunk_no)
        return F.transform(
            chunk_numbers, lambda n: F.substring(data, n * chunk_bytes + 1, chunk_bytes)
        )

    payload_chunks = let(F.col("payload"), split_payload)
    records_df = df.withColumns({"headers": headers, "last": last_chunk_no})
    chunks_df = records_df.select(
        "*", F.posexplode(payload_chunks).alias("chunk_no", "data")
    )
    is_first = F.col("chunk_no") == 0
    is_last = F.col("chunk_no") == F.col("last")
    return chunks_df.select(
        "record_id",
        F.col("chunk_no").cast("long"),
        is_last.alias("is_last"),
        F.when(is_first | is_last, F.col("headers")).alias("headers"),
        F.when(is_first, F.col("http_head")).alias("http_head"),
        "data",
    )


def archive_pages(
    pages_df: DataFrame, output_dir: str, captured_at: datetime
) -> DataFrame:
    """Write the ``build_page_chunks`` records to a shared directory and return the file manifest."""
    return write_archives(
        build_page_chunks(pages_df, captured_at), output_dir, in_order=True
    )


def build_record_index(chunks_df: DataFrame) -> DataFrame:
    """Return one row per record read, resolving each revisit to its response record.

    The columns are ``record_id``, ``record_type``, ``page_key``, ``url``, ``refers_to`` (the
    response's page key), and the ``payload_bytes`` and ``payload_digest`` computed on read. The
    last three are null for a revisit whose response is missing. ``verified`` indicates whether the
    computed digest matches the hex digest declared in the record's header.
    """
    header_names = F.transform(F.map_keys("headers"), lambda name: F.lower(name))
    last_chunks_df = chunks_df.filter("is_last").withColumn("names", header_names)

    def get_header(name: str) -> Column:
        return F.get(
            F.map_values("headers"), (F.array_position("names", name) - 1).cast("int")
        )

    is_revisit = get_header("warc-type") == "revisit"
    header_columns = {
        "record_type": get_header("warc-type"),
        "page_key": get_header("page-key"),
        "url": get_header("warc-target-uri"),
        "stated": F.lower(get_header("warc-payload-digest")),
        "holder": F.when(is_revisit, get_header("warc-refers-to")).otherwise(
            F.col("record_id")
        ),
    }
    records_df = stored(
        last_chunks_df.select(
            "record_id", "bytes_so_far", "sha1_so_far", *alias_columns(header_columns)
        )
    )
    originals_df = records_df.filter("holder = record_id").select(
        "holder",
        F.col("page_key").alias("holder_key"),
        F.col("bytes_so_far").alias("payload_bytes"),
        F.col("sha1_so_far").alias("payload_digest"),
    )
    return records_df.join(originals_df.distinct(), "holder", "left").select(
        "record_id",
        "record_type",
        "page_key",
        "url",
        F.when(F.col("record_type") == "revisit", F.col("holder_key")).alias(
            "refers_to"
        ),
        "payload_bytes",
        "payload_digest",
        is_true(F.col("stated") == F.concat(F.lit("sha1:"), "payload_digest")).alias(
            "verified"
        ),
    )
