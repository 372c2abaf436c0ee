"""Exact substring deduplication: remove every repeated passage in a corpus (Lee et al., 2022).

An index of the full corpus would not fit on one machine, so shards are indexed independently:

1. Each minimum-length window gets an anchor, shared by identical windows. Only anchors are
   shuffled, and windows whose anchor occurs once are not indexed.
2. The remaining windows are extracted as excerpts. Their routing key is the first text block
   containing their anchor, which co-locates identical windows without fragmenting long passages.
3. Identical excerpts are deduplicated and counted. Each task builds run-length indexes over
   complete key groups and marks where the matching statistics reach the minimum length.
4. A skewed key that is too large for one index, such as boilerplate in a third of all documents,
   is split recursively using longer anchors, down to single windows if necessary.

Hashes are used only for routing. Duplicates are identified by comparing the actual bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.expressions import let, alias_columns
from claimlake.llm.anchors import WindowRuns, group_windows_by_anchor
from claimlake.llm.arrays import (
    binary_array,
    flatten_binary,
    byte_lengths,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    iter_batch_slices,
    rebatch_by_key,
)
from claimlake.llm.frames import (
    BLOCK_BYTES,
    content_hash,
    stored,
    stores_result,
    unnest_row,
    encode_utf8,
    nest_row,
)
from claimlake.llm.run_length_index import MAX_SYMBOLS, build_index
from claimlake.operators.frames import with_columns_evaluated_once
from claimlake.operators.joins import lookup

MIN_BYTES = 200
# Bytes of distinct text per index. Building an index takes about 80 times as much memory.
INDEX_BYTES = 2**20

_ANCHOR_BYTES = 40
_BLOCK_BITS = 11
_REFINEMENT = 6
_WINDOW_RUN_SCHEMA = "source binary, start long, stop long, route long, hits long"
_EXCERPT_SCHEMA = (
    "source binary, offset long, route long, copies long, hits long, content binary"
)
_SPAN_SCHEMA = "source binary, start long, stop long"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class _Level:
    """Parameters and ``mapInArrow`` functions for one level of routing granularity.

    A source is a document at the first level and an excerpt of an oversized key group after that.

    Attributes:
        window: Minimum length of a repeated passage, in bytes.
        width: Number of candidate anchor substrings per window.
        longest: Maximum number of windows per excerpt.
    """

    window: int
    width: int
    longest: int
    index_bytes: int

    def finer(self) -> "_Level":
        width = -(-self.width // _REFINEMENT)
        return _Level(self.window, width, width, self.index_bytes)

    def list_anchors(self, sources: Batches) -> Batches:
        for batch, window_runs in self._anchored(sources):
            columns = window_runs._asdict()
            yield pa.record_batch(
                {"source": batch["source"].take(columns.pop("row")), **columns}
            )

    def cut_as_listed(self, sources: Batches) -> Batches:
        for batch in sources:
            rows = parent_indices(batch["stretches"].value_lengths().to_numpy())
            fields = (
                field.to_numpy() for field in batch["stretches"].flatten().flatten()
            )
            yield from self._excerpts(batch, WindowRuns(rows, *fields).merged())

    def cut_at_anchors(self, sources: Batches) -> Batches:
        for batch, window_runs in self._anchored(sources):
            yield from self._excerpts(batch, window_runs)

    def mark(self, excerpts: Batches) -> Batches:
        """Yield repeated spans, batching as many complete key groups as fit into each index."""
        for batch in rebatch_by_key(excerpts, "route"):
            group_offsets = run_offsets(batch["route"].to_numpy())
            group_sizes = np.add.reduceat(
                byte_lengths(batch["content"]) + 1, group_offsets[:-1]
            )
            for group_slice in iter_batch_slices(group_sizes, self.index_bytes):
                shard = batch[
                    group_offsets[group_slice.start] : group_offsets[group_slice.stop]
                ]
                index = build_index(
                    *flatten_binary(shard["content"]), shard["copies"].to_numpy()
                )
                is_repeated = index.matching_statistics() >= self.window
                starts, stops = (
                    np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
                )
                rows = np.searchsorted(index.offsets, starts, "right") - 1
                yield pa.record_batch(
                    {
                        "source": shard["source"].take(rows),
                        "start": starts - index.offsets[rows],
                        "stop": stops - index.offsets[rows] + self.window - 1,
                    }
                )

    def _anchored(
        self, sources: Batches
    ) -> Iterator[tuple[pa.RecordBatch, WindowRuns]]:
        for batch in sources:
            for batch_slice in iter_batch_slices(
                byte_lengths(batch["content"]), BLOCK_BYTES // 4
            ):
                data, offsets = flatten_binary(batch["content"][batch_slice])
                yield batch[batch_slice], group_windows_by_anchor(
                    data, offsets, self.window, self.width
                )

    def _excerpts(self, sources: pa.RecordBatch, window_runs: WindowRuns) -> Batches:
        data, offsets = flatten_binary(sources["content"])
        copy_counts = sources["copies"].to_numpy()
        window_runs = window_runs.cut(self.longest)
        sizes = window_runs.stop - window_runs.start + self.window - 1
        for batch_slice in iter_batch_slices(sizes, BLOCK_BYTES):
            rows, starts, _, routing_keys, hits = (
                values[batch_slice] for values in window_runs
            )
            content = data[concat_ranges(offsets[rows] + starts, sizes[batch_slice])]
            yield pa.record_batch(
                {
                    "source": sources["source"].take(rows),
                    "offset": starts,
                    "route": routing_keys,
                    "copies": copy_counts[rows],
                    "hits": copy_counts[rows] * hits,
                    "content": binary_array(
                        content, counts_to_offsets(sizes[batch_slice])
                    ),
                }
            )


def _filter_shared_routing_keys(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Keep rows whose routing key has more than one hit, and add the per-key ``aggregates``."""
    # Derive the join key from an aggregate to force a separate shuffle. Otherwise adaptive query
    # execution cannot split a skewed partition.
    key_stats_df = df.groupBy(F.col("route").alias("group")).agg(
        F.min("route").alias("route"),
        F.sum("hits").alias("total"),
        *alias_columns(aggregates),
    )
    return df.join(
        key_stats_df.filter("total > 1").select("route", *aggregates), "route"
    )


def _extract_candidate_excerpts(sources: DataFrame, level: _Level) -> DataFrame:
    """Extract the document excerpts whose anchors occur more than once."""
    window_runs_df = stored(sources.mapInArrow(level.list_anchors, _WINDOW_RUN_SCHEMA))
    doc_prefix = F.shiftleft(F.xxhash64("source"), 31 - _BLOCK_BITS)
    shared_df = _filter_shared_routing_keys(
        window_runs_df, home=F.min(doc_prefix + F.shiftright("start", _BLOCK_BITS))
    )
    sorted_runs = F.sort_array(F.collect_set(F.struct("start", "stop", "home", "hits")))
    source_runs_df = shared_df.groupBy("source").agg(sorted_runs.alias("stretches"))
    return lookup(sources, source_runs_df, ["source"], "inner").mapInArrow(
        level.cut_as_listed, _EXCERPT_SCHEMA
    )


def _find_repeated_spans(excerpts_df: DataFrame, level: _Level) -> DataFrame:
    """Return spans covering exactly the repeated bytes, as source offsets. Spans may overlap."""
    excerpts_df = stored(
        excerpts_df.withColumn("excerpt", content_hash("route", "content"))
    )
    distinct_df = excerpts_df.groupBy(
        "route", F.col("excerpt").alias("source"), "content"
    ).agg(F.sum("copies").alias("copies"), F.sum("hits").alias("hits"))
    # At width 1, windows with the same anchor are identical, so no key group is oversized.
    is_oversized = (F.sum(F.length("content") + 1) > level.index_bytes) & F.lit(
        level.width > 1
    )
    distinct_df = stored(_filter_shared_routing_keys(distinct_df, crowded=is_oversized))

    # Indexing is much slower per byte than a scan, so Spark must not coalesce these partitions.
    num_partitions = int(
        excerpts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned_df = distinct_df.filter("NOT crowded").repartition(
        num_partitions, "route"
    )
    spans_df = partitioned_df.sortWithinPartitions("route").mapInArrow(
        level.mark, _SPAN_SCHEMA
    )
    if not (oversized_df := distinct_df.filter("crowded")).isEmpty():
        next_level = level.finer()
        split_df = oversized_df.repartition(num_partitions, "source").mapInArrow(
            next_level.cut_at_anchors, _EXCERPT_SCHEMA
        )
        spans_df = spans_df.unionByName(_find_repeated_spans(split_df, next_level))

    # Merge before joining so an excerpt's many small spans don't fan out to all of its copies.
    matched_df = lookup(
        excerpts_df, _merge_spans(spans_df), {"source": "excerpt"}, "inner"
    )
    exploded_df = matched_df.select("source", "offset", F.inline("spans"))
    return exploded_df.selectExpr(
        "source", "offset + start AS start", "offset + stop AS stop"
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into one sorted array per source."""
    grouped_df = spans_df.groupBy("source").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")
    )
    bounds_df = with_columns_evaluated_once(
        grouped_df, starts=F.sort_array("spans.start"), stops=F.sort_array("spans.stop")
    )
    # With starts and stops sorted independently, a start greater than the previous stop is a gap.
    merged_starts = F.filter(
        "starts", lambda start, i: (i == 0) | (start > F.get("stops", i - 1))
    )
    merged_stops = F.filter(
        "stops", lambda stop, i: stop < F.coalesce(F.get("starts", i + 1), stop + 1)
    )
    merged_spans = F.arrays_zip(
        merged_starts.alias("start"), merged_stops.alias("stop")
    )
    return bounds_df.select("source", merged_spans.alias("spans"))


@stores_result
def _find_spans_by_source(sources: DataFrame, level: _Level) -> DataFrame:
    return _merge_spans(
        _find_repeated_spans(_extract_candidate_excerpts(sources, level), level)
    )


def _with_kept_parts(
    docs_df: DataFrame, key: str, text: str, min_bytes: int, index_bytes: int
) -> DataFrame:
    """Return each input ``row`` with its repeated ``spans`` and the ``parts`` outside them."""
    if min_bytes < 1 or not min_bytes < index_bytes <= MAX_SYMBOLS:
        raise ValueError(f"Give 0 < min_bytes < index_bytes <= {MAX_SYMBOLS}.")
    width = min_bytes - min(_ANCHOR_BYTES, -(-min_bytes // 2)) + 1
    level = _Level(min_bytes, width, 2**_BLOCK_BITS + width, index_bytes)
    nested_df = nest_row(docs_df, source=content_hash(key, text))
    content = encode_utf8(F.col("row")[text])
    sources = nested_df.select(
        "source", content.alias("content"), F.lit(1).cast("long").alias("copies")
    )
    spans_df = _find_spans_by_source(sources, level)
    joined_df = nested_df.join(spans_df, "source", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    return joined_df.withColumn("parts", let(content, _extract_between_spans))


def _extract_between_spans(content: Column) -> Column:
    starts = F.array_prepend(F.col("spans.stop").cast("array<int>"), 0)
    stops = F.array_append(F.col("spans.start").cast("array<int>"), F.length(content))
    return F.zip_with(
        starts, stops, lambda start, stop: F.substring(content, start + 1, stop - start)
    )


def _decode_complete_chars(part: Column) -> Column:
    """Decode UTF-8 bytes, dropping any truncated multi-byte character at either end."""
    partial_char_pattern = r"\A[\x80-\xBF]+|([\xC0-\xDF]|[\xE0-\xEF][\x80-\xBF]?|[\xF0-\xF7][\x80-\xBF]{0,2})\z"
    trimmed = F.regexp_replace(F.decode(part, "ISO-8859-1"), partial_char_pattern, "")
    repaired = F.encode(trimmed, "ISO-8859-1").cast("string")
    return F.coalesce(F.try_validate_utf8(part.cast("string")), repaired)


def find_repeated_passages(
    docs_df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_bytes: int = MIN_BYTES,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Add ``repeated_spans`` and ``kept_bytes`` (the bytes outside those spans) to each row.

    Text is compared as UTF-8 bytes. Spans are the maximal ``[start, stop)`` byte ranges covered by
    substrings of length ``min_bytes`` that also occur elsewhere, in the same text or another.
    Every occurrence is marked, including overlapping ones and those in duplicate rows. Null text
    is treated as empty. ``key`` only distributes duplicate texts across tasks, so it may be null
    or non-unique. ``index_bytes`` affects performance but not the result.
    """
    parts_df = _with_kept_parts(docs_df, key, text, min_bytes, index_bytes)
    kept_bytes = F.concat_ws("", F.col("parts").cast("array<string>")).cast("binary")
    return unnest_row(parts_df, repeated_spans="spans", kept_bytes=kept_bytes)


def remove_repeated_passages(
    docs_df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_bytes: int = MIN_BYTES,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Remove the spans found by ``find_repeated_passages`` from the text column.

    Characters partially covered by a span are also removed, and rows left with only whitespace
    are dropped. Other columns and rows without spans, including null or empty text, are unchanged.
    """
    parts_df = _with_kept_parts(docs_df, key, text, min_bytes, index_bytes)
    has_no_spans = F.size("spans") == 0
    remaining_text = F.concat_ws("", F.transform("parts", _decode_complete_chars))
    parts_df = parts_df.withColumn(
        "rest", F.when(has_no_spans, F.col("row")[text]).otherwise(remaining_text)
    )
    return unnest_row(
        parts_df.filter(has_no_spans | F.col("rest").rlike(r"\S")), **{text: "rest"}
    )
