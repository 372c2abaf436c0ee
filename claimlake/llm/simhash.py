"""Near-duplicate detection with SimHash (Charikar, 2002).

Finding the groups reads each text once and never shuffles it. Fingerprints are deduplicated before
the search, so a text that makes up a third of the corpus costs no more than any other.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.expressions import build_struct
from claimlake.llm.components import connected_components
from claimlake.llm.frames import (
    content_hash,
    map_text_batches,
    stored,
    stores_result,
    unnest_row,
    nest_row,
)
from claimlake.llm.pigeonhole import BITS, find_spanning_edges
from claimlake.operators.keyed import deduplicate_by_key

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 2**16 - 1


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    packed = b"".join(
        _compute_fingerprint(text, shingle_words) for text in texts.to_pylist()
    )
    return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a long.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is 1 if it is set
    in the XXH64 of more than half of the shingles, so a tie gives 0. A text with fewer than
    ``shingle_words`` words is a single shingle. Null or blank text has fingerprint 0.
    """
    return map_text_batches(partial(_compute_fingerprints, shingle_words), "long", text)


@stores_result
def _find_representatives(
    rows: DataFrame, rank: Column, max_distance: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``leader``, the minimum ``rank`` in its component."""
    distinct_df = stored(rows.groupBy("fingerprint").agg(F.min(rank).alias("first")))
    components_df = connected_components(
        find_spanning_edges(distinct_df.select("fingerprint"), max_distance)
    )
    labeled_df = distinct_df.join(
        components_df.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    labeled_df = stored(
        labeled_df.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representatives_df = stored(
        labeled_df.groupBy("component").agg(F.min("first").alias("leader"))
    )
    return labeled_df.join(representatives_df, "component").select(
        "fingerprint", "leader"
    )


def find_near_duplicate_groups(
    docs_df: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the key, ``fingerprint`` and ``component_id`` of each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest key in the connected component. Blank texts are grouped like any others, and duplicate
    rows are preserved. A row with a null key is grouped by its text, and its ``component_id`` is
    null only if every key in its group is null. Other columns are ignored.
    """
    fingerprint = simhash(text_col, shingle_words).alias("fingerprint")
    hashed_df = stored(docs_df.select(F.col(key_col).alias("key"), fingerprint))
    labeled_df = hashed_df.join(
        _find_representatives(hashed_df, F.col("key"), max_distance), "fingerprint"
    )
    return labeled_df.select("key", "fingerprint", "leader").toDF(
        key_col, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per group, as defined by ``find_near_duplicate_groups``.

    The row with the smallest key is kept, nulls last. Ties are broken by a hash of the text.
    Among rows with the same key and text, an arbitrary one is kept.
    """
    row_hash = content_hash(key_col, text_col)
    rank = build_struct(unnamed=F.col(key_col).isNull(), key=key_col, identity=row_hash)
    fingerprint = simhash(text_col, shingle_words)
    hashed_df = stored(
        docs_df.select(rank.alias("rank"), fingerprint.alias("fingerprint"))
    )
    representatives_df = (
        _find_representatives(hashed_df, F.col("rank"), max_distance)
        .select("leader.identity")
        .distinct()
    )
    candidates_df = deduplicate_by_key(
        nest_row(docs_df, identity=row_hash), ["identity"]
    )
    return unnest_row(candidates_df.join(representatives_df, "identity", "left_semi"))
