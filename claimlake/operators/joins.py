"""Joins for large inputs with skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.expressions import all_of, alias_columns
from claimlake.operators.frames import union_by_name
from claimlake.operators.ordered import with_preceding_aggregates

# Size limit for explicit broadcast hints.
BROADCAST_BYTES = 32 * 2**20

_HASH_BYTES = 32


def broadcast_if_small(df: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint if ``size``, in bytes, is within the broadcast limit."""
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def prefilter_by_keys(
    table: DataFrame, keys: DataFrame, count: int | None = None
) -> DataFrame:
    """Filter a large table to rows matching ``keys``, allowing rare false positives.

    A micro-batch needs only a few rows of a lookup table, so the rest are dropped before
    parsing. The semi join uses hashes of the distinct keys, which have a fixed size regardless
    of the key values. ``keys`` should be cached; passing its row ``count``, if small, avoids a
    count job.
    """
    key_hash = F.xxhash64(*keys.columns)
    hashes_df = keys.distinct().select(key_hash.alias("_wanted"))
    if count is None or count * _HASH_BYTES > BROADCAST_BYTES:
        count = hashes_df.count()
    hashes_df = broadcast_if_small(hashes_df, count * _HASH_BYTES)
    return table.join(hashes_df, key_hash == F.col("_wanted"), "left_semi")


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str] | Mapping[str, Column | str],
    how: str = "left",
) -> DataFrame:
    """Join the non-key columns of ``table`` onto ``df``. Null keys never match.

    ``on`` lists the join keys, or maps each key column of ``table`` to an expression on ``df``.

    Adaptive query execution splits a skewed key across tasks only if both sides of the join
    come directly from a shuffle, which a table just reduced to one row per key does not.
    Wrapping the join key in a struct forces a separate shuffle for that table. Spark then
    knows its actual size and broadcasts it only if it is small.
    """
    keys = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    value_columns = [name for name in table.columns if name not in keys]
    non_null_df = table.filter(all_of(F.col(name).isNotNull() for name in keys))
    lookup_df = non_null_df.select(F.struct(*keys).alias("_key"), *value_columns)
    return df.join(
        lookup_df, F.struct(*alias_columns(keys)) == F.col("_key"), how
    ).drop("_key")


def asof_join_forward(
    probes_df: DataFrame,
    facts_df: DataFrame,
    keys: Sequence[str],
    probe_time_col: str,
    fact_order: Sequence[str],
    into: str,
) -> DataFrame:
    """As-of join each probe row to the first fact with the same key at or after its timestamp.

    The fact's columns are added as the struct ``into``, which is null if there is no match.
    ``fact_order`` starts with the fact's timestamp. Both inputs are unioned and scanned per key
    in reverse time order, so the work is linear even if a key has many rows on both sides.
    """
    value_columns = [
        name for name in facts_df.columns if name not in (*keys, *fact_order)
    ]
    timeline_df = union_by_name(
        [
            probes_df.withColumns(
                {"_at": F.col(probe_time_col), "_is_probe": F.lit(True)}
            ),
            facts_df.filter(all_of(F.col(name).isNotNull() for name in keys)).select(
                *keys,
                F.col(fact_order[0]).alias("_at"),
                F.lit(False).alias("_is_probe"),
                F.struct(*fact_order, *value_columns).alias("_fact"),
            ),
        ]
    )
    # The hash tiebreaker lets rows with the same timestamp spread across range partitions.
    order = [-F.unix_micros("_at"), "_is_probe", "_spread"]
    salted_df = timeline_df.withColumn("_spread", F.xxhash64(*timeline_df.columns))
    matched_df = with_preceding_aggregates(
        salted_df, keys, order, minima={into: F.col("_fact")}
    )
    return matched_df.filter("_is_probe").select(*probes_df.columns, into)
