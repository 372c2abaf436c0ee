"""Per-key deduplication and top-N selection.

All of these operators reduce rows map-side before the shuffle, so even a skewed key with a third
of the input sends only a few rows per task to its reducer.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.functions.expressions import alias_columns


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*(name for name in df.columns if name not in keys))


def _reduce_per_key(
    df: DataFrame,
    keys: Sequence[str],
    selected_row: Column,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    reduced_df = df.groupBy(*keys).agg(
        selected_row.alias("_chosen"), *alias_columns(aggregates)
    )
    return reduced_df.filter(F.col("_chosen").isNotNull()).select(
        *keys, "_chosen.*", *aggregates
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key, plus any ``aggregates`` over all of the key's rows."""
    first_row = F.min_by(_non_key_struct(df, keys), F.struct(*order))
    return _reduce_per_key(df, keys, first_row, aggregates)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    only_if: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Return the last row per key, plus any ``aggregates`` over all of the key's rows.

    Keys whose last row fails ``only_if`` are dropped. This is equivalent to filtering the
    result, but failing rows are nulled out first to minimize shuffle size.
    """
    row = _non_key_struct(df, keys)
    last_row = F.max_by(
        row if only_if is None else F.when(only_if, row), F.struct(*order)
    )
    return _reduce_per_key(df, keys, last_row, aggregates)


def last_non_null_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return one row per key with the last non-null value of each value column."""
    sort_key = F.struct(*order)
    last_values = [
        F.max_by(name, F.when(F.col(name).isNotNull(), sort_key)).alias(name)
        for name in df.columns
        if name not in (*keys, *order, *aggregates)
    ]
    return df.groupBy(*keys).agg(*last_values, *alias_columns(aggregates))


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int, rank: str
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in the column ``rank``.

    Up to its window group limit threshold, Spark keeps only ``n`` rows per key and task before
    the shuffle. For larger ``n``, keys are salted and each bucket is limited first, so no task
    sorts all of a key's rows in either case.
    """

    def limit_per_group(
        input_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return input_df.withColumn(rank, F.row_number().over(window)).filter(
            F.col(rank) <= n
        )

    conf = df.sparkSession.conf
    if n > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.xxhash64(*df.columns) % int(conf.get("spark.sql.shuffle.partitions"))
        df = limit_per_group(df, *keys, salt)
    return limit_per_group(df, *keys)


def top_n(df: DataFrame, order: Sequence[Column | str], n: int, rank: str) -> DataFrame:
    """Return the first ``n`` rows, ranked from 1. Only these rows go to a single partition."""
    top_df = df.orderBy(*order).limit(n)
    return top_df.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key, for use when rows that share a key are exact duplicates.

    On wide rows this takes half the time of ``dropDuplicates``, which aggregates every column.
    """
    return top_n_per_key(df, keys, keys[:1], 1, rank="_copy").drop("_copy")
