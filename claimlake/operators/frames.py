"""Query plan helpers for single evaluation, caching, checkpointing and unions."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.expressions import alias_columns, build_struct
from claimlake.session import get_checkpoint_dir

# Fewer rows than this do not justify a separate task and output file.
ROWS_PER_TASK = 2_500


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns without letting downstream filters re-evaluate them.

    Catalyst pushes a filter below a projection by copying the projection's expressions into
    it. A generator blocks this pushdown, so the columns come from a single-element ``inline``.
    """
    return rows.select("*", F.inline(F.array(build_struct(**columns))))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame for the duration of a ``with`` block.

    This gives Spark accurate size statistics for join planning. The result is coalesced based
    on its row count, so a small batch does not write one small file per core.
    """
    try:
        row_count = rows.persist().count()
        yield rows.coalesce(row_count // ROWS_PER_TASK + 1)
    finally:
        rows.unpersist()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute aggregate ``metrics`` in the same pass."""
    observation = Observation()
    return (
        checkpoint(rows.observe(observation, *alias_columns(metrics))),
        observation.get,
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def split_rejected(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split validated rows into accepted and rejected (non-null ``reason``) DataFrames."""
    is_rejected = F.col("reason").isNotNull()
    return rows.filter(~is_rejected).drop("reason"), rows.filter(is_rejected)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Build a small DataFrame from literals so that reading it needs no Python worker."""
    structs = F.array(
        *(F.struct(*map(F.lit, row)).cast(f"struct<{ddl}>") for row in rows)
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(structs.cast(f"array<struct<{ddl}>>"))
    )
