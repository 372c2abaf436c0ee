"""Spark helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from contextvars import ContextVar, copy_context
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.expressions import column, alias_columns
from claimlake.llm.arrays import byte_lengths, iter_batch_slices
from claimlake.operators.ordered import with_preceding_aggregates
from claimlake.session import get_checkpoint_dir
from claimlake.sources.files import UniqueDirectory
from claimlake.sources.inputs import repartition_small_files

# Target bytes of text per batch within a task. A larger text is processed on its own.
BLOCK_BYTES = 2**21

_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_working_tables: ContextVar[ExitStack | None] = ContextVar(
    "working_tables", default=None
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<name>.parquet`` from the data directory."""
    path = f"{data_dir}/{name}.parquet"
    return repartition_small_files(spark.read.parquet(path), path)


def stored(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet in the shared checkpoint directory and read it back.

    The table survives executor loss and, unlike a checkpoint, is compact, has a known size and
    supports column pruning. Upstream shuffle files are released immediately. The table is
    retained unless it is an intermediate table of a function decorated with ``stores_result``.
    """
    spark = df.sparkSession
    output_dir = UniqueDirectory(spark, get_checkpoint_dir(spark), "corpus-")
    if (cleanup_stack := _working_tables.get()) is not None:
        cleanup_stack.callback(output_dir.discard)
    previous_setting = spark.conf.get(_DROP_SHUFFLE_FILES)
    spark.conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        df.write.parquet(output_dir.path, compression="zstd")
    finally:
        spark.conf.set(_DROP_SHUFFLE_FILES, previous_setting)
    return spark.read.schema(df.schema).parquet(output_dir.path)


def stores_result[**P](build: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to materialise its result and clean up its intermediate tables.

    Tables it creates with ``stored`` are deleted after the result is written, or on failure.
    """

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with ExitStack() as cleanup_stack:
            context = copy_context()
            context.run(_working_tables.set, cleanup_stack)
            return stored(context.run(build, *args, **kwargs))

    return wrapper


def encode_utf8(text: Column | str) -> Column:
    """Encode a string as UTF-8, returning empty bytes for null."""
    return F.coalesce(column(text).cast("binary"), F.lit(b""))


def content_hash(label: Column | str, content: Column | str) -> Column:
    """Return a non-null 128-bit hash of a label, such as an ID, and its content."""
    prefix = F.to_json(F.array(label)).cast("binary")
    return F.unhex(F.sha2(F.concat(prefix, encode_utf8(content)), 256).substr(1, 32))


def nest_row(df: DataFrame, **temp_cols: Column | str) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``temp_cols``."""
    return df.select(F.struct("*").alias("row"), *alias_columns(temp_cols))


def unnest_row(df: DataFrame, **new_cols: Column | str) -> DataFrame:
    """Expand the ``row`` struct and add ``new_cols``, replacing columns with the same name."""
    original_cols = {
        name.lower() if name.lower() in new_cols else name: F.col("row")[name]
        for name in df.schema["row"].dataType.names
    }
    return df.select(*alias_columns(original_cols | new_cols))


def with_struct_fields(df: DataFrame, value: Column, **fields: str) -> DataFrame:
    """Add columns from an expensive struct expression; ``fields`` maps column names to fields."""
    new_cols = {name: F.col("value")[field] for name, field in fields.items()}
    return unnest_row(nest_row(df, value=value), **new_cols)


def map_text_batches(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str,
    batch_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` in an Arrow UDF to batches of texts, passed as non-null UTF-8 bytes."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in iter_batch_slices(byte_lengths(texts), batch_bytes):
                yield func(texts[batch_slice])

    return F.arrow_udf(process_batches, return_type)(encode_utf8(text))


def sum_counters(
    df: DataFrame,
    count_batch: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Sum, element-wise, the arrays of ``size`` counters that ``count_batch`` yields per batch."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size, np.int64)
        for batch in batches:
            for counts in count_batch(batch):
                totals += counts
        indices = np.flatnonzero(totals)
        yield pa.record_batch({"cell": indices, "amount": totals[indices]})

    partial_sums = df.mapInArrow(sum_partition, "cell long, amount long")
    aggregated = (
        partial_sums.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    )
    totals = np.zeros(size, np.int64)
    totals[aggregated["cell"].to_numpy()] = aggregated["amount"].to_numpy()
    return totals


def estimate_rows_per_task(
    df: DataFrame, row_count: int, min_rows: int, max_rows: int
) -> int:
    """Estimate the rows per shuffle partition, clamped to ``[min_rows, max_rows]``."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(max(row_count // num_partitions, min_rows), max_rows)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a zero-based row number per key. Even ties in ``order_by`` are spread across tasks."""
    indexed = df.withColumn("_serial", F.monotonically_increasing_id())
    numbered = with_preceding_aggregates(
        indexed, keys, [*order_by, "_serial"], sums={output_col: F.lit(1)}
    )
    return numbered.drop("_serial")


def hash_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by hashing ``key``, which must be nearly unique."""
    sample_key = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(2**53)) / 2**53
    # Pre-filter so that each task does not send ``max_rows`` rows to the final sort.
    fraction = 2 * max_rows / max(df.count(), 1)
    return (
        df.filter(sample_key < fraction)
        .orderBy(sample_key, *df.columns)
        .limit(max_rows)
    )
