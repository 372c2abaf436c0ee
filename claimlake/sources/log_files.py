"""Read plain-text log files as numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.operators.ordered import with_preceding_aggregates


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all files under a path into the ``log_lines`` schema.

    Large files are split across tasks, so lines are numbered by split offset, then by row order.
    """
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line_text"),
    )
    numbered_lines = with_preceding_aggregates(
        lines, ["file_path"], ["file_block_start", "place"], sums={"before": F.lit(1)}
    )
    return numbered_lines.select(
        "file_path", (F.col("before") + 1).alias("line_no"), "line_text"
    )
