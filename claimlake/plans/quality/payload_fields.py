"""Profile the payload fields sent by producers to detect schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.expressions import is_true, coalesce_zero
from claimlake.functions.json_text import parse_json_pairs, blank_string_values
from claimlake.functions.text import snake_case
from claimlake.operators.frames import checkpoint_with_metrics, union_by_name
from claimlake.operators.parsing import with_json_fields
from claimlake.plans.estimates.events import PAYLOAD, PAYLOAD_FIELDS
from claimlake.sources.inputs import ESTIMATE_MESSAGES


def _explode_object_fields(objects: DataFrame) -> DataFrame:
    """Explode each distinct JSON object by one nesting level, producing one row per field."""
    distinct_objects = objects.groupBy("names", "content").agg(
        F.sum("messages").alias("messages"),
        F.min("first_seen_at").alias("first_seen_at"),
    )
    fields = distinct_objects.withColumn(
        "field", F.explode(parse_json_pairs("content"))
    )
    field_path = F.array_append("names", F.col("field.name")).alias("names")
    return fields.select(field_path, "field.content", "messages", "first_seen_at")


def extract_leaf_fields(messages: DataFrame) -> DataFrame:
    """Return non-object fields at any depth, with their path (``names``), content and message count.

    Blanking string values reduces most payloads to a few distinct structures. Messages are grouped
    by structure first, so only those structures are flattened, one nesting level per pass.
    """
    payloads = with_json_fields(messages, "body", {"payload": PAYLOAD})
    objects = payloads.select(
        F.array().cast("array<string>").alias("names"),
        blank_string_values("payload").alias("content"),
        F.lit(1).alias("messages"),
        F.col("enqueued_at").alias("first_seen_at"),
    )
    is_object = is_true(F.col("content").startswith("{"))
    levels, has_nested = [], True
    while has_nested:
        level, metrics = checkpoint_with_metrics(
            _explode_object_fields(objects), objects=F.count_if(is_object)
        )
        levels.append(level)
        objects = level.filter(is_object)
        has_nested = metrics["objects"] > 0
    return union_by_name(levels).filter(~is_object)


def payload_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every observed payload field and whether the event table silently drops it.

    Producers add fields without notice. Returns one row per field path, with its message count,
    first-seen timestamp and suggested column name.
    """
    stored_paths = [path.removesuffix("[]") for path in PAYLOAD_FIELDS.values()]
    leaf_fields = extract_leaf_fields(ESTIMATE_MESSAGES.read(spark, data_dir))
    snake_path = F.array_join(F.transform("names", snake_case), ".")
    null_count = F.when(F.col("content").isNull(), F.col("messages"))
    path_stats = leaf_fields.groupBy(F.array_join("names", ".").alias("path")).agg(
        F.min(snake_path).alias("snake_path"),
        F.sum("messages").alias("message_count"),
        coalesce_zero(F.sum(null_count)).alias("null_count"),
        F.min("first_seen_at").alias("first_seen_at"),
    )
    return path_stats.withColumn("dropped", ~F.col("path").isin(stored_paths))
