"""Parse metric scrapes and build per-scrape monitoring tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.expressions import (
    any_of,
    first_match,
    is_true,
    alias_columns,
    coalesce_zero,
    build_struct,
)
from claimlake.functions.headers import get_header
from claimlake.functions.json_text import deduplicate_pairs
from claimlake.functions.text import (
    SPACE_PATTERN,
    contains_any,
    coalesce_text,
    trim_whitespace,
)
from claimlake.operators.frames import with_columns_evaluated_once, union_by_name
from claimlake.sources.inputs import DOMAINS, METRIC_SCRAPES

MONITORED_TOPICS = tuple(
    f"{domain}-{queue}"
    for domain in DOMAINS
    for queue in (
        "events",
        "dlq",
        "downloads-pending",
        "downloads-cached",
        "downloads-results",
    )
)
TOPIC_TOTALS = {
    "total_lag": "consumer_lag",
    "messages_consumed": "messages_consumed_total",
    "messages_produced": "messages_produced_total",
}
# A topic maps to the first worker with a keyword that appears in the topic name.
WORKER_KEYWORDS = {
    "download_worker": ("pending", "retry"),
    "upload_worker": ("cached",),
    "result_processor": ("results",),
}

_VALUE_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN|-?Inf"
_SAMPLE_PATTERN = rf"(\w+)(?:\{{([^}}]*)\}})?{SPACE_PATTERN}+({_VALUE_PATTERN})"
_LABEL_PAIR_PATTERN = r'(?<!\w)\w+="[^"]*"'


def _parse_label_pairs(label_text: Column) -> Column:
    def parse_pair(pair: Column) -> Column:
        content = F.split_part(pair, F.lit('"'), F.lit(2))
        return build_struct(name=F.substring_index(pair, "=", 1), content=content)

    return F.transform(
        F.regexp_extract_all(label_text, F.lit(_LABEL_PAIR_PATTERN), 0), parse_pair
    )


def parse_scrapes(scrapes: DataFrame, metrics: Sequence[str] = ()) -> DataFrame:
    """Return one row per well-formed sample line, optionally filtered to ``metrics``.

    ``labels`` holds the raw (name, content) pairs and may contain duplicate names.
    """
    lines = scrapes.select(
        "scrape_id", F.posexplode(F.split("exposition", "\n")).alias("index", "line")
    )
    if metrics:
        lines = lines.filter(contains_any("line", metrics))
    # Extract name, labels and value in a single regex pass; other lines yield empty fields.
    parts = F.split(
        F.regexp_replace(
            trim_whitespace("line"), rf"(?s)\A(?:{_SAMPLE_PATTERN}|.*)\z", "$1\n$2\n$3"
        ),
        "\n",
    )
    name, labels, reading = (F.col("parts")[i] for i in range(3))
    metric_filter = name.isin(*metrics) if metrics else name != ""
    samples = with_columns_evaluated_once(lines, parts=parts).filter(metric_filter)
    return samples.select(
        "scrape_id",
        (F.col("index") + 1).alias("line_no"),
        name.alias("metric_name"),
        _parse_label_pairs(labels).alias("labels"),
        reading.try_cast("double").alias("reading"),
    )


def metric_text_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse scrapes into metric name, labels and value, skipping comments and malformed lines.

    Returns one row per sample line. Labels are sorted and deduplicated by name, keeping the last
    value.
    """
    samples = parse_scrapes(METRIC_SCRAPES.read(spark, data_dir))
    return samples.withColumn("labels", deduplicate_pairs(F.col("labels")))


def _parse_integer_samples(scrapes: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return finite readings of ``metrics``, truncated to integers, with their ``topic`` label."""
    finite = parse_scrapes(scrapes, metrics).filter(F.abs("reading") < float("inf"))
    return with_columns_evaluated_once(
        finite,
        amount=F.col("reading").try_cast("bigint"),
        topic=get_header("topic", "labels"),
    )


def _filter_and_densify(
    df: DataFrame, scrapes: DataFrame, column: str, values: Sequence[str]
) -> DataFrame:
    """Filter ``column`` to ``values`` and add a placeholder row for each scrape and value."""
    placeholders = scrapes.select(
        "scrape_id", F.explode(F.lit(list(values))).alias(column)
    )
    return union_by_name([df.filter(F.col(column).isin(*values)), placeholders])


def scrape_topic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lag, consumed and produced messages, and partition count per scrape and topic.

    Every scrape has a row for every monitored topic, so topics without samples are zero-filled.
    """

    def when_metric(metric: str, value: Column) -> Column:
        return F.when(F.col("metric_name") == metric, value)

    scrapes = METRIC_SCRAPES.read(spark, data_dir)
    densified = _filter_and_densify(
        _parse_integer_samples(scrapes, list(TOPIC_TOTALS.values())),
        scrapes,
        "topic",
        MONITORED_TOPICS,
    )
    partition = when_metric(
        TOPIC_TOTALS["total_lag"], coalesce_text(get_header("partition", "labels"), "")
    )
    aggregations = {
        name: coalesce_zero(F.sum(when_metric(metric, F.col("amount"))))
        for name, metric in TOPIC_TOTALS.items()
    }
    aggregations["partition_count"] = F.size(F.collect_set(partition)).cast("bigint")
    return densified.groupBy("scrape_id", "topic").agg(*alias_columns(aggregations))


def scrape_worker_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum processing errors per scrape and worker.

    Errors are reported by topic and mapped to the consuming worker by keywords in the topic name.
    Every scrape has a row for every worker.
    """
    scrapes = METRIC_SCRAPES.read(spark, data_dir)
    worker = first_match(
        *(
            (contains_any("topic", keywords), name)
            for name, keywords in WORKER_KEYWORDS.items()
        )
    )
    errors = _parse_integer_samples(scrapes, ["processing_errors_total"]).withColumn(
        "worker", worker
    )
    densified = _filter_and_densify(errors, scrapes, "worker", list(WORKER_KEYWORDS))
    return densified.groupBy("scrape_id", "worker").agg(
        coalesce_zero(F.sum("amount")).alias("errors")
    )


def scrape_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the instance had a connected consumer or producer in each scrape.

    Uses each component's last sample line. The state is null if the scrape has no such line.
    """
    scrapes = METRIC_SCRAPES.read(spark, data_dir)
    component_columns = {name: f"{name}_connected" for name in ("consumer", "producer")}

    def get_last_state(component: str) -> Column:
        line_no = F.when(
            get_header("component", "labels") == component, F.col("line_no")
        )
        return F.max_by(F.col("reading") == 1, line_no).alias(
            component_columns[component]
        )

    samples = parse_scrapes(scrapes, ["connection_status"])
    states = samples.groupBy("scrape_id").agg(*map(get_last_state, component_columns))
    scrape_states = scrapes.drop("exposition").join(states, "scrape_id", "left")
    return scrape_states.withColumn(
        "connected", any_of(map(is_true, component_columns.values()))
    )
