"""Reports on duplicate estimate events and the deduplication layers that catch them."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.expressions import first_match, coalesce_zero
from claimlake.functions.times import MINUTE, utc_date, window_start
from claimlake.operators.frames import checkpoint, union_by_name
from claimlake.operators.joins import lookup
from claimlake.operators.keyed import top_n, top_n_per_key
from claimlake.operators.repeats import deduplicate_within_horizon
from claimlake.plans.estimates.events import read_stored_events
from claimlake.plans.estimates.ingest import DEDUP_HORIZON, read_arrivals
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import ARRIVAL_ORDER

# Duplicate row percentages above which severity is rated moderate or high.
MODERATE_THRESHOLD = 1
HIGH_THRESHOLD = 10
TOP_DUPLICATES_LIMIT = 10
SAMPLE_SIZE = 10
# A HyperLogLog (HLL) sketch with 2^14 registers has a standard error of 0.8 percent.
SKETCH_BITS = 14


def _aggregate_by_trace(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    trace_stats = events.groupBy("trace_id").agg(
        F.count("*").alias("copies"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
        *extra_aggs,
    )
    return trace_stats.withColumn(
        "span_seconds",
        F.unix_seconds("last_ingested") - F.unix_seconds("first_ingested"),
    )


def summarize_duplicates(events: DataFrame) -> DataFrame:
    """Return one row of duplicate metrics for stored events; null trace IDs count as one ID."""
    is_duplicated = F.col("copies") > 1
    totals = _aggregate_by_trace(
        events, F.count("attachments").alias("with_files")
    ).agg(
        coalesce_zero(F.sum("copies")).alias("total_rows"),
        F.count("*").alias("unique_trace_ids"),
        coalesce_zero(F.sum(F.col("copies") - 1)).alias("duplicate_rows"),
        F.count_if(is_duplicated).alias("duplicated_ids"),
        F.max(F.when(is_duplicated, F.col("copies"))).alias("max_copies"),
        F.avg(F.when(is_duplicated, F.col("span_seconds"))).alias("avg_span_seconds"),
        F.max(F.when(is_duplicated, F.col("span_seconds"))).alias("max_span_seconds"),
        coalesce_zero(F.sum("with_files")).alias("with_attachments"),
    )
    raw_percentage = F.try_divide(
        F.col("duplicate_rows").cast("decimal(16)") * 100,
        F.col("total_rows").cast("decimal(16)"),
    )
    percentage = coalesce_zero(F.round(raw_percentage, 2)).cast("double")
    severity_band = first_match(
        (F.col("duplicate_rows") == 0, "none"),
        (percentage > HIGH_THRESHOLD, "high"),
        (percentage > MODERATE_THRESHOLD, "moderate"),
        default="acceptable",
    )
    return totals.select(
        "total_rows",
        "unique_trace_ids",
        "duplicate_rows",
        percentage.alias("duplicate_percentage"),
        severity_band.alias("band"),
        "duplicated_ids",
        "max_copies",
        "avg_span_seconds",
        "max_span_seconds",
        "with_attachments",
        (F.col("total_rows") - F.col("with_attachments")).alias("without_attachments"),
    )


def event_quality_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Summarize duplicate estimate events, optionally within an ingestion time range.

    The single result row includes the time span between duplicates: seconds suggest producer
    retries, days suggest a stream replay. ``band`` gives the severity of the duplicate rate.
    """
    events = read_stored_events(Site(spark, data_dir, settings), "attachments")
    if since:
        events = events.filter(F.col("event_date") >= since.astimezone(UTC).date())
        events = events.filter(F.col("ingested_at") >= since)
    if until:
        events = events.filter(F.col("event_date") <= until.astimezone(UTC).date())
        events = events.filter(F.col("ingested_at") <= until)
    return summarize_duplicates(events)


def duplicate_trace_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List every trace ID stored more than once and rank the ten most duplicated.

    Each row has the number of copies and the time between the first and last, which distinguishes
    a short burst from a producer that keeps resending the same ID.
    """
    events = read_stored_events(Site(spark, data_dir, settings))
    trace_stats = _aggregate_by_trace(events.dropna(subset=["trace_id"]))
    duplicates = checkpoint(trace_stats.filter(F.col("copies") > 1))
    top_duplicates = top_n(
        duplicates,
        [F.desc("copies"), "trace_id"],
        TOP_DUPLICATES_LIMIT,
        rank="worst_rank",
    )
    return duplicates.join(
        F.broadcast(top_duplicates.select("trace_id", "worst_rank")), "trace_id", "left"
    )


def approx_daily_distinct_traces(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct trace ID and assignment counts, per day and overall.

    Only fixed-size HLL sketches are shuffled; overall counts come from merging the daily sketches.
    """
    columns_by_alias = {
        "approx_traces": "trace_id",
        "approx_assignments": "assignment_id",
    }

    def build_sketch(name: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
        return F.hll_sketch_agg(
            F.when(F.col(name).isNotNull(), F.xxhash64(name)), SKETCH_BITS
        )

    events = read_stored_events(Site(spark, data_dir, settings), "assignment_id")
    daily = events.groupBy("event_date").agg(
        F.count("*").alias("total_rows"),
        *(build_sketch(name).alias(alias) for alias, name in columns_by_alias.items()),
    )
    overall = daily.agg(
        coalesce_zero(F.sum("total_rows")).alias("total_rows"),
        *(F.hll_union_agg(alias).alias(alias) for alias in columns_by_alias),
    )
    return union_by_name([daily, overall]).select(
        F.coalesce(F.col("event_date").cast("string"), F.lit("all")).alias("period"),
        "total_rows",
        *(
            coalesce_zero(F.hll_sketch_estimate(alias)).alias(alias)
            for alias in columns_by_alias
        ),
    )


def find_dropped_duplicates(events: DataFrame) -> DataFrame:
    """Return the events dropped at ingestion, with their deduplication layer in ``caught_by``.

    A worker's batch spans one minute and its in-memory state resets at midnight; only the
    persistent store has older history. Retained events are at least a day apart, so each trace ID
    has at most one per date.
    """
    retained = deduplicate_within_horizon(
        events, "trace_id", ARRIVAL_ORDER, DEDUP_HORIZON
    ).select(
        "trace_id",
        utc_date("enqueued_at").alias("drop_date"),
        F.struct(*ARRIVAL_ORDER).alias("kept"),
    )
    joined = lookup(
        events.withColumn("drop_date", utc_date("enqueued_at")),
        retained,
        ["trace_id", "drop_date"],
    )
    is_after_retained = F.col("kept") < F.struct(*ARRIVAL_ORDER)
    is_same_minute = window_start("kept.enqueued_at", MINUTE) == window_start(
        "enqueued_at", MINUTE
    )
    caught_by = first_match(
        (is_after_retained & is_same_minute, "batch"),
        (is_after_retained, "memory"),
        default="store",
    )
    dropped = joined.filter(~F.col("kept").eqNullSafe(F.struct(*ARRIVAL_ORDER)))
    return dropped.select("drop_date", caught_by.alias("caught_by"), "trace_id")


def seen_store_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped duplicates per day and deduplication layer (batch, memory or store).

    The store count is the number of duplicates a worker without persistent state would miss.
    Each row includes its ten smallest trace IDs as a sample for debugging.
    """
    duplicates = find_dropped_duplicates(checkpoint(read_arrivals(spark, data_dir)))
    group_keys = ["drop_date", "caught_by"]
    trace_counts = checkpoint(duplicates.groupBy(*group_keys, "trace_id").count())
    totals = trace_counts.groupBy(*group_keys).agg(
        F.sum("count").alias("dropped"), F.count("*").alias("distinct_traces")
    )
    sample_traces = top_n_per_key(
        trace_counts, group_keys, ["trace_id"], SAMPLE_SIZE, rank="place"
    )
    sample_ids = F.sort_array(F.collect_list("trace_id")).alias("sample_trace_ids")
    return totals.join(sample_traces.groupBy(*group_keys).agg(sample_ids), group_keys)
