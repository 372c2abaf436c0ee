"""Evict expired trace IDs to limit the size of the ingesters' deduplication state."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.conditions import ConfigError
from claimlake.functions.times import DAY, MICROS_PER_SECOND
from claimlake.plans.estimates import ingest as estimates
from claimlake.plans.platform import events as platform
from claimlake.session import run_in_parallel
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.tables import TableSpec
from claimlake.streaming.drill import drain_with_restart
from claimlake.streaming.memory import dedup_state_table
from claimlake.streaming.microbatch import create_per_run_batch

CLEANED_ENTRIES = TableSpec("seen_stores/cleaned_entries")
CLEANUP_COUNTS = TableSpec("seen_stores/cleanup_counts")

INGESTERS = {"estimate": estimates.INGESTER, "platform": platform.INGESTER}


def clean_dedup_stores(
    site: Site, cleanup_time: datetime, lifetime_seconds: int = DAY
) -> None:
    """Evict trace IDs whose TTL has elapsed by ``cleanup_time`` from both ingesters' state.

    The TTL runs from when an ID was last accepted. Call this only after the ingesters have
    processed everything enqueued before ``cleanup_time``.
    """
    is_expired = (
        F.col("kept_at")
        <= F.unix_micros(F.lit(cleanup_time)) - lifetime_seconds * MICROS_PER_SECOND
    )

    def evict_expired(source: str) -> None:
        state_table = site.table(dedup_state_table(INGESTERS[source].name))
        entries_df = (
            state_table.read()
            .groupBy("trace_id")
            .agg(F.max("kept_at").alias("kept_at"))
        )
        report_df = entries_df.select(
            F.lit(source).alias("source"),
            F.lit(cleanup_time).alias("cleaned_at"),
            "trace_id",
            F.timestamp_micros("kept_at").alias("seen_at"),
            is_expired.alias("removed"),
        )
        with create_per_run_batch(site, f"{source}-seen-store-cleanup") as batch:
            batch.emit(CLEANED_ENTRIES, report_df)
            batch.tally(CLEANUP_COUNTS, report_df, ["source", "cleaned_at", "removed"])
        state_table.rewrite(lambda state_df: state_df.filter(~is_expired))

    run_in_parallel(site.spark, evict_expired, INGESTERS)


def seen_store_cleanup(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    lifetime_seconds: int = DAY,
) -> DataFrame:
    """Ingest the pre- and post-cutover increments, cleaning the dedup stores after each.

    Returns one row per cleanup and trace ID present in a store just before that cleanup. A TTL
    shorter than the ingesters' deduplication window is rejected, as it would admit duplicates.
    """
    if lifetime_seconds < max(estimates.DEDUP_HORIZON, platform.DEDUP_WINDOW_SECONDS):
        raise ConfigError(
            "Seen trace ids must live at least as long as they block repeats."
        )
    site = Site(spark, data_dir, settings)
    drain_with_restart(
        site,
        list(INGESTERS.values()),
        after_each=lambda increment: clean_dedup_stores(
            site, increment.stamp, lifetime_seconds
        ),
    )
    return site.table(CLEANED_ENTRIES).read()
