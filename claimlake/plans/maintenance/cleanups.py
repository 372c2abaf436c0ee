"""Periodic deduplication of append-only tables, which allow duplicates to keep appends cheap."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.expressions import coalesce_zero
from claimlake.functions.text import is_blank
from claimlake.operators.frames import checkpoint
from claimlake.operators.joins import lookup
from claimlake.operators.keyed import last_non_null_per_key
from claimlake.operators.merge import MergeRule
from claimlake.plans.entities.catalog import CONTACTS
from claimlake.plans.entities.loads import load_entity
from claimlake.plans.estimates.events import EVENT_TABLE, build_backfill_rows
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import ARRIVAL_ORDER, POSITION
from claimlake.sources.tables import Table

CONTACT_ORDER = ("fetched_at", "origin", "fetch_id", "position")
DELETE_BY_POSITION = MergeRule(
    POSITION, when_matched="delete", when_not_matched="do_nothing"
)


def remove_duplicate_events(table: Table) -> DataFrame:
    """Deduplicate the table by trace ID, keeping the earliest event and all events without an ID.

    Returns the remaining rows with a ``copies_removed`` count. Duplicates are identified from a
    few narrow columns and deleted by position, so date partitions without duplicates are not
    rewritten, and frequent runs mostly touch only the latest partitions.
    """
    sort_key = F.struct("ingested_at", *ARRIVAL_ORDER)
    traced_df = table.read().filter(~is_blank("trace_id"))
    trace_stats_df = traced_df.groupBy("trace_id").agg(
        F.min(sort_key).alias("earliest"), (F.count("*") - 1).alias("copies_removed")
    )
    duplicate_keys_df = checkpoint(trace_stats_df.filter(F.col("copies_removed") > 0))
    duplicates_df = lookup(traced_df, duplicate_keys_df, ["trace_id"], "inner").filter(
        sort_key != F.col("earliest")
    )
    table.merge(duplicates_df.select(*POSITION), DELETE_BY_POSITION)
    deduped_df = lookup(table.read(), duplicate_keys_df.drop("earliest"), ["trace_id"])
    return deduped_df.withColumn("copies_removed", coalesce_zero("copies_removed"))


def event_table_daily_dedup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load and deduplicate the estimate event table, and return the remaining rows.

    The table's writer is append-only, so this runs daily to keep one row per trace ID. The cleanup
    is atomic: readers never see a partially deduplicated table.
    """
    site = Site(spark, data_dir, settings)
    table = site.table(EVENT_TABLE)
    if not table.exists():
        table.append(build_backfill_rows(site))
    event_columns = (
        "trace_id",
        "ingested_at",
        "event_date",
        "status_subtype",
        "assignment_id",
        "attachments",
    )
    return remove_duplicate_events(table).select(
        *POSITION, *event_columns, "copies_removed"
    )


def compact_contacts(contacts: DataFrame) -> DataFrame:
    """Return one row per contact with each field's last non-null value and an occurrence count.

    The result can be appended to and compacted again: it retains the ordering columns of each
    contact's latest row and carries forward counts from previous compactions.
    """

    def column_or_default(name: str, default: Column) -> Column:
        return F.coalesce(name, default) if name in contacts.columns else default

    aggregations = {
        "row_count": F.sum(column_or_default("row_count", F.lit(1))),
        "first_seen_at": F.min(column_or_default("first_seen_at", F.col("fetched_at"))),
        "last_seen_at": F.max("fetched_at"),
        "created_at": F.min("created_at"),
        "_last": F.max(F.struct(*CONTACT_ORDER)),
    }
    return (
        last_non_null_per_key(contacts, CONTACTS.keys, CONTACT_ORDER, **aggregations)
        .select("*", "_last.*")
        .drop("_last")
    )


def contact_table_dedup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compact the contacts table to one row per project, address and type, and return it.

    Each field keeps its last non-null value because no single contact source provides every field.
    """
    site = Site(spark, data_dir, settings)
    table = site.table(CONTACTS.table)
    if not table.exists():
        load_entity(site, CONTACTS)
    table.rewrite(compact_contacts)
    columns = (*CONTACTS.declared.names, "row_count", "first_seen_at", "last_seen_at")
    return (
        table.read().select(*columns).drop(*CONTACT_ORDER, "created_at", "updated_at")
    )
