"""End-to-end estimate flow and reconciliation of its outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.expressions import alias_columns
from claimlake.operators.frames import create_literal_df, union_by_name
from claimlake.plans.estimates import downloads, events, ingest
from claimlake.plans.transfers import inventories, routing
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.streaming.drill import drain_with_restart

ESTIMATE_FLOW = (
    events.EVENT_WRITER,
    ingest.INGESTER,
    downloads.ENRICHER,
    routing.ESTIMATE_ROUTER,
    inventories.INVENTORY_WRITER,
    inventories.FAILURE_WRITER,
)


def reconcile_outputs(site: Site) -> DataFrame:
    """Count the rows and distinct ids in each output table of the flow."""
    task_media_id = F.get_json_object("body", "$.media_id")
    outputs = {
        "event_table": (events.EVENT_TABLE, F.col("trace_id")),
        "enrichment_tasks": (ingest.ENRICHMENT_TASKS.table, F.col("msg_key")),
        "download_tasks": (downloads.DOWNLOAD_TASKS.table, task_media_id),
        "retries": (routing.retries_table("estimate"), task_media_id),
        "dead_letters": (
            routing.dead_letters_table("estimate"),
            F.get_json_object("body", "$.original_task.media_id"),
        ),
        "inventory": (inventories.INVENTORY, F.col("media_id")),
        "failed_attachments": (inventories.FAILED_ATTACHMENTS, F.col("media_id")),
    }
    frames = [
        create_literal_df(
            site.spark, [(name,) for name in outputs], "output_name string"
        )
    ]
    for name, (spec, id_column) in outputs.items():
        columns = {"output_name": F.lit(name), "stored": F.lit(True), "id": id_column}
        frames.append(site.table(spec).read().select(*alias_columns(columns)))
    counts = {"row_count": F.count("stored"), "distinct_ids": F.count_distinct("id")}
    return union_by_name(frames).groupBy("output_name").agg(*alias_columns(counts))


def estimate_flow_end_to_end(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the estimate flow with a stop and restart, then return counts for each output.

    The workers process the input up to the cutover, stop, and resume with the rest. The seven
    counts match those of an uninterrupted run only if no row was lost or duplicated.
    """
    site = Site(spark, data_dir, settings)
    drain_with_restart(site, ESTIMATE_FLOW)
    return reconcile_outputs(site)
