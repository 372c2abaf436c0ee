"""End-to-end platform flow and per-project reconciliation of its outputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.expressions import alias_columns, coalesce_zero
from claimlake.operators.frames import union_by_name
from claimlake.plans.platform import enrichment, events, media
from claimlake.plans.transfers import inventories
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.tables import TableSpec
from claimlake.streaming.drill import drain_with_restart

PLATFORM_FLOW = (
    events.EVENT_WRITER,
    events.INGESTER,
    enrichment.ENRICHER,
    inventories.ATTACHMENT_WRITER,
)


def reconcile_projects(site: Site) -> DataFrame:
    """Sum each output table's metrics per project in a single aggregation, without joins."""

    def read_metrics(
        spec: TableSpec, project_id: Column | str = "project_id", **metrics: Column
    ) -> DataFrame:
        return (
            site.table(spec)
            .read()
            .select(*alias_columns({"project_id": project_id, **metrics}))
        )

    def flag_outcome(outcome: str) -> Column:
        return (F.col("outcome") == outcome).cast("int")

    one = F.lit(1)
    body_project_id = F.get_json_object("body", "$.project_id")
    metric_rows = union_by_name(
        [
            read_metrics(events.EVENT_TABLE, events_stored=one),
            read_metrics(
                events.ENRICHMENT_TASKS.table, body_project_id, events_kept=one
            ),
            read_metrics(
                enrichment.OUTCOMES,
                enriched=flag_outcome("succeeded"),
                failed=flag_outcome("failed"),
                skipped=flag_outcome("skipped"),
            ),
            read_metrics(media.MEDIA_TABLE, media_rows=one),
            read_metrics(
                media.DOWNLOAD_TASKS.table, body_project_id, download_tasks=one
            ),
            read_metrics(
                inventories.PLATFORM_ATTACHMENTS,
                files_stored=one,
                bytes_stored=F.col("bytes"),
            ),
        ]
    )
    metric_names = metric_rows.drop("project_id").columns
    return metric_rows.groupBy("project_id").agg(
        *(coalesce_zero(F.sum(name)).alias(name) for name in metric_names)
    )


def platform_flow_end_to_end(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the platform flow with a stop and restart, then reconcile its outputs per project.

    Each project gets one row of metrics, from the raw log to the stored files. Its enriched,
    failed and skipped counts sum to ``events_kept``, with or without the restart.
    """
    site = Site(spark, data_dir, settings)
    drain_with_restart(site, PLATFORM_FLOW)
    return reconcile_projects(site)
