"""Jobs produce the same results after a restart or executor loss."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from claimlake.catalog import JOBS
from claimlake.settings import Settings
from claimlake.sources.inputs import (
    ESTIMATE_MESSAGES,
    FAILURE_MESSAGES,
    LOG_LINES,
    METRIC_SAMPLES,
    PLATFORM_MESSAGES,
    SOURCES,
    TASK_EVENTS,
    TRANSFER_ATTEMPTS,
    Source,
)
from claimlake.sources.tables import TableSpec
from claimlake.streaming.microbatch import MicroBatch
from tests.ahead import run_ahead
from tests.building import write_input_table
from tests.comparing import Rows, assert_same_rows, collect_rows, run_reference_sql

# Jobs that require input in arrival order, mapped to their streaming sources.
ORDER_DEPENDENT_JOBS = {
    "estimate_event_ingest": [ESTIMATE_MESSAGES],
    "platform_event_ingest": [PLATFORM_MESSAGES],
    "event_driven_entity_sync": [PLATFORM_MESSAGES],
    "tracked_task_flow_end_to_end": [PLATFORM_MESSAGES],
}
# Jobs that tolerate late-arriving rows and duplicates across increments.
ORDER_INDEPENDENT_JOBS = {
    "download_recovery_end_to_end": [TRANSFER_ATTEMPTS],
    "failed_write_recovery": [FAILURE_MESSAGES],
    "task_status_history": [TASK_EVENTS],
    "estimate_event_table_load": [ESTIMATE_MESSAGES],
    "hourly_event_counts": [ESTIMATE_MESSAGES],
    "platform_event_table_load": [PLATFORM_MESSAGES],
    "malformed_message_quarantine": [ESTIMATE_MESSAGES, PLATFORM_MESSAGES],
    "estimate_download_routing": [TRANSFER_ATTEMPTS],
    "platform_download_routing": [TRANSFER_ATTEMPTS],
    "upload_results": [TRANSFER_ATTEMPTS],
    "estimate_attachment_inventory": [TRANSFER_ATTEMPTS],
    "platform_attachment_upsert": [TRANSFER_ATTEMPTS],
    "worker_cycle_stats": [TRANSFER_ATTEMPTS],
    "cabinet_task_tracking": [TASK_EVENTS],
    "mitigation_task_tracking": [TASK_EVENTS],
    "action_worker_chain": [TASK_EVENTS],
    "mapped_partitioned_sink": [TASK_EVENTS],
    "retry_scheduler": [FAILURE_MESSAGES],
    "failed_write_batch_routing": [FAILURE_MESSAGES],
    "gauge_alerts": [METRIC_SAMPLES],
    "log_table_load": [LOG_LINES],
}
STREAMING_JOBS = ORDER_DEPENDENT_JOBS | ORDER_INDEPENDENT_JOBS
NUM_INCREMENTS = 3


@pytest.fixture(scope="module")
def resumed_results(request, spark, rough_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("restarts")

    def read_increment(source: Source, job: str, index: int) -> pa.Table:
        table = pq.read_table(source.path(str(rough_dir)))
        if job in ORDER_DEPENDENT_JOBS:
            table = table.sort_by([(name, "ascending") for name in source.order])
        size = math.ceil(len(table) / NUM_INCREMENTS)
        return table.slice(index * size, size)

    def run_with_restarts(job: str) -> Rows:
        data_dir = str(root / job / "inputs")
        settings = Settings(lake_dir=str(root / job / "lake"), compact_every=2)
        for source in set(SOURCES) - set(STREAMING_JOBS[job]):
            write_input_table(
                data_dir, source, pq.read_table(source.path(str(rough_dir)))
            )
        for index in range(NUM_INCREMENTS):
            for source in STREAMING_JOBS[job]:
                write_input_table(data_dir, source, read_increment(source, job, index))
            result_df = JOBS[job](spark, data_dir, settings)
        return collect_rows(result_df)

    with run_ahead(request, run_with_restarts) as results:
        yield results


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_results_unchanged_after_restarts_and_compaction(
    resumed_results, rough_dir, job
):
    assert_same_rows(
        resumed_results[(job,)].result(), run_reference_sql(rough_dir, job)
    )


def lose_executor_state(spark: SparkSession) -> None:
    """Simulate executor loss by removing all cached blocks and shuffle outputs."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    "job", ["estimate_event_ingest", "platform_enrichment_retries", "message_batching"]
)
def test_results_unchanged_after_executor_loss(spark, rough_dir, monkeypatch, job):
    original_emit = MicroBatch.emit

    def emit_after_executor_loss(
        batch: MicroBatch, spec: TableSpec, df: DataFrame
    ) -> None:
        lose_executor_state(spark)
        original_emit(batch, spec, df)

    monkeypatch.setattr(MicroBatch, "emit", emit_after_executor_loss)
    result_df = JOBS[job](spark, str(rough_dir))
    lose_executor_state(spark)
    assert_same_rows(collect_rows(result_df), run_reference_sql(rough_dir, job))
