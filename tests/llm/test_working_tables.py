"""Test that materializing a result cleans up its intermediate tables and preserves all others."""

import pytest
from pyspark.sql import functions as F

from claimlake.llm.frames import stored, stores_result
from corpus_pipeline import run
from tests.comparing import to_sorted_tuples


@pytest.fixture
def session(spark, tmp_path):
    """Return a Spark session that checkpoints to the test's temporary directory."""
    isolated_session = spark.newSession()
    isolated_session.conf.set(
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"
    )
    isolated_session.conf.set("spark.checkpoint.dir", str(tmp_path))
    return isolated_session


@stores_result
def doubled(rows, times):
    previous_df = doubled(rows, times - 1) if times > 1 else rows
    return stored(previous_df).withColumn("id", 2 * F.col("id"))


def test_cleanup_retains_only_input_and_result_tables(session, tmp_path):
    input_df = stored(session.range(3))
    result_df = doubled(input_df, 3)
    assert len(list(tmp_path.glob("corpus-*"))) == 2
    assert to_sorted_tuples(input_df) == [(0,), (1,), (2,)] and to_sorted_tuples(
        result_df
    ) == [(0,), (8,), (16,)]


def test_cleans_up_on_failure_without_affecting_later_tables(session, tmp_path):
    @stores_result
    def materialize_and_fail():
        stored(session.range(3))
        raise ValueError("on purpose")

    with pytest.raises(ValueError, match="on purpose"):
        materialize_and_fail()
    assert not list(tmp_path.glob("corpus-*"))
    assert stored(session.range(3)).count() == 3


def test_pipeline_retains_only_final_table(session, small_dir, tmp_path):
    assert run(session, str(small_dir)).count() > 0
    assert len(list(tmp_path.glob("corpus-*"))) == 1
