"""Test table appends, merges, schema evolution and snapshot isolation."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from claimlake.functions.conditions import ConfigError
from claimlake.operators.merge import MergeRule
from claimlake.operators.reading import read_filtered
from claimlake.session import run_in_parallel
from claimlake.sources import tables
from claimlake.sources.tables import BatchId, Table, TableSpec, WriteResult
from tests.building import START, make_df
from tests.comparing import to_sorted_tuples

SCHEMA = "id bigint, name string, created_at int"
EXISTING_ROWS = [(1, "old", 0), (2, "alone", 0), (None, "keyless", 0)]
INCOMING_ROWS = [(1, None, 5), (3, "new", 5), (None, "also keyless", 5)]
UPSERT = MergeRule(("id",))


@pytest.fixture
def table(spark, tmp_path) -> Table:
    """Return a table seeded with ``EXISTING_ROWS``, at a path that requires URI escaping."""
    table = Table(spark, str(tmp_path / "a table"), TableSpec("things"))
    table.append(make_df(spark, SCHEMA, EXISTING_ROWS))
    return table


@pytest.mark.parametrize(
    ("options", "matched", "written"),
    [
        ({}, [(1, None, 0)], WriteResult(inserted=2, updated=1)),
        ({"skip_nulls": True}, [(1, "old", 0)], WriteResult(inserted=2, updated=1)),
        (
            {"preserve": (), "when_not_matched": "do_nothing"},
            [(1, None, 5)],
            WriteResult(updated=1),
        ),
        ({"when_matched": "delete"}, [], WriteResult(inserted=2, deleted=1)),
        ({"when_matched": "do_nothing"}, [(1, "old", 0)], WriteResult(inserted=2)),
        (
            {"only_if": lambda target, source: target["name"] != source["name"]},
            [(1, "old", 0)],
            WriteResult(inserted=2),
        ),
    ],
)
def test_merge_rules(spark, table, options, matched, written):
    assert (
        table.merge(make_df(spark, SCHEMA, INCOMING_ROWS), replace(UPSERT, **options))
        == written
    )
    inserted = INCOMING_ROWS[1:] if written.inserted else []
    assert Counter(to_sorted_tuples(table.read())) == Counter(
        matched + EXISTING_ROWS[1:] + inserted
    )


def test_merge_preserves_existing_columns_and_adds_new_ones(spark, table):
    for _ in range(2):
        table.merge(make_df(spark, "id string, colour string", [(" 1", "red")]), UPSERT)
        assert to_sorted_tuples(table.read().dropna(subset="id")) == [
            (1, "old", 0, "red"),
            (2, "alone", 0, None),
        ]


def test_merge_rewrites_only_affected_buckets(spark, table, monkeypatch):
    table.append(spark.range(10, 5010, numPartitions=4))
    with monkeypatch.context() as patch:
        patch.setattr(tables, "BUCKET_BYTES", 4000)
        table.merge(make_df(spark, SCHEMA, [(9, "new", 5)]), UPSERT)
    files_before = set(table.read().inputFiles())
    assert len(files_before) == 8

    assert table.merge(
        make_df(spark, SCHEMA, [(25, "changed", 5)]), UPSERT
    ) == WriteResult(updated=1)
    assert len(files_before - set(table.read().inputFiles())) == 1
    table.append(make_df(spark, "id int", [(7,)]))
    assert table.merge(
        make_df(spark, SCHEMA, [(7, "later", 5)]), UPSERT
    ) == WriteResult(updated=1)
    delete_by_name = MergeRule(("name",), when_matched="delete")
    assert table.merge(
        make_df(spark, "name string", [("new",)]), delete_by_name
    ) == WriteResult(deleted=1)
    assert table.read().count() == 5004
    assert to_sorted_tuples(table.read().filter("id = 25")) == [(25, "changed", None)]
    assert not any(
        "parquet" in metadata_file.read_text()
        for metadata_file in Path(table.path).glob("*/[0-9]*.json")
    )


def test_write_replaces_only_matching_groups(spark, site):
    table = site.table(TableSpec("groups", replace_by=("id",)))
    table.write(
        make_df(spark, SCHEMA, [(1, "a", 0), (1, "b", 0), (2, "c", 0), (3, "d", 0)])
    )
    table.write(make_df(spark, SCHEMA, [(1, "e", 1), (2, None, None)]))
    assert to_sorted_tuples(table.read()) == [(1, "e", 1), (3, "d", 0)]


@pytest.mark.parametrize(
    "options",
    [{"keys": ()}, {"when_matched": "insert"}, {"when_not_matched": "delete"}],
)
def test_rejects_invalid_merge_rules(options):
    with pytest.raises(ConfigError):
        replace(UPSERT, **options)


def test_append_casts_strings_and_tolerates_invalid_values(spark, site):
    table = site.table(TableSpec("typed"))
    table.append(
        make_df(spark, "n int, x double, ok boolean, at timestamp, day date", [])
    )
    string_rows = [
        (" 7", "1.5", "YES", "2024-01-10T01:00:00+01:00", "2024-01-10"),
        (str(2**31), "?", "?", "?", "?"),
    ]
    table.append(
        make_df(
            spark, "n string, x string, ok string, at string, day string", string_rows
        )
    )
    assert to_sorted_tuples(table.read()) == [
        (None, None, False, None, None),
        (7, 1.5, True, START, START.date()),
    ]


def test_new_columns_evolve_schema_without_rewriting_files(spark, table):
    files_before = set(table.read().inputFiles())
    table.append(make_df(spark, "id bigint", [(4,)]).withColumn("unknown", F.lit(None)))
    assert files_before < set(table.read().inputFiles())
    assert table.read().dtypes[-1] == ("unknown", "string")


def test_empty_append_is_noop(spark, table):
    paths_before = set(Path(table.path).rglob("*"))
    assert table.append(make_df(spark, "other string", [])) == WriteResult()
    assert set(Path(table.path).rglob("*")) == paths_before


def test_batch_append_is_idempotent_per_writer(spark, table):
    df = make_df(spark, SCHEMA, [(9, "x", 1)])
    batch_ids = [
        BatchId("a", 0),
        BatchId("a", 0),
        BatchId("b", 0),
        BatchId("a", 1),
        BatchId("a", 0),
    ]
    assert [table.append(df, batch_id).inserted for batch_id in batch_ids] == [
        1,
        0,
        1,
        1,
        0,
    ]
    assert table.read_before(BatchId("b", 0)).count() == len(EXISTING_ROWS) + 1


def test_reads_are_isolated_from_failed_and_later_writes(spark, table):
    snapshot_df = table.read()
    fail_on_last_row = F.assert_true(F.col("id") < 99).cast("string")
    failing_df = spark.range(100, numPartitions=4).withColumn("name", fail_on_last_row)
    with pytest.raises(Exception, match="is not true"):
        table.replace(failing_df)
    assert Counter(to_sorted_tuples(table.read())) == Counter(EXISTING_ROWS)
    table.replace(table.read().filter("id = 1"))
    assert (snapshot_df.count(), table.read().count()) == (3, 1)


def test_concurrent_writes_in_one_application_are_serialised(spark, table):
    def append(writer_id: int) -> None:
        Table(spark, table.path, table.spec).append(
            spark.range(10), BatchId(f"writer-{writer_id}", 0)
        )

    run_in_parallel(spark, append, range(4))
    assert table.read().count() == len(EXISTING_ROWS) + 40


def test_compaction_merges_only_small_files(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "SMALL_FILE_BYTES", 10_000)
    small_files = set(table.read().inputFiles())
    table.append(spark.range(100, 50_100, numPartitions=1))
    large_files = set(table.read().inputFiles()) - small_files
    table.append(spark.range(10, 20, numPartitions=5))
    table.compact()
    files_after = set(table.read().inputFiles())
    assert large_files < files_after and len(files_after) == 2
    assert table.read().count() == len(EXISTING_ROWS) + 50_010
    table.compact()
    assert set(table.read().inputFiles()) == files_after


def compact_with_concurrent_write(table, monkeypatch, concurrent_write):
    """Compact a table, running ``concurrent_write`` just before the compaction commits."""
    original_save = table._save

    def save_then_write(*args):
        saved = original_save(*args)
        monkeypatch.setattr(table, "_save", original_save)
        concurrent_write()
        return saved

    monkeypatch.setattr(table, "_save", save_then_write)
    table.compact()


def test_append_during_compaction_is_preserved_and_compacted_next_run(
    spark, site, monkeypatch
):
    table = site.table(TableSpec("numbers"))
    batch_id = BatchId("w", 0)
    for row_id in (1, 2):
        table.append(spark.range(row_id, row_id + 1, numPartitions=1))
    concurrent_df = spark.range(3, 4, numPartitions=1).selectExpr("id", "'new' AS note")
    compact_with_concurrent_write(
        table, monkeypatch, lambda: table.append(concurrent_df, batch_id)
    )
    table.append(concurrent_df, batch_id)
    assert len(table.read().inputFiles()) == 2
    table.compact()
    assert len(table.read().inputFiles()) == 1
    assert to_sorted_tuples(table.read()) == [(1, None), (2, None), (3, "new")]


def test_compaction_aborts_on_conflicting_rewrite(spark, site, monkeypatch):
    table = site.table(TableSpec("numbers"))
    for row_id in (1, 2):
        table.append(spark.range(row_id, row_id + 1))
    compact_with_concurrent_write(
        table, monkeypatch, lambda: table.rewrite(lambda df: df.filter("id = 2"))
    )
    assert to_sorted_tuples(table.read()) == [(2,)]


def test_partition_values_round_trip(spark, site):
    table = site.table(TableSpec("by_name", partition_by=("name",), merge=UPSERT))
    rows = [(1, "https://a.example/x y%2F", 0), (2, "007", 0), (3, None, 0)]
    for _ in range(2):
        table.write(make_df(spark, SCHEMA, rows))
    assert to_sorted_tuples(table.read()) == rows


def test_reading_missing_table_raises_file_not_found(site):
    table = site.table(TableSpec("nothing"))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_numeric_filters_treat_null_as_zero(spark):
    df = make_df(spark, "n int, text string", [(None, None), (3, "3"), (9, "nine")])
    assert to_sorted_tuples(read_filtered(df, [("n", "<", 5)], ["text"])) == [
        (None,),
        ("3",),
    ]
    assert to_sorted_tuples(read_filtered(df, [("text", ">", 0)], ["n"])) == [(3,)]
    assert to_sorted_tuples(read_filtered(df, [("text", "!=", "3")], ["n"])) == [(9,)]


@pytest.mark.parametrize("options", [{"filters": [("id", "like", 1)]}, {"limit": 5}])
def test_rejects_unknown_operators_and_unordered_limits(spark, options):
    with pytest.raises(ConfigError):
        read_filtered(spark.range(1), **options)
