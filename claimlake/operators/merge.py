"""Merge (upsert) an incoming batch into stored rows by key."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.conditions import ConfigError
from claimlake.functions.expressions import all_of, first_match, is_true, alias_columns
from claimlake.operators.frames import union_by_name

# Merge actions for matched and unmatched rows, mapped to the effect reported for each.
WHEN_MATCHED = {"update": "updated", "delete": "deleted", "do_nothing": "kept"}
WHEN_NOT_MATCHED = {"insert": "inserted", "do_nothing": "ignored"}

ColumnBinaryOp = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class MergeRule:
    """Configuration for merging incoming rows into stored rows. Keys must be unique per batch.

    Attributes:
        keys: Merge key columns. A null key never matches.
        preserve: Columns that an update leaves unchanged.
        when_matched: ``update``, ``delete`` or ``do_nothing``.
        when_not_matched: ``insert`` or ``do_nothing``.
        only_if: Predicate on the stored and incoming rows, both passed as structs. A matched
            row that fails it is left unchanged.
        skip_nulls: Whether to keep the stored value when the incoming value is null.
        combine: Per-column functions that combine the stored and incoming values, e.g. for
            counters. They apply to every matched row, regardless of ``only_if``.
    """

    keys: tuple[str, ...]
    preserve: tuple[str, ...] = ("created_at",)
    when_matched: str = "update"
    when_not_matched: str = "insert"
    only_if: ColumnBinaryOp | None = None
    skip_nulls: bool = False
    combine: Mapping[str, ColumnBinaryOp] = field(default_factory=dict, hash=False)

    def __post_init__(self) -> None:
        if not self.keys:
            raise ConfigError("A merge needs at least one key column.")
        if self.when_matched not in WHEN_MATCHED:
            raise ConfigError(f"when_matched must be one of {', '.join(WHEN_MATCHED)}.")
        if self.when_not_matched not in WHEN_NOT_MATCHED:
            raise ConfigError(
                f"when_not_matched must be one of {', '.join(WHEN_NOT_MATCHED)}."
            )


def latest_wins_rule(keys: Sequence[str], order: Sequence[str]) -> MergeRule:
    """Keep the latest row and earliest ``created_at`` per key, regardless of batch order."""

    def is_newer(stored: Column, incoming: Column) -> Column:
        stored_sort_key, incoming_sort_key = (
            F.struct(*(row[name].alias(name) for name in order))
            for row in (stored, incoming)
        )
        return incoming_sort_key > stored_sort_key

    return MergeRule(tuple(keys), only_if=is_newer, combine={"created_at": F.least})


def join_for_merge(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], with_new: bool = True
) -> DataFrame:
    """Join both sides as ``stored`` and ``incoming`` structs, appending new rows if ``with_new``.

    A left join plus an anti join is equivalent to a full outer join, but allows broadcasting.
    A small batch therefore shuffles no stored rows, and new rows are written to separate files.
    """
    join_condition = all_of(
        F.col(f"stored.{key}") == F.col(f"incoming.{key}") for key in keys
    )
    batch_df = incoming.select(F.struct("*").alias("incoming"))
    joined_df = stored.select(F.struct("*").alias("stored")).join(
        batch_df, join_condition, "left"
    )
    if not with_new:
        return joined_df
    stored_keys_df = stored.select(F.struct(*keys).alias("stored"))
    return union_by_name(
        [joined_df, batch_df.join(stored_keys_df, join_condition, "left_anti")]
    )


def build_merge_columns(
    joined_df: DataFrame, rule: MergeRule, effect: str
) -> dict[str, Column]:
    """Build the merged columns and the ``effect`` column for the output of ``join_for_merge``.

    The effect is ``kept``, ``updated``, ``inserted``, ``deleted`` or ``ignored``; deleted and
    ignored rows are not part of the merged table. The result includes the columns of both
    sides, and columns that exist only on the stored side keep their values.
    """
    old, new = F.col("stored"), F.col("incoming")
    old_names, new_names = (
        joined_df.schema[side].dataType.names for side in ("stored", "incoming")
    )
    is_new = old.isNull()
    is_matched = old.isNotNull() & new.isNotNull()
    should_apply = (
        is_matched & is_true(rule.only_if(old, new)) if rule.only_if else is_matched
    )
    is_update = rule.when_matched == "update"

    def merge_column(name: str) -> Column:
        old_value = old[name] if name in old_names else F.lit(None)
        if name not in new_names:
            return old_value
        new_value = new[name]
        merged = F.when(is_new, new_value)
        if is_update and name in rule.combine:
            merged = merged.when(is_matched, rule.combine[name](old_value, new_value))
        elif is_update and name not in rule.preserve:
            merged = merged.when(
                should_apply,
                F.coalesce(new_value, old_value) if rule.skip_nulls else new_value,
            )
        return merged.otherwise(old_value)

    outcome = first_match(
        (is_new, WHEN_NOT_MATCHED[rule.when_not_matched]),
        (should_apply, WHEN_MATCHED[rule.when_matched]),
        default="kept",
    )
    return {
        name: merge_column(name) for name in dict.fromkeys(old_names + new_names)
    } | {effect: outcome}


def merge_rows(
    stored: DataFrame, incoming: DataFrame, rule: MergeRule, effect: str
) -> DataFrame:
    """Return merged rows tagged with their ``effect``, retaining deleted rows for counting."""
    joined_df = join_for_merge(
        stored, incoming, rule.keys, with_new=rule.when_not_matched == "insert"
    )
    return joined_df.select(
        *alias_columns(build_merge_columns(joined_df, rule, effect))
    )


def replace_groups(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], effect: str
) -> DataFrame:
    """Replace all stored rows for each incoming key with that key's incoming rows.

    An incoming row whose non-key columns are all null is a tombstone: it only deletes.
    """
    replaced_keys_df = (
        incoming.select(*keys).distinct().withColumn(effect, F.lit("deleted"))
    )
    existing_df = stored.join(replaced_keys_df, list(keys), "left").fillna(
        {effect: "kept"}
    )
    inserts_df = incoming.dropna(how="all", subset=incoming.drop(*keys).columns)
    return union_by_name(
        [existing_df, inserts_df.withColumn(effect, F.lit("inserted"))]
    )
