"""Split long sequences into batches bounded by size or age.

Each batch starts where the previous one ends, so the problem appears sequential. However, a batch
holds at most ``max_size`` rows, so a chunk of the sequence has only ``max_size`` possible entry
states: 0, 1, 2... of its leading rows belong to an earlier batch. In parallel, each chunk computes
a *transition table* (the ``moves`` column) mapping every entry state to an exit state and the
number of batches opened. Composing these tables level by level gives each chunk's actual entry
state. No task holds more than ``chunk_size`` rows of a sequence, regardless of its length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.expressions import first_match, floor_div, build_struct
from claimlake.functions.times import MICROS_PER_SECOND
from claimlake.operators.frames import checkpoint_with_metrics
from claimlake.operators.ordered import with_preceding_aggregates

CHUNK_SIZE = 1024


def group_into_batches(
    df: DataFrame,
    key_col: str,
    order_by: Sequence[str],
    max_size: int,
    max_age_seconds: int,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Group each key's rows, in order, into batches.

    A batch closes once it has ``max_size`` rows or includes a row at least ``max_age_seconds``
    later than its first row. ``order_by`` must start with the timestamp column and be unique within
    a key, and keys must not be null. Returns the key, a one-based ``batch_no``, ``items``
    (structs of all other columns) and ``closed_by`` (``size``, ``timeout`` or ``end``).
    """
    if not 1 <= max_size < chunk_size:
        raise ValueError("max_size must be at least 1 and smaller than chunk_size.")
    max_age_micros = max_age_seconds * MICROS_PER_SECOND

    chunks_df = _build_chunks(df, key_col, order_by, max_size, chunk_size)
    timestamps = F.transform(F.col("items")[order_by[0]], lambda ts: F.unix_micros(ts))
    lengths = _batch_lengths(F.col("times"), max_size, max_age_micros, chunk_size)
    lengths_df = (
        chunks_df.withColumn("times", timestamps)
        .withColumn("lengths", lengths)
        .drop("times")
    )
    transitions_df = lengths_df.withColumn(
        "moves", _chunk_transitions(F.col("lengths"), max_size)
    )
    chunks_df, metrics = checkpoint_with_metrics(transitions_df, chunk=F.max("chunk"))

    last_chunk = metrics["chunk"] or 0
    entry_states_df = _compute_entry_states(
        chunks_df.select(key_col, "chunk", "moves"),
        key_col,
        last_chunk,
        max_size,
        chunk_size,
    )
    batches = F.transform(
        _batch_starts(F.col("lengths"), F.col("entry.skip")),
        lambda start: F.slice("items", start + 1, F.get("lengths", start)),
    )
    batches_df = chunks_df.join(entry_states_df, [key_col, "chunk"]).select(
        key_col, "entry", F.posexplode(batches).alias("place", "items")
    )
    first_ts, last_ts = (
        F.unix_micros(F.element_at("items", position)[order_by[0]])
        for position in (1, -1)
    )
    closed_by = first_match(
        (F.size("items") == max_size, "size"),
        (last_ts - first_ts >= max_age_micros, "timeout"),
        default="end",
    )
    batch_no = F.col("entry.opened") + F.col("place") + 1
    return batches_df.select(
        key_col, batch_no.alias("batch_no"), "items", closed_by.alias("closed_by")
    )


def _build_chunks(
    df: DataFrame, key_col: str, order_by: Sequence[str], max_size: int, chunk_size: int
) -> DataFrame:
    """Collect each key's rows into sorted chunks, with lookahead rows for each chunk's last batch."""
    numbered_df = with_preceding_aggregates(
        df, [key_col], order_by, sums={"_number": F.lit(1)}
    )
    primary_chunk = floor_div(F.col("_number"), chunk_size)
    earliest_chunk = floor_div(
        F.greatest(F.col("_number") - (max_size - 1), F.lit(0)), chunk_size
    )
    item = F.struct(
        *order_by, *(name for name in df.columns if name not in (key_col, *order_by))
    )
    assigned_df = numbered_df.select(
        key_col,
        F.explode(F.sequence(earliest_chunk, primary_chunk)).alias("chunk"),
        item.alias("item"),
    )
    return assigned_df.groupBy(key_col, "chunk").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )


def _batch_lengths(
    timestamps: Column, max_size: int, max_age_micros: int, chunk_size: int
) -> Column:
    """Compute the length of the batch that would start at each non-lookahead row of a chunk."""

    def compute_length(start_ts: Column, start: Column) -> Column:
        max_length = F.least(F.size(timestamps) - start, F.lit(max_size))
        before_timeout = F.filter(
            F.slice(timestamps, start + 1, max_length),
            lambda ts: ts - start_ts < max_age_micros,
        )
        all_before_timeout = (
            F.get(timestamps, start + max_length - 1) - start_ts < max_age_micros
        )
        return F.when(all_before_timeout, max_length).otherwise(
            F.size(before_timeout) + 1
        )

    return F.transform(F.slice(timestamps, 1, chunk_size), compute_length)


def _make_state(skip: Column, opened: Column) -> Column:
    """Build a state: ``skip`` rows remain in the open batch and ``opened`` batches have started."""
    return build_struct(skip=skip.cast("int"), opened=opened.cast("bigint"))


def _identity_transitions(max_size: int) -> Column:
    """Return the transition table of an empty range, which maps each state to itself."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(max_size - 1)),
        lambda skip: _make_state(skip, F.lit(0)),
    )


def _apply_transition(state: Column, transitions: Column) -> Column:
    transition = F.get(transitions, state["skip"])
    return _make_state(transition["skip"], state["opened"] + transition["opened"])


def _chunk_transitions(lengths: Column, max_size: int) -> Column:
    """Build a chunk's transition table by folding over its rows in reverse order."""

    def prepend_row(transitions: Column, length: Column) -> Column:
        new_batch_transition = _apply_transition(
            _make_state(length - 1, F.lit(1)), transitions
        )
        return F.concat(
            F.array(new_batch_transition), F.slice(transitions, 1, max_size - 1)
        )

    return F.aggregate(F.reverse(lengths), _identity_transitions(max_size), prepend_row)


def _compute_entry_states(
    chunks_df: DataFrame, key_col: str, last_chunk: int, max_size: int, fan_in: int
) -> DataFrame:
    """Compute each chunk's entry state with a prefix scan over the preceding chunks' transitions."""
    child_transitions = F.sort_array(F.collect_list(F.struct("chunk", "moves")))[
        "moves"
    ]
    parents_df = (
        chunks_df.groupBy(key_col, floor_div(F.col("chunk"), fan_in).alias("parent"))
        .agg(child_transitions.alias("members"))
        .withColumnRenamed("parent", "chunk")
    )
    if last_chunk < fan_in:
        parent_states_df = parents_df.withColumn(
            "entry", _make_state(F.lit(0), F.lit(0))
        )
    else:
        composed_transitions = F.aggregate(
            "members",
            _identity_transitions(max_size),
            lambda acc, transitions: F.transform(
                acc, lambda state: _apply_transition(state, transitions)
            ),
        )
        parent_transitions_df = parents_df.select(
            key_col, "chunk", composed_transitions.alias("moves")
        )
        entry_states_df = _compute_entry_states(
            parent_transitions_df, key_col, last_chunk // fan_in, max_size, fan_in
        )
        parent_states_df = parents_df.join(entry_states_df, [key_col, "chunk"])

    states = F.aggregate(
        F.slice("members", 1, F.size("members") - 1),
        F.array("entry"),
        lambda acc, transitions: F.array_append(
            acc, _apply_transition(F.element_at(acc, -1), transitions)
        ),
    )
    child_states_df = parent_states_df.select(
        key_col, "chunk", F.posexplode(states).alias("place", "entry")
    )
    return child_states_df.select(
        key_col, (F.col("chunk") * fan_in + F.col("place")).alias("chunk"), "entry"
    )


def _batch_starts(lengths: Column, skip: Column) -> Column:
    """Return the batch start positions in a chunk, skipping its first ``skip`` rows."""

    def append_next_start(starts: Column, position: Column) -> Column:
        is_batch_start = F.element_at(starts, -1) == position
        extended_starts = F.array_append(starts, position + F.get(lengths, position))
        return F.when(is_batch_start, extended_starts).otherwise(starts)

    starts = F.aggregate(
        F.sequence(F.lit(0), F.size(lengths) - 1), F.array(skip), append_next_start
    )
    return F.filter(starts, lambda start: start < F.size(lengths))
