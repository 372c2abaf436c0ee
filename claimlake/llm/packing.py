"""Pack document pieces into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents and attention cost. In descending order of
length, each piece is assigned to the sequence that fits it in all three dimensions with the lowest
weighted norm of residual capacity (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.frames import with_row_number, stored, unnest_row, nest_row

# Maximum pieces per packing group. Each group leaves about one sequence partially filled.
GROUP_SIZE = 20_000


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits of a single sequence.

    Attributes:
        tokens: Maximum total length of the pieces.
        documents: Maximum number of pieces, which sizes the attention kernel's boundary table.
        attention: Maximum sum of squared lengths, since pieces attend only to themselves. Defaults
            to ``tokens**2``. Lower it, along with the piece length, to even out step times.
        weights: Weight of each dimension's unused fraction in the residual norm.
    """

    tokens: int = 4096
    documents: int = 1024
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)

    @property
    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents, self.attention or self.tokens**2])


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return the sequence ID and offset of each.

    Ties go to the lowest sequence ID.
    """
    limits = capacity.limits
    demands = np.column_stack([lengths, np.ones_like(lengths), lengths**2])
    if ((demands < 0) | (demands > limits)).any():
        raise ValueError(f"A piece does not fit into an empty sequence of {capacity}.")
    scale = np.array(capacity.weights) / limits.astype(float) ** 2
    residuals = np.tile(limits[:, None], len(lengths))
    sequence_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    num_sequences = 0
    for index, demand in enumerate(demands):
        candidates = np.flatnonzero(residuals[0, :num_sequences] >= demand[0])
        remaining = residuals[:, candidates] - demand[:, None]
        fits = (remaining >= 0).all(axis=0)
        if fits.any():
            sequence_id = candidates[fits][
                np.argmin(scale @ remaining[:, fits].astype(float) ** 2)
            ]
        else:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        sequence_ids[index], offsets[index] = (
            sequence_id,
            limits[0] - residuals[0, sequence_id],
        )
        residuals[:, sequence_id] -= demand
    return sequence_ids, offsets


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity,
    order_by: Sequence[str],
    length_col: str = "length",
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, each piece's token offset within its sequence.

    Pieces are ranked by descending length, then by ``order_by``, and distributed round-robin into
    groups of at most ``group_size``, so every group gets the same length distribution regardless
    of the keys. The packing tasks receive lengths, not the row payload. Duplicate rows are packed
    separately, a null length is treated as 0, and a piece that exceeds the capacity fails the job.
    """
    length = F.coalesce(F.col(length_col).cast("long"), F.lit(0))
    row_id = F.monotonically_increasing_id()
    rows = stored(
        nest_row(pieces, serial=row_id, length=length, order=F.struct(*order_by))
    )
    num_groups = max(-(-rows.count() // group_size), 1)
    ranked = with_row_number(rows.drop("row"), [], [-F.col("length"), "order"], "rank")

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("rank")
        local_ids, offsets = pack_best_fit(group["length"].to_numpy(), capacity)
        global_ids = local_ids * num_groups + group["group"][0].as_py()
        return pa.table(
            {"serial": group["serial"], "sequence_id": global_ids, "offset": offsets}
        )

    with_groups = ranked.select(
        "serial", "length", "rank", (F.col("rank") % num_groups).alias("group")
    )
    assignments = with_groups.groupBy("group").applyInArrow(
        pack_group, "serial long, sequence_id long, offset long"
    )
    return unnest_row(
        rows.join(assignments, "serial"), sequence_id="sequence_id", offset="offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids`` and piece offsets (``boundaries``)."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        F.col("parts.offset").alias("boundaries"),
    )
