"""Pack documents into training sequences with best-fit vector bin packing (Panigrahy et al., 2011).

A sequence has three capacity limits: tokens, documents and attention cost, which is the sum of its
squared piece lengths under intra-document attention. Pieces are processed longest first. Each is
assigned to the sequence that satisfies all three limits and has the smallest weighted residual
norm afterwards. Spark hash-partitions the pieces into groups of bounded size, so that every group
follows the corpus's length distribution, and packs the groups independently.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from skyledger.llm.token_ids import TOKEN_ID_DTYPE
from skyledger.runtime import materialize, estimate_num_partitions


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits of a sequence, and the `weights` of its three normalized residuals.

    The attention limit is `attention_share` times the cost of a single full-length piece.
    """

    tokens: int = 2048
    documents: int = 128
    attention_share: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)

    def __post_init__(self) -> None:
        if min(self.tokens, self.documents, self.attention) < 1:
            raise ValueError("a sequence must have room for one token")

    @property
    def attention(self) -> int:
        return int(self.attention_share * self.tokens**2)

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.attention))


def split_into_pieces(
    encoded_df: DataFrame, capacity: SequenceCapacity = SequenceCapacity()
) -> DataFrame:
    """Split each document's `token_ids` into pieces that fit in a sequence.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and the piece's `token_ids`. The first
    piece holds the remainder. Documents with no token ids produce no rows.
    """
    max_length = capacity.longest_piece
    item_size = TOKEN_ID_DTYPE.itemsize
    total, piece = col("total"), col("piece")
    non_empty_df = encoded_df.select(
        "doc_id", "token_ids", floor(F.length("token_ids") / item_size).alias("total")
    ).filter(total > 0)
    last_piece = floor((total - 1) / max_length).cast("int")
    end = total - (last_piece - piece) * max_length
    start = greatest(end - max_length, lit(0))
    ids = col("token_ids").substr(start * item_size + 1, (end - start) * item_size)
    return non_empty_df.withColumn(
        "piece", explode(sequence(lit(0), last_piece))
    ).select(
        "doc_id",
        piece,
        start.alias("start"),
        (end - start).alias("length"),
        ids.alias("token_ids"),
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order using best fit.

    Returns, for each piece, the index of the first piece in its sequence and its own token offset.
    """
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention])
    scale = np.array(capacity.weights) / limits
    residual = np.repeat(limits[:, None], len(lengths), axis=1)
    first_pieces: list[int] = []
    assignments, offsets = np.empty((2, len(lengths)), np.int64)
    for piece, length in enumerate(lengths.tolist()):
        demand = np.array([length, 1, length * length])
        candidates = np.flatnonzero(residual[0, : len(first_pieces)] >= length)
        remaining = residual[:, candidates] - demand[:, None]
        fits = (remaining >= 0).all(axis=0)
        if fits.any():
            seq_idx = candidates[
                np.where(
                    fits, scale**2 @ np.square(remaining, dtype=float), np.inf
                ).argmin()
            ]
        else:
            seq_idx = len(first_pieces)
            first_pieces.append(piece)
        assignments[piece], offsets[piece] = (
            first_pieces[seq_idx],
            capacity.tokens - residual[0, seq_idx],
        )
        residual[:, seq_idx] -= demand
    return assignments, offsets


def pack_pieces(
    pieces_df: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    group_size: int = 16_384,
) -> DataFrame:
    """Add `sequence_id` and `offset` to each piece. Every `length` must fit in a sequence.

    All other columns are preserved, but packing uses only the lengths. Each row is a separate piece
    regardless of its ids, so duplicate rows are packed separately; ties in length follow row order.
    Each group has about `group_size` pieces and wastes about half a sequence.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("_row", "ascending")])
        row_ids = group["_row"].to_numpy()
        assignments, offsets = pack_best_fit(group["length"].to_numpy(), capacity)
        return pa.table(
            {"_row": row_ids, "sequence_id": row_ids[assignments], "offset": offsets}
        )

    pieces_df = pieces_df.drop("sequence_id", "offset")
    indexed_df = materialize(
        pieces_df.withColumn("_row", monotonically_increasing_id())
    )
    num_pieces = indexed_df.count()
    group_key = pmod(xxhash64("_row"), lit(num_pieces // group_size + 1)).alias("group")
    assignments_df = (
        indexed_df.select("_row", "length", group_key)
        .repartition(
            estimate_num_partitions(pieces_df.sparkSession, num_pieces, group_size),
            "group",
        )
        .groupBy("group")
        .applyInArrow(pack_group, "_row BIGINT, sequence_id BIGINT, offset BIGINT")
    )
    return indexed_df.join(assignments_df, "_row").drop("_row")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its `token_ids` and its pieces' `doc_ids` and `lengths`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "token_ids")))
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )
