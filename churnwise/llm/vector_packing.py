"""Best-fit packing of token pieces under several capacities at once.

Every sequence has three capacities: tokens, documents, and attention cost (the sum of squared
piece lengths). Pieces are placed from the longest down. Among the open sequences that can take
a piece under every capacity, it goes to the one whose remaining capacities, as weighted shares,
have the smallest norm afterwards, or the largest dot-product with the piece's own demands.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.scratch import stored
from churnwise.llm.token_ids import word_ids


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds, and how each capacity counts when sequences are compared."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0)
    rule: Literal["residual_norm", "dot_product"] = "residual_norm"


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece. Equal choices go to the sequence opened first."""
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], np.float64)
    weights = np.array(capacity.weights)
    demand = np.stack([lengths, np.ones_like(lengths), lengths.astype(np.int64) ** 2], axis=1).astype(np.float64)
    if (demand > full).any():
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    rest = np.empty((len(lengths), 3))  # of the open sequences, which come first
    names = np.empty(len(lengths), np.int64)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    n_open = n_named = 0
    order = np.argsort(-lengths, kind="stable")
    smallest = demand.min(axis=0) if len(lengths) else full
    for i in order:
        need, room = demand[i], rest[:n_open]
        fits = np.flatnonzero((room[:, 0] >= need[0]) & (room[:, 1] >= need[1]) & (room[:, 2] >= need[2]))
        if len(fits):
            left = room[fits]
            if capacity.rule == "residual_norm":
                at = fits[np.argmin((((left - need) / full) ** 2) @ weights)]
            else:
                at = fits[np.argmax((left / full) @ (weights * need / full))]
        else:
            at, n_open = n_open, n_open + 1
            rest[at], names[at], n_named = full, n_named, n_named + 1
        sequence[i], offset[i] = names[at], capacity.tokens - rest[at, 0]
        rest[at] -= need
        if (rest[at] < smallest).any():  # nothing fits any more: the last open sequence takes its row
            n_open -= 1
            rest[at], names[at] = rest[n_open], names[n_open]
    return sequence, offset


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    longest: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]): each text's ids and ``end_id``, cut only beyond ``longest``.

    A null text is empty and still gives its end id. Every row counts, repeated ids too.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + with_ids]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()][: 5 + with_ids]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, end, step = word_ids(tokenizer_file), struct.pack("<I", end_id), 4 * longest
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = []
                part = batch.slice(first, 500)
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    ids = vocabulary.of_text(text) + end
                    for piece, at in enumerate(range(0, len(ids), step)):
                        own = ids[at : at + step]
                        rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own), own)[: 5 + with_ids])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return texts.mapInArrow(cut, schema)


def pack_pieces(pieces: DataFrame, capacity: Capacity, pieces_per_task: int = 20_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.

    Pieces are dealt evenly into groups of about ``pieces_per_task``, whatever their documents,
    and each group is packed by one task; that costs at most one half-empty sequence a group.
    """
    numbered = stored(pieces.withColumn("piece_row", F.monotonically_increasing_id()), "pieces")
    groups = max(1, -(-numbered.count() // pieces_per_task))

    def place(key: tuple, table: pa.Table) -> pa.Table:
        sequence, offset = best_fit(table["length"].to_numpy(), capacity)
        return pa.table(
            {"piece_row": table["piece_row"], "sequence_id": (key[0].as_py() << 32) + sequence, "offset": offset}
        )

    places = (
        numbered.select("piece_row", "length", F.pmod("piece_row", F.lit(groups)).alias("dealt"))
        .groupBy("dealt")
        .applyInArrow(place, "piece_row long, sequence_id long, offset long")
    )
    return numbered.join(places, "piece_row").drop("piece_row")
