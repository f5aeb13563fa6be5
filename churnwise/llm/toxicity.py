"""Toxicity from positive and unlabelled texts.

Only confirmed toxic texts count as labelled. All others are a mixture: a known share of them,
the class prior, is toxic too. The classifier minimises the risk estimated from both sets, with
the toxic share subtracted from the unlabelled risk and that difference kept from going below
zero, which is where a flexible model would start to memorise.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.scratch import stored

WORD = re.compile(rb"[^\x00-\x26\x28-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


class WordSlots(dict):
    """Maps a word to places among ``size`` weights: its own, and those of its beginnings.

    Beginnings of three to six bytes catch the inflected and compound forms of a word.
    """

    def __init__(self, size: int):
        super().__init__()
        self.size = size

    def __missing__(self, word: bytes) -> bytes:
        parts = [word] + [word[:n] + b"-" for n in range(3, 7) if len(word) >= n]
        slots = self[word] = struct.pack(f"<{len(parts)}i", *(zlib.crc32(part) % self.size for part in parts))
        return slots


@dataclass(frozen=True)
class ToxicModel:
    weights: np.ndarray
    bias: float

    def scores(self, texts: Iterable[bytes], slots: WordSlots) -> np.ndarray:
        logits = [self.weights[word_slots(text, slots)].sum(dtype=np.float64) + self.bias for text in texts]
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-np.array(logits, np.float64)))


def word_slots(text: bytes, slots: WordSlots) -> np.ndarray:
    """Distinct slots of the words in a whole text, A-Z in lower case."""
    if len(slots) > 600_000:
        slots.clear()
    return np.unique(np.frombuffer(b"".join(map(slots.__getitem__, set(WORD.findall(text.lower())))), np.int32))


def fit_positive_unlabelled(
    positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, size: int, steps: int = 300, rate: float = 0.05, decay: float = 1e-4, apart: float = 5.0
) -> ToxicModel:
    """Minimise the non-negative risk of a linear model over sets of slots, by Adam with all rows in each step.

    Only words get a weight whose shares of the positive and of the unlabelled texts differ by
    more than ``apart`` standard errors; chance differences of rare words would drown the others.
    """
    rows = positive + unlabelled
    sizes = np.array([len(r) for r in rows])
    flat, owner = np.concatenate(rows), np.repeat(np.arange(len(rows)), sizes)
    n_p, n_u = len(positive), len(unlabelled)
    in_p = np.bincount(np.concatenate(positive), minlength=size)
    in_u = np.bincount(np.concatenate(unlabelled), minlength=size)
    share = (in_p + in_u + 1) / (n_p + n_u + 2)
    error = np.sqrt(share * (1 - share) * (1 / n_p + 1 / n_u))
    used = np.flatnonzero(np.abs(in_p / n_p - in_u / n_u) > apart * error)
    place = np.full(size, -1)
    place[used] = np.arange(len(used))
    inside = place[flat] >= 0
    flat, owner = place[flat[inside]], owner[inside]
    w, first, second = np.zeros(len(used) + 1), np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    w[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        z = np.bincount(owner, w[flat], len(rows)) + w[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        loss_as_clean = np.logaddexp(0, z)
        rest = loss_as_clean[n_p:].mean() - prior * loss_as_clean[:n_p].mean()
        slope = np.zeros(len(rows))
        if rest >= 0:
            slope[:n_p] = prior * ((p[:n_p] - 1) - p[:n_p]) / n_p
            slope[n_p:] = p[n_p:] / n_u
        else:  # undo what pushed the clean risk below zero
            slope[:n_p] = prior * p[:n_p] / n_p
            slope[n_p:] = -p[n_p:] / n_u
        gradient = np.append(np.bincount(flat, slope[owner], len(used)) + decay * w[:-1], slope.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    weights = np.zeros(size, np.float32)
    weights[used] = w[:-1]
    return ToxicModel(weights, float(w[-1]))


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    toxic_column: str = "toxic",
    most_rows: int = 8_000,
    size: int = 1 << 18,
) -> ToxicModel:
    """Fit on the texts of at most ``most_rows`` toxic and ``most_rows`` further ids of ``labels``, picked by hash.

    The share of toxic ids is the class prior. The second set mixes both kinds at that share, and
    the fit never sees which is which. An id labelled twice is toxic if any of its labels is 1;
    null labels are left out. Without any toxic id every score is 0.
    """
    marked = labels.filter(F.col(toxic_column).isNotNull() & F.col(id_column).isNotNull())
    marked = marked.groupBy(F.col(id_column).cast("long").alias("chosen_id")).agg((F.max(toxic_column) == 1).alias("toxic"))
    count = marked.agg(F.count_if("toxic").alias("toxic"), F.count("*").alias("all")).first()
    if not count["toxic"]:
        return ToxicModel(np.zeros(size, np.float32), -np.inf)

    def pick(part: DataFrame, positive: bool) -> DataFrame:
        chosen = part.orderBy(F.xxhash64("chosen_id", F.lit(positive)), "chosen_id").limit(most_rows)
        return chosen.select("chosen_id", F.lit(positive).alias("positive"))

    def slots_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = WordSlots(size)
        for batch in batches:
            found = [word_slots(t.as_py(), slots).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["positive"], pa.array(found, pa.binary())], ["doc_id", "positive", "slots"])

    chosen = F.broadcast(pick(marked.filter("toxic"), True).unionAll(pick(marked, False)))  # 2 * most_rows ids at most
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
    texts = texts.join(chosen, F.col("doc_id") == F.col("chosen_id")).select("doc_id", "positive", "text")
    # Stored first, as a local iterator would start one job after another for the partitions of ``docs``.
    examples = stored(texts.mapInArrow(slots_of, "doc_id long, positive boolean, slots binary"), "examples")
    rows = sorted(examples.toLocalIterator(), key=lambda r: (r["doc_id"], r["slots"]))
    of = lambda positive: [np.frombuffer(r["slots"], np.int32) for r in rows if r["positive"] == positive]
    if not of(True):
        return ToxicModel(np.zeros(size, np.float32), -np.inf)
    return fit_positive_unlabelled(of(True), of(False), min(count["toxic"] / count["all"], 0.99), size)


def score_toxicity(docs: DataFrame, model: ToxicModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, score) for every row and whole text; a null text is empty and gets the base rate."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # ``size`` weights, whatever the input

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = WordSlots(len(shared.value.weights))
        for batch in batches:
            scores = shared.value.scores((t.as_py() for t in batch["text"]), slots)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(score, "doc_id long, score double")
