"""Ranked lexical search: the best documents for each query by the Best Position Algorithm.

Documents are dealt into shards. For each term a shard holds a list of its documents by falling
impact, and the same list by document for direct access. A query reads its terms' lists from the top.
Every document met is scored at once through direct accesses, which also tell its position in the
other lists. Up to a list's best position all documents have been seen, so no unseen document can
score more than the impacts at the best positions together. Reading stops when that bound is below
the last score that would be returned.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.scratch import stored

# ASCII letters in lower case and digits stay, other ASCII characters separate terms.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
QUERIES_AT_ONCE = 1000
SHARD_POSTINGS = 4_000_000
FIRST_DEPTH = 128


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


def postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_terms, found, times): which terms of ``vocabulary`` each document holds, and how often."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, times = [], [], []
            for text in batch["text"]:
                split = terms(text.as_py())
                counts = Counter(map(vocabulary.get, split))
                counts.pop(None, None)
                sizes.append(len(split))
                found.append(list(counts))
                times.append(list(counts.values()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))],
                ["doc_id", "n_terms", "found", "times"],
            )

    return docs.mapInArrow(read, "doc_id long, n_terms long, found array<int>, times array<long>")


class ImpactLists:
    """The lists of one shard: by document for direct access, and by impact for reading in order."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray):
        by_doc = np.lexsort((doc, term))
        self.doc, self.impact = doc[by_doc], impact[by_doc]
        names, starts = np.unique(term[by_doc], return_index=True)
        self.bounds = dict(zip(names.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(doc)])))
        self.order, self.position = {}, {}
        for name, (start, end) in self.bounds.items():
            order = np.argsort(-self.impact[start:end], kind="stable")
            self.order[name] = order
            self.position[name] = np.empty_like(order)
            self.position[name][order] = np.arange(len(order))

    def best(self, weights: dict[int, int], k: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` highest scores above 0 and their documents; ties go to the smaller of ``keys``."""
        lists = [(w, self.doc[s:e], self.impact[s:e], self.order[t], self.position[t])
                 for t, w in weights.items() if w > 0 and t in self.bounds for s, e in [self.bounds[t]]]
        seen = [np.zeros(len(docs) + 1, bool) for _, docs, *_ in lists]  # the last one is never seen
        found, scores, read, depth = np.empty(0, np.int64), np.empty(0, np.int64), 0, FIRST_DEPTH
        while lists:
            met = np.unique(np.concatenate([docs[order[read:depth]] for _, docs, _, order, _ in lists]))
            met = np.setdiff1d(met, found, assume_unique=True)
            score, bound = np.zeros(len(met), np.int64), 0
            for (weight, docs, impact, order, position), marks in zip(lists, seen):
                at = np.minimum(np.searchsorted(docs, met), len(docs) - 1)
                holds = docs[at] == met
                score[holds] += weight * impact[at[holds]]
                marks[position[at[holds]]] = True
                best = int(np.argmin(marks))  # all positions before this one are seen
                bound += weight * int(impact[order[best - 1]]) if best < len(docs) else 0
            found, scores = np.r_[found, met], np.r_[scores, score]
            if bound == 0 or len(found) >= k and bound < np.partition(scores, -k)[-k]:
                break
            read, depth = depth, 2 * depth
        first = np.lexsort((keys[found], -scores))[:k]
        first = first[scores[first] > 0]
        return found[first], scores[first]


def search_block(docs: DataFrame, items: list[tuple[int, bytes]], k: int) -> DataFrame:
    """(item, doc_id, score): the best ``k`` documents of each shard for each of ``items``."""
    wanted = {number: Counter(terms(text)) for number, text in items}
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*wanted.values())))}
    found = stored(postings(docs, vocabulary), "postings")
    n, total, held = found.filter("n_terms > 0").agg(F.count("*"), F.sum("n_terms"), F.sum(F.size("found"))).first()
    frequency = dict(found.select(F.explode("found").alias("term")).groupBy("term").count().collect())  # one row per query term
    weight = {t: floor(1000 * log((2 * n + 2) / (2 * df + 1))) for t, df in frequency.items()}
    weights = {
        number: {i: times * weight[i] for term, times in counts.items() if (i := vocabulary[term]) in weight}
        for number, counts in wanted.items()
    }
    shards = (held or 0) // SHARD_POSTINGS + 1

    def search(key: tuple, table: pa.Table) -> pa.Table:
        ids, sizes = table["doc_id"], table["n_terms"].to_numpy()
        keys = np.argsort(np.argsort(ids.fill_null(-(2**63)).to_numpy(), kind="stable"), kind="stable")
        found, times = (table[c].combine_chunks() for c in ("found", "times"))
        doc = np.repeat(np.arange(len(table)), found.value_lengths().to_numpy())
        term, times = found.flatten().to_numpy(), times.flatten().to_numpy()
        length = 75 + 25 * sizes * n // total
        lists = ImpactLists(term, doc, 1_000_000_000 * times // (1000 * times + 12 * length[doc]))
        numbers, best, scores = [], [], []
        for number, own in weights.items():
            top, score = lists.best(own, k, keys)
            numbers.append(np.full(len(top), number))
            best.append(top)
            scores.append(score)
        return pa.table({"item": np.concatenate(numbers).astype(np.int64), "doc_id": ids.take(np.concatenate(best)), "score": np.concatenate(scores)})

    dealt = found.filter(F.size("found") > 0).withColumn("shard", F.pmod(F.xxhash64("doc_id", "n_terms"), F.lit(shards)))
    return dealt.groupBy("shard").applyInArrow(search, "item long, doc_id long, score long")


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 20, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """(item_id, rank, doc_id, score): each item's ``k`` documents with the highest scores above 0.

    Terms are runs of letters, digits and non-ASCII characters, A-Z in lower case. Scores are
    integers: a term counts more the fewer documents hold it, and the more often a document does
    for its length. Equal scores are ranked by ascending id (null first). Items are read in blocks,
    each compared with all documents; equal items count once, and an item without known terms has
    no rows. Rows of documents that repeat an id are ranked each on its own.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    known = stored(items.select(F.col(item_column).alias("item_id"), F.col(item_text).cast("binary").alias("query")).distinct().select(
        "*", F.monotonically_increasing_id().alias("item")), "items")
    blocks = known.count() // QUERIES_AT_ONCE + 1
    found = None
    for block in range(blocks):
        own = known.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).select("item", "query").collect()
        if own:
            best = stored(search_block(texts, [tuple(r) for r in own], k), "best")
            found = found.unionAll(best) if found else best
    if found is None:
        return known.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_first())
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.join(known, "item").select("item_id", "rank", "doc_id", "score")
