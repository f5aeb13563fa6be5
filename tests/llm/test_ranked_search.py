"""Ranked documents against scores of all documents."""

import math
import re
from collections import Counter

import numpy as np

from churnwise.llm import ranked_search

WORDS = np.array([a + b for a in "ka Lo mi ru té ßa no vi".split() for b in "n r s lt mp end 7 ow".split()])


def split(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def ranked(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counts = [(doc_id, Counter(split(text))) for doc_id, text in docs]
    counts = [(i, c) for i, c in counts if c]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        scored = []
        for doc_id, c in counts:
            m = 100 - 25 + 25 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in split(text) if t in c)
            scored.append((-score, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(s for s in scored if s[0] < 0)[:k], 1)]
    return rows


def test_ranks_match_scores_of_all_documents(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", 2000)
    monkeypatch.setattr(ranked_search, "FIRST_DEPTH", 2)
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 7)
    rng = np.random.default_rng(1)
    common = 1 / np.arange(1, len(WORDS) + 1)
    prose = lambda n: "-".join(rng.choice(WORDS, n, p=common / common.sum()))
    texts = [None, "", " .,", "Kan", "kan", "kan", *(prose(int(n)) for n in rng.integers(1, 120, 500)), prose(50_000)]
    docs = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    items = [(i, prose(int(n))) for i, n in enumerate(rng.integers(1, 30, 15))] + [(20, "kan KAN kan"), (21, None), (22, ""), (23, "unknown"), (24, "x.Vi7!")]
    doc_table = spark.createDataFrame([(*d, "x", 1, 2) for d in docs], "doc_id long, text string, item string, rank int, score int").repartition(3)
    item_table = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = ranked_search.rank_documents(doc_table, item_table).collect()
    assert sorted(map(tuple, found)) == sorted(ranked(docs, items, 20))


def test_reading_stops_before_the_end_of_the_lists():
    rng = np.random.default_rng(2)
    doc = np.concatenate([np.sort(rng.permutation(100_000)[:50_000]) for _ in range(2)])
    impact = (rng.pareto(1.0, 100_000) * 1000).astype(np.int64) + 1
    lists = ranked_search.ImpactLists(np.repeat([4, 9], 50_000), doc, impact)
    scores = np.zeros(100_000, np.int64)
    np.add.at(scores, doc, impact * np.repeat([3, 5], 50_000))
    reads = []
    lists.order = {t: Reads(order, reads) for t, order in lists.order.items()}
    best, score = lists.best({4: 3, 9: 5, 11: 1}, 20, np.arange(100_000))
    assert score.tolist() == np.sort(scores)[::-1][:20].tolist() and scores[best].tolist() == score.tolist()
    assert max(reads) < 10_000


class Reads:
    """A list that notes how far it is read."""

    def __init__(self, order, reads):
        self.order, self.reads = order, reads

    def __getitem__(self, at):
        self.reads.append(at.stop if isinstance(at, slice) else at)
        return self.order[at]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a"), (1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "b")], "item_id long, text string")
    assert [tuple(r)[:3] for r in ranked_search.rank_documents(docs, items).collect()] == [(1, 1, None)]
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0
