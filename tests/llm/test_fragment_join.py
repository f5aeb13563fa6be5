"""Groups of similar documents against a comparison of all pairs."""

import re

import numpy as np
import pytest

from churnwise.llm import fragment_join

WORDS = np.array([a + b for a in "ka lo mi ru té ßa no vi".split() for b in "n r s lt mp end ing ow".split()])


def shingles(text: str | None, words: int) -> frozenset:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    split = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return frozenset(tuple(split[i : i + words]) for i in range(max(1, len(split) - words + 1))) if split else frozenset()


def grouped(rows: list[tuple], words: int, percent: int) -> list[tuple]:
    """(id, size, smallest id reachable) by comparing all pairs."""
    sets = [shingles(text, words) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    return [(r[0], len(s), min(rows[j][0] for j in range(len(rows)) if group[j] == g)) for r, s, g in zip(rows, sets, group)]


def variants(seed: int) -> list[str]:
    """Texts with a growing number of changed words, some of which lie exactly at a limit."""
    rng, texts = np.random.default_rng(seed), []
    for n in (3, 4, 8, 12, 23, 60, 150, 700):
        base = rng.choice(WORDS, n)
        for changes in range(0, 12):
            text = base.copy()
            text[rng.integers(0, n, changes)] = rng.choice(WORDS, changes)
            texts.append(" ".join(text[: n - changes % 3]))
    return texts


@pytest.mark.parametrize(("words", "percent", "fragments"), [(4, 85, 4), (1, 80, 3)])
def test_groups_match_all_pairs(spark, monkeypatch, words, percent, fragments):
    monkeypatch.setattr(fragment_join, "BLOCK_CLASSES", 5)  # so that families take several blocks
    texts = [None, "", " \n\t", "One", "one", "one\x1ftwo", "a b c", "A  B\nc", *variants(1), *variants(2)]
    texts += [" ".join(np.random.default_rng(3).choice(WORDS, 40_000))] * 2
    rows = [(i * 3 % 509, t) for i, t in enumerate(texts)]
    data = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], "doc_id long, text string, part string, size int, class int").repartition(4)
    found = fragment_join.joined_groups(data, words, percent, fragments).collect()
    assert sorted(map(tuple, found)) == sorted(grouped(rows, words, percent))


def test_small_parts_show_every_linked_pair():
    rng = np.random.default_rng(5)
    for percent in (80, 85, 90):
        for _ in range(400):
            a = np.unique(rng.integers(-(2**63), 2**63 - 1, rng.integers(1, 60)))
            b = np.unique(np.r_[rng.permutation(a)[rng.integers(0, 4) :], rng.integers(-(2**63), 2**63 - 1, rng.integers(0, 4))])
            if len(b) and 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b)):
                signs, owner = fragment_join.small_parts([a, b], percent)
                assert set(signs[owner == 0]) & set(signs[owner == 1])


def test_repeated_ids_missing_ids_and_empty_tables(spark):
    rows = [(None, "a b c d e"), (7, "a b c d e"), (7, "x y z"), (8, None), (8, None)]
    data = spark.createDataFrame(rows, "doc_id long, text string")
    found = {tuple(r) for r in fragment_join.joined_groups(data, 3, 85).collect()}
    assert found == {(None, 3, 7), (7, 3, 7), (7, 1, 7), (8, 0, 8)}
    assert fragment_join.joined_groups(data.limit(0)).count() == 0
