"""Learned decision lists over text statistics.

``text_statistics`` measures whole texts with built-in functions. ``learn_rejections`` then
covers the labelled bad texts one rule after another: each rule grows by the threshold that
gains most, is pruned on rows held back from growing, and stays only if it is precise there.
The list becomes one ordered ``CASE WHEN`` expression, readable and free of Python at run time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.scratch import stored

SPACES = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
FEATURES = (
    "n_words", "mean_word", "symbol_share", "capital_share", "digit_share", "mark_share", "dup_line_share", "repeat_share",
)


def words_of(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space."""
    return F.filter(F.split(text, SPACES), lambda w: w != "")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeat_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more; ``windows`` are the hashes in text order."""

    def places(by_hash: Column) -> Column:
        same = lambda w, j: (F.get(by_hash, j - 1)["h"] == w["h"]) | (F.get(by_hash, j + 1)["h"] == w["h"])
        found = F.transform(by_hash, lambda w, j: F.when(same(w, j), w["i"]))
        return F.sort_array(F.filter(found, lambda i: i.isNotNull()))

    def covered(at: Column) -> Column:
        new = F.transform(at, lambda i, j: F.least(F.lit(3), F.coalesce(F.get(at, j + 1) - i, F.lit(3))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)

    by_hash = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return _once(_once(by_hash, places), covered)


def _windows(hashes: Column) -> Column:
    """Hashes of all windows of three words."""
    three = F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))
    return F.slice(three, F.lit(1), F.greatest(F.size(hashes) - 2, F.lit(0)))


def text_statistics(docs: DataFrame, text_column: str = "text", columns: Sequence[str] = ("*",)) -> DataFrame:
    """(row, stats): ``columns`` of the input row, and counts and shares of its text. A null text has no words."""
    rows = docs.select(F.struct(*columns).alias("row"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    split = rows.select(
        "row",
        "text",
        words_of(F.col("text")).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(NOT_SPACE)).alias("lines"),
    )
    counted = split.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_count("text", F.lit("[0-9]")).cast("long").alias("n_digits"),
        F.regexp_count("text", F.lit("[!?]")).cast("long").alias("n_marks"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _once(F.transform("words", lambda w: F.xxhash64(w)), _windows).alias("windows"),
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    counted = counted.withColumn(
        "n_repeat_words", F.when(repeats, _repeat_words(F.col("windows"))).otherwise(F.lit(0).cast("long"))
    )
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return counted.select(
        "row",
        F.struct(
            *counts,
            (F.col("word_chars") / F.greatest("n_words", F.lit(1))).alias("mean_word"),
            (F.col("n_symbols") / chars).alias("symbol_share"),
            (F.col("n_capitals") / chars).alias("capital_share"),
            (F.col("n_digits") / chars).alias("digit_share"),
            (F.col("n_marks") / chars).alias("mark_share"),
            (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("dup_line_share"),
            (F.col("n_repeat_words") / F.greatest("n_words", F.lit(1))).alias("repeat_share"),
        ).alias("stats"),
    )


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def fits(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, (c.column() for c in rule), F.lit(True))


def _sums(bad: Column, grow: Column, condition: Column, name: str) -> list[Column]:
    """Bad and good rows under ``condition``, among the growing and the held-back rows."""
    return [
        F.count_if(condition & part & kind).alias(f"{name}_{p}{k}")
        for p, part in (("g", grow), ("h", ~grow))
        for k, kind in (("b", bad), ("g", ~bad))
    ]


def _gain(before: tuple[int, int], bad: int, good: int) -> float:
    """Bad rows still covered, times the rise of the log share of bad rows among the covered."""
    if not bad:
        return -1.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(before[0] / sum(before)))


def learn_rejections(
    labelled: DataFrame,
    features: Iterable[str] = FEATURES,
    bad_column: str = "bad",
    steps: int = 32,
    most_conditions: int = 3,
    most_rules: int = 12,
    precision: float = 0.95,
    support: int = 5,
) -> list[Rule]:
    """Rules that each single out bad rows, in the order in which they apply.

    ``labelled`` holds numeric ``features`` and a boolean ``bad_column``; rows with a null label
    are left out. All rows count. A third is held back from growing and decides on pruning and
    on keeping a rule: it must cover ``support`` bad rows there at a share of ``precision``.
    No labelled rows, or labels of one kind only, give no rules.
    """
    features = list(features)
    rows = labelled.filter(F.col(bad_column).isNotNull()).select(*features, F.col(bad_column).alias("is_bad"))
    rows = rows.withColumn("grows", F.pmod(F.xxhash64(*features), F.lit(3)) != 0)
    quantiles = [i / steps for i in range(1, steps)]
    grid = rows.groupBy("is_bad").agg(*(F.percentile_approx(f, quantiles, 10_000).alias(f) for f in features)).collect()
    seen = {f: sorted({float(v) for row in grid for v in row[f] or ()}) for f in features}
    tests = [
        Condition(f, above, (low + high) / 2)  # halfway, so that a rule keeps its distance from both sides
        for f in features
        for low, high in zip(seen[f], seen[f][1:])
        for above in (True, False)
    ]
    bad, grow, rules = F.col("is_bad"), F.col("grows"), []
    while tests and len(rules) < most_rules:
        rest = reduce(lambda a, r: a & ~fits(r), rules, F.lit(True))
        rule: Rule = ()
        while len(rule) < most_conditions:
            left = rows.filter(rest & fits(rule))
            total, found = _count_tests(left, features, tests, bad, grow)
            if not total[0] or not total[1]:
                break
            best = max(tests, key=lambda t: _gain(total, *found[t]))
            if _gain(total, *found[best]) <= 0:
                break
            rule += (best,)
        if not rule:
            break
        held = rows.filter(rest).agg(*(s for n in range(1, len(rule) + 1) for s in _sums(bad, grow, fits(rule[:n]), f"n{n}"))).first()
        worth = [(held[f"n{n}_hb"] - held[f"n{n}_hg"]) / max(1, held[f"n{n}_hb"] + held[f"n{n}_hg"]) for n in range(1, len(rule) + 1)]
        n = max(range(1, len(rule) + 1), key=lambda n: (worth[n - 1], -n))
        b, g = held[f"n{n}_hb"], held[f"n{n}_hg"]
        if b < support or b < precision * (b + g):
            break
        rules.append(rule[:n])
    return rules


def _count_tests(
    left: DataFrame, features: list[str], tests: list[Condition], bad: Column, grow: Column
) -> tuple[tuple[int, int], dict[Condition, tuple[int, int]]]:
    """Bad and good growing rows in all, and under each test, from one count per feature and step."""
    cuts = {f: sorted({t.threshold for t in tests if t.feature == f}) for f in features}
    passed = {f: F.size(F.filter(F.lit(cuts[f]), lambda t: t < value)) for f in features if cuts[f] for value in [F.col(f)]}
    steps = F.array(*(F.struct(F.lit(f).alias("feature"), n.alias("passed")) for f, n in passed.items()))
    counts = (
        left.filter(grow)
        .select(F.explode(steps).alias("at"), bad.alias("bad"))
        .groupBy("at.feature", "at.passed")
        .agg(F.count_if("bad").alias("b"), F.count_if(~F.col("bad")).alias("g"))
        .collect()
    )
    by: dict[str, dict[int, tuple[int, int]]] = {f: {} for f in features}
    for row in counts:
        by[row["feature"]][row["passed"]] = (row["b"], row["g"])
    total = tuple(sum(v[k] for v in by[tests[0].feature].values()) for k in (0, 1))
    found = {}
    for t in tests:
        rank = cuts[t.feature].index(t.threshold)
        above = tuple(sum(v[k] for p, v in by[t.feature].items() if p > rank) for k in (0, 1))
        found[t] = above if t.above else (total[0] - above[0], total[1] - above[1])
    return total, found


def base_failed() -> Column:
    """Too short, or more than half made of repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge_texts(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """(row, stats, base_failed, kept) for every row of ``docs``; ``row`` holds ``columns``, the id among them.

    The decision list is learned from the rows of ``docs`` that ``labels`` marks 1 (good) or 0
    (bad); an id labelled twice counts as bad if any of its labels is 0. ``kept`` is false for
    texts that fail the fixed limits or fit one of the learned rules. Every row is judged,
    repeated ones alike; null and empty texts fail.
    """
    # Measuring costs most by far, so it happens once, for learning and for judging.
    measured = stored(text_statistics(docs, text_column, columns), "statistics")
    marks = labels.filter(F.col(label_column).isNotNull()).groupBy(F.col(id_column).alias("marked_id"))
    marks = marks.agg((F.min(label_column) == 0).alias("bad"))
    labelled = measured.select(F.col(f"row.{id_column}").alias("id"), "stats.*").filter(~base_failed())
    learning = stored(labelled.join(marks, F.col("id") == F.col("marked_id")).drop("id", "marked_id"), "labelled_statistics")
    rules = learn_rejections(learning)
    judged = measured.select("row", "stats", "stats.*")
    verdict = F.when(base_failed(), False)
    for rule in rules:
        verdict = verdict.when(fits(rule), False)
    return judged.select("row", "stats", base_failed().alias("base_failed"), verdict.otherwise(True).alias("kept"))


def keep_good_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_texts`` keeps, with their own columns."""
    return judge_texts(docs, labels).filter("kept").select("row.*")
