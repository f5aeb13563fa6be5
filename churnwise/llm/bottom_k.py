"""Near duplicates by bottom-k sketches of word shingles.

One hash function orders all shingles; a document's sketch is its ``k`` smallest hashes. Linked
documents have most of the smallest hashes of their union in common, so

1. documents with equal shingle sets become one class;
2. inverted lists of the retained values that classes share give candidates. Of each sketch only
   its rarest values are looked up: as many as must hold one common value if the pair is linked;
3. the classes that met there build such lists once more from their full sets, where the number
   of values that a linked pair must share is exact;
4. classes that lists connect are a family. It is cut into blocks, and a task compares two blocks:
   overlaps of sketches drop clear misses, and the full sets decide. Only links leave the task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.components import components
from churnwise.llm.scratch import stored


@dataclass(frozen=True)
class Likeness:
    """When documents count as linked: at least ``percent`` of the union of their ``words``-word shingles is common."""

    words: int = 5
    percent: int = 80
    k: int = 64
    miss: float = 1e-6  # chance of overlooking a pair that is exactly at the limit
    block_classes: int = 512  # at most about so many classes in a block,
    block_values: int = 400_000  # and so many shingles

    def least_common(self, size: int) -> int:
        """Values that two linked sketches of ``size`` share, but for the chance ``miss``."""
        p, total = self.percent / 100, 0.0
        for n in range(size + 1):
            total += comb(size, n) * p**n * (1 - p) ** (size - n)
            if total > self.miss:
                return max(1, n)
        return max(1, size)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


@cache
def word_hashes() -> WordHashes:
    return WordHashes()


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles, A-Z in lower case.

    A text with fewer words is one shingle; without words it has none.
    """
    hashes = word_hashes()
    if len(hashes) > 1_000_000:
        hashes.clear()
    split = text.lower().split()
    if not split:
        return np.empty(0, np.int64)
    each = np.fromiter(map(hashes.__getitem__, split), np.uint64, len(split))
    width = min(words, len(split))
    mixed = np.full(len(split) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ each[i : i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed.view(np.int64))


def sketches(docs: DataFrame, likeness: Likeness, id_column: str, text_column: str) -> DataFrame:
    """(doc_id, n_shingles, same, sketch) per row; ``same`` is a 128-bit digest of the whole set."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, kept = [], [], []
            for text in batch["text"]:
                found = shingle_set(text.as_py(), likeness.words)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                kept.append(found[: likeness.k])
            ends = np.cumsum([0, *map(len, kept)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(kept or [np.empty(0, np.int64)])))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists],
                ["doc_id", "n_shingles", "same", "sketch"],
            )

    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"),
    )
    return texts.mapInArrow(read, "doc_id long, n_shingles long, same binary, sketch array<long>")


def shared_lists(values: DataFrame, least_common: Column) -> DataFrame:
    """(value, class) under which linked classes must meet, for ``values`` (class, size, values).

    ``least_common`` is how many of its ``size`` values a class shares with any class it is linked
    to. From the rarest value on, the first ``size - least_common + 1`` then hold a shared one.
    Values held by one class only are the rarest of all; a class with too many of them has no links.
    """
    each = values.select("class", F.explode("values").alias("value"))
    frequent = stored(each.groupBy("value").agg(F.count("*").alias("held")).filter("held > 1"), "shared_values")
    own = Window.partitionBy("class")
    shared = each.join(frequent, "value").select(
        "class",
        "value",
        F.row_number().over(own.orderBy("held", "value")).alias("rank"),
        F.count("*").over(own).alias("shared"),
    )
    within = F.col("rank") + F.col("size") - F.col("shared") <= F.col("size") - least_common + 1
    lists = shared.join(values.select("class", "size"), "class").filter(within)
    return stored(lists.select("value", "class"), "lists")


def overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many values each of the sets ``a`` has in common with each of ``b``."""
    owner_a, owner_b = (np.repeat(np.arange(len(sets)), [len(s) for s in sets]) for sets in (a, b))
    flat_a, flat_b = np.concatenate(a), np.concatenate(b)
    shared = np.intersect1d(flat_a, flat_b)
    places = []
    for flat, owner in ((flat_a, owner_a), (flat_b, owner_b)):
        at = np.minimum(np.searchsorted(shared, flat), max(len(shared) - 1, 0))
        inside = shared[at] == flat if len(shared) else np.zeros(len(flat), bool)
        order = np.argsort(at[inside], kind="stable")
        places.append((at[inside][order], owner[inside][order]))
    common = np.zeros((len(a), len(b)), np.float64)
    for first in range(0, len(shared), 4096):  # one slice of the values at a time bounds the memory
        sides = []
        for (at, owner), rows in zip(places, (len(a), len(b))):
            low, high = np.searchsorted(at, [first, first + 4096])
            side = np.zeros((rows, 4096), np.float32)
            side[owner[low:high], at[low:high] - first] = 1
            sides.append(side)
        common += sides[0] @ sides[1].T
    return common


def linked_pairs(a: list[np.ndarray], b: list[np.ndarray], likeness: Likeness) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of linked sets: sketches let a pair pass, full sets confirm it."""
    k = likeness.k
    least = np.array([0] + [likeness.least_common(n) for n in range(1, k + 1)])
    sizes_a, sizes_b = (np.array([len(s) for s in sets]) for sets in (a, b))
    needed = np.minimum(least[np.minimum(sizes_a, k)][:, None], least[np.minimum(sizes_b, k)][None])
    likely = overlaps([s[:k] for s in a], [s[:k] for s in b]) >= needed
    rows, columns = np.flatnonzero(likely.any(axis=1)), np.flatnonzero(likely.any(axis=0))
    if not len(rows):
        return rows, columns
    common = overlaps([a[i] for i in rows], [b[i] for i in columns])
    union = sizes_a[rows][:, None] + sizes_b[columns][None] - common
    at = np.nonzero(likely[np.ix_(rows, columns)] & (100 * common >= likeness.percent * union))
    return rows[at[0]], columns[at[1]]


def smallest_reachable(a: np.ndarray, b: np.ndarray, names: np.ndarray) -> np.ndarray:
    """For each place the smallest name that the links ``a``-``b`` lead to, itself included."""
    found = names.copy()
    while True:
        before = found.copy()
        least = np.minimum(found[a], found[b])
        np.minimum.at(found, a, least)
        np.minimum.at(found, b, least)
        if (found == before).all():
            return found


def family_links(lists: DataFrame, sets: DataFrame, likeness: Likeness) -> DataFrame:
    """(a, b): links among the classes that ``lists`` connect, enough to keep all components whole."""
    first = lists.groupBy("value").agg(F.min("class").alias("a"))
    families = components(lists.join(first, "value").select("a", F.col("class").alias("b")))
    members = stored(families.select(F.col("item").alias("class"), F.col("component").alias("family")).join(sets, "class"), "families")
    blocks = F.greatest(F.ceil(F.count("*") / likeness.block_classes), F.ceil(F.sum(F.size("set")) / likeness.block_values))
    sizes = members.groupBy("family").agg(F.count("*").alias("n"), blocks.alias("blocks")).filter("n > 1")
    own, other = F.pmod(F.xxhash64("class"), F.col("blocks")), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = members.join(sizes, "family").select("family", "class", "set", own.alias("own"), other.alias("other"))
    dealt = dealt.select("family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "class", "set")

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        names, own = table["class"].to_numpy(), table["own"].to_numpy()
        sets = [s.values.to_numpy() for s in table["set"]]
        low, high = (np.flatnonzero(own == k.as_py()) for k in key[1:])
        if not len(low) or not len(high):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        a, b = linked_pairs([sets[i] for i in low], [sets[i] for i in high], likeness)
        roots = smallest_reachable(low[a], high[b], names)
        joined = roots != names
        return pa.table({"a": roots[joined], "b": names[joined]})

    # Dealt anew, or Spark would keep the join's layout, where a whole family is in one task.
    dealt = dealt.repartition("family", "low", "high")
    return dealt.groupBy("family", "low", "high").applyInArrow(compare, "a long, b long")


def near_groups(
    docs: DataFrame, likeness: Likeness = Likeness(), id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) per row; a component is named after its smallest id.

    A document without words is linked with nothing. Null texts have no words. Rows may repeat
    ids and texts; rows with equal shingle sets are always linked. A row without an id is linked
    by an equal set only.
    """
    rows = stored(sketches(docs, likeness, id_column, text_column), "sketches")
    filled = rows.filter("n_shingles > 0")
    classes = filled.groupBy("same").agg(F.min(F.struct("doc_id", "sketch")).alias("first"), F.min("doc_id").alias("least_id"))
    classes = stored(classes.select(F.monotonically_increasing_id().alias("class"), "same", "least_id", "first.sketch"), "classes")
    least = F.element_at(F.lit([likeness.least_common(n) for n in range(1, likeness.k + 1)]), F.col("size"))
    met = shared_lists(classes.select("class", F.size("sketch").alias("size"), F.col("sketch").alias("values")), least)
    met = stored(classes.join(met.select("class").distinct(), "class").select("class", "same", F.col("least_id").alias("doc_id")), "met")

    def whole_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text.as_py(), likeness.words) for text in batch["text"]]
            digests = [xxhash.xxh3_128_digest(s.tobytes()) for s in found]
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(found, pa.list_(pa.int64()))], ["same", "set"])

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    texts = texts.filter("text is not null").join(met.select("doc_id").distinct(), "doc_id", "left_semi")
    sets = texts.select("text").mapInArrow(whole_sets, "same binary, set array<long>").join(met.select("class", "same"), "same")
    sets = stored(sets.dropDuplicates(["class"]).select("class", "set"), "sets")
    exact = F.ceil(F.col("size") * likeness.percent / 100)
    lists = shared_lists(sets.select("class", F.size("set").alias("size"), F.col("set").alias("values")), exact)

    links = stored(family_links(lists, sets, likeness), "links")
    names = components(links).withColumnRenamed("item", "class")
    named = classes.join(names, "class", "left").select("same", "least_id", F.coalesce("component", "class").alias("component"))
    smallest = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = named.join(smallest, "component").select("same", "component_id")
    together = filled.join(named, "same").select("doc_id", "n_shingles", "component_id")
    alone = rows.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return together.unionAll(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_copies(docs: DataFrame, likeness: Likeness = Likeness(), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of each group of linked documents, with its own columns: the one with the smallest id.

    Rows that repeat an id are one document, and the one whose text hashes lowest stays. A row
    without an id always stays.
    """
    judged = near_groups(docs, likeness, id_column, text_column).filter("doc_id is not null")
    ids = stored(judged.groupBy("doc_id").agg(F.count("*").alias("n"), F.count_if("kept").alias("n_kept")).filter("n > 1 or n_kept = 0"), "special_ids")
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.struct("*").alias("row"))
    plain = rows.join(ids, "doc_id", "left_anti").select("row.*")
    repeated = rows.join(ids.filter("n_kept > 0"), "doc_id", "left_semi")
    first = repeated.groupBy("doc_id").agg(F.min_by("row", F.xxhash64(f"row.{text_column}")).alias("row"))
    return plain.unionAll(first.select("row.*"))
