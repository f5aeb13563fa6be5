"""Similarity join of documents on word n-grams by vertical partitioning.

All n-grams have one global order, that of their hashes, and every document's set is cut at the same
places of it. Overlaps are counted fragment by fragment, apart from each other, and summed per pair.

Before that, fragments show which documents can have partners at all. A pair above the limit is
above it in at least one fragment too, and in a small fragment only equal parts are. So each set is
cut in halves until its parts are that small, and sets that share no part with another are done.
The rest meet in the lists of their rarest n-grams; sets that lists connect are a family.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.bottom_k import overlaps, shared_lists, shingle_set, smallest_reachable
from churnwise.llm.components import components
from churnwise.llm.scratch import stored

BLOCK_CLASSES, BLOCK_VALUES = 512, 400_000  # a block of a family holds at most about so many sets and n-grams


def small_parts(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of the parts of ``sets`` too small for a partial match, and the place of the set each is from."""
    most = -(-100 // (100 - percent)) - 1 if percent < 100 else 1 << 62  # parts up to this size match whole or not at all
    least = -(-percent * (most + 1) // 100)  # from this size on, a larger part may match
    values = np.concatenate(sets).view(np.uint64) ^ np.uint64(1 << 63)  # in the order of the sets
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    mixed = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    signs, owners = [], []
    for depth in range(65):
        if not len(values):
            break
        part = values >> np.uint64(64 - depth) if depth else np.zeros_like(values)
        starts = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])])
        size = np.diff(np.r_[starts, len(values)])
        small = size <= most
        signs.append(np.add.reduceat(mixed, starts)[small] + np.uint64(depth * 0x9E3779B97F4A7C15 % 2**64))
        owners.append(owner[starts[small]])
        larger = np.repeat(size >= least, size)
        values, owner, mixed = values[larger], owner[larger], mixed[larger]
    return np.concatenate(signs).view(np.int64), np.concatenate(owners)


def set_parts(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, size, same, parts) per row of ``docs`` (doc_id, text); ``same`` is a digest of the whole set."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 256):  # long texts: only so many sets in memory
                batch = whole.slice(start, 256)
                sets = [shingle_set(text.as_py(), words) for text in batch["text"]]
                signs, owner = small_parts(sets, percent) if any(map(len, sets)) else (np.empty(0, np.int64), np.empty(0, np.int64))
                ends = np.r_[0, np.cumsum(np.bincount(owner, minlength=len(sets)))].astype(np.int32)
                parts = pa.ListArray.from_arrays(pa.array(ends), pa.array(signs[np.argsort(owner, kind="stable")]))
                same = pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(map(len, sets), pa.int64()), same, parts], ["doc_id", "size", "same", "parts"])

    return docs.select("doc_id", F.coalesce("text", F.lit(b"")).alias("text")).mapInArrow(read, "doc_id long, size long, same binary, parts array<long>")


def whole_sets(docs: DataFrame, words: int) -> DataFrame:
    """(same, set) per row of ``docs`` with a text."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), words) for text in batch["text"]]
            digests = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(sets, pa.list_(pa.int64()))], ["same", "set"])

    return docs.filter("text is not null").select("text").mapInArrow(read, "same binary, set array<long>")


def families(sets: DataFrame, percent: int) -> DataFrame:
    """(family, class, set) of all classes that lists of rare n-grams connect with others."""
    least_common = F.ceil(F.col("size") * percent / 100)
    lists = shared_lists(sets.select("class", F.size("set").alias("size"), F.col("set").alias("values")), least_common)
    first = lists.groupBy("value").agg(F.min("class").alias("a"))
    met = components(lists.join(first, "value").filter("a != class").select("a", F.col("class").alias("b")))
    return stored(met.select(F.col("item").alias("class"), F.col("component").alias("family")).join(sets, "class"), "families")


def fragment_links(members: DataFrame, percent: int, fragments: int) -> DataFrame:
    """(a, b): links between the classes of each family, enough to keep all components whole.

    A family is cut into blocks. One task counts the overlaps of two blocks in one fragment, as a
    matrix of pairs; the matrices of all fragments are then added and compared with the limit.
    """
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_CLASSES), F.ceil(F.sum(F.size("set")) / BLOCK_VALUES)).cast("int")
    dealt = members.join(members.groupBy("family").agg(blocks.alias("blocks")), "family")
    dealt = dealt.select("family", "class", "set", "blocks", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int").alias("own"))
    edges = np.linspace(-(2.0**63), 2.0**63, fragments + 1)[1:-1].astype(np.int64)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for family, name, values, blocks, own in zip(*(batch[c] for c in ("family", "class", "set", "blocks", "own"))):
                values, own = values.values.to_numpy(), own.as_py()
                parts = np.split(values, np.searchsorted(values, edges))
                pairs = [(min(own, other), max(own, other), i, part) for other in range(blocks.as_py()) for i, part in enumerate(parts)]
                low, high, fragment, part = zip(*pairs)
                same = [[x] * len(pairs) for x in (family.as_py(), name.as_py(), len(values), own)]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(x, pa.int64()) for x in (*same, low, high, fragment)), pa.array(part, pa.list_(pa.int64()))],
                    ["family", "class", "size", "own", "low", "high", "fragment", "part"])

    pieces = dealt.mapInArrow(cut, "family long, class long, size long, own long, low long, high long, fragment long, part array<long>")
    counts = "low_class array<long>, low_size array<long>, high_class array<long>, high_size array<long>, common array<int>"

    def count(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("class")
        own, names, sizes = (table[c].to_numpy() for c in ("own", "class", "size"))
        parts = [p.values.to_numpy() for p in table["part"]]
        low, high = (np.flatnonzero(own == k.as_py()) for k in key[1:3])
        common = overlaps([parts[i] for i in low], [parts[i] for i in high]) if len(low) and len(high) else np.zeros(0)
        row = [key[0].as_py(), key[1].as_py(), key[2].as_py(), names[low], sizes[low], names[high], sizes[high], common.ravel().astype(np.int32)]
        return pa.table([pa.array([x]) for x in row], names=["family", "low", "high", *(c.split()[0] for c in counts.split(", "))])

    counted = pieces.groupBy("family", "low", "high", "fragment").applyInArrow(count, f"family long, low long, high long, {counts}")

    def add(key: tuple, table: pa.Table) -> pa.Table:
        names_a, sizes_a, names_b, sizes_b = (table[c.split()[0]][0].values.to_numpy() for c in counts.split(", ")[:4])
        common = sum(c.values.to_numpy().astype(np.int64) for c in table["common"]).reshape(len(names_a), len(names_b))
        a, b = np.nonzero(100 * common >= percent * (sizes_a[:, None] + sizes_b[None] - common))
        names, at = np.unique(np.r_[names_a, names_b], return_inverse=True)
        roots = smallest_reachable(at[a], at[len(names_a) + b], names)
        return pa.table({"a": roots[roots != names], "b": names[roots != names]})

    return stored(counted, "overlaps").groupBy("family", "low", "high").applyInArrow(add, "a long, b long")


def joined_groups(
    docs: DataFrame, words: int = 5, percent: int = 80, fragments: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row: documents linked directly or through others.

    Two documents link when at least ``percent`` of the union of their ``words``-word shingles is
    common, A-Z in lower case; no link is missed. A shorter text is one shingle. Without words or
    text a document is linked with nothing. A component is named after its smallest id. Rows may
    repeat ids and texts; a row without an id is linked by an equal set only.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    rows = stored(set_parts(texts, words, percent).withColumn("at", F.monotonically_increasing_id()), "set_parts")
    filled = rows.filter("size > 0")
    classes = stored(filled.groupBy("same").agg(F.min("at").alias("class"), F.min("doc_id").alias("least_id")), "classes")
    near = Window.partitionBy("part").orderBy("class")
    parts = filled.groupBy("same").agg(F.min("at").alias("class"), F.min_by("parts", "at").alias("parts")).select("class", F.explode("parts").alias("part"))
    met = parts.select("class", (F.lag("class").over(near).isNotNull() | F.lead("class").over(near).isNotNull()).alias("shared"))
    met = stored(met.filter("shared").select("class").distinct().join(classes, "class"), "met")
    found = whole_sets(texts.join(met.select(F.col("least_id").alias("doc_id")).distinct(), "doc_id", "left_semi"), words)
    sets = stored(found.join(met.select("class", "same"), "same").dropDuplicates(["class"]).select("class", "set"), "sets")

    names = components(stored(fragment_links(families(sets, percent), percent, fragments), "links")).withColumnRenamed("item", "class")
    named = classes.join(names, "class", "left").select("same", "least_id", F.coalesce("component", "class").alias("component"))
    smallest = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    together = filled.join(named.join(smallest, "component").select("same", "component_id"), "same")
    alone = rows.filter("size = 0").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", F.col("size").alias("n_shingles"), "component_id"]
    return together.select(*columns).unionAll(alone.select(*columns))
