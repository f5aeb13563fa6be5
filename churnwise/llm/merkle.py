"""Merkle manifest of a dataset: one digest for all rows, and a proof for each row.

Rows form a tree per group, and the groups' roots form a tree again. At every level nodes meet
their siblings in an equijoin on computed places: each node is sent to the other slots of its run
of ``width``. The rows in slot zero then hold their whole run and emit the parents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.scratch import stored


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: ``-`` for a null, else the value's length in bytes, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields).cast("binary"), 256)


def joined(digests: Column) -> Column:
    return F.array_join(F.transform(digests, lambda x: x["digest"]), "")


def numbered(rows: DataFrame) -> DataFrame:
    """(tree, digest, row, order) with each row's ``place`` in its tree and the tree's ``size``.

    Rows are sorted in parallel; a tree's place counts come from one small row per sorted part.
    """
    in_order = rows.orderBy("tree", F.col("order").asc_nulls_first(), "digest").drop("order")
    in_order = stored(in_order.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "ordered")
    runs = in_order.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    own = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("n").over(own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "part", "first", earlier.alias("before"), F.sum("n").over(own).alias("size"))
    place = F.col("at") - F.col("first") + F.col("before")
    return in_order.join(runs, ["tree", "part"]).select("tree", "size", place.alias("place"), "digest", "row")


def grow(nodes: DataFrame, width: int) -> tuple[list[DataFrame], DataFrame]:
    """All nodes with siblings, level by level from the leaves, and each tree's last node with its level."""
    nodes = stored(nodes, "leaves")
    left = nodes.agg(F.max("size")).first()[0] or 0
    slot = F.col("place") % width
    levels, tops = [], nodes.filter("size = 1").select("tree", F.lit(0).alias("level"), "digest", "row")
    while left > 1:
        nodes = nodes.filter("size > 1")
        siblings = F.transform(F.sequence(F.lit(1), F.lit(width - 1)), lambda away: F.col("place") - slot + (slot + away) % width)
        sent = nodes.select("tree", "size", F.explode(siblings).alias("to"), F.struct("place", "digest").alias("sibling")).filter("to < size")
        met = sent.groupBy("tree", F.col("to").alias("place")).agg(F.array_sort(F.collect_list("sibling")).alias("run"))
        both = nodes.join(met, ["tree", "place"], "left").withColumn("run", F.coalesce("run", F.array()))
        sides = [joined(F.filter("run", side)) for side in (lambda x: x["place"] < F.col("place"), lambda x: x["place"] > F.col("place"))]
        level = stored(both.select("tree", "size", "place", "digest", "row", sides[0].alias("left"), sides[1].alias("right")), "level")
        levels.append(level)
        nodes = level.filter(slot == 0).select(
            "tree",
            F.ceil(F.col("size") / width).alias("size"),
            F.floor(F.col("place") / width).alias("place"),
            F.sha2(F.concat("digest", "right").cast("binary"), 256).alias("digest"),
            F.lit(None).cast(level.schema["row"].dataType).alias("row"),
        )
        left = -(-left // width)
        tops = tops.unionAll(nodes.filter("size = 1").select("tree", F.lit(len(levels)).alias("level"), "digest", "row"))
    return levels, stored(tops, "tops")


def leaf_paths(levels: list[DataFrame], tops: DataFrame, width: int) -> DataFrame:
    """Every leaf's ``row`` and digest with its path: siblings to the left and right, from its level up.

    ``tops`` (tree, level, digest, row, path, above) says how each tree's last node goes on. Paths are
    handed down from parents to at most ``width`` children, so no node is joined to a whole tree.
    """
    known = None
    for depth in range(len(levels), -1, -1):
        own = tops.filter(F.col("level") == depth).select("tree", F.lit(0).cast("long").alias("place"), "digest", "row", "path", "above")
        if known:
            parents = known.select(F.col("tree").alias("up"), F.col("place").alias("parent"), "path", "above").hint("merge")
            met = (F.col("tree") == F.col("up")) & (F.floor(F.col("place") / width) == F.col("parent"))
            path = F.concat(F.array(F.struct("left", "right")), "path").alias("path")
            own = own.unionAll(levels[depth].join(parents, met).select("tree", "place", "digest", "row", path, "above"))
        known = own
    return known.select("tree", "digest", "row", "path", "above")


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf's ``digest`` leads to along ``path``."""
    return F.aggregate(path, digest, lambda d, run: F.sha2(F.concat(run["left"], d, run["right"]).cast("binary"), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on ``path``, level by level."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["left"], run["right"])), "").cast("binary"), 256)


def dataset_manifest(rows: DataFrame, group: str, order: str, digest: str, width: int = 8) -> DataFrame:
    """(row, leaf, subroot, root, path) for each of ``rows``, which should carry no long columns.

    A tree's leaves are the ``digest`` values of one ``group`` by ascending ``order`` (nulls first, ties
    by digest); every ``width`` consecutive nodes become one until one is left, the subroot. Subroots,
    ordered by group (null first), lead to the root in the same way. Equal rows are leaves of their
    own. Without rows there is no root and no result.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # null before all texts
    leaves = rows.select(key.alias("tree"), F.col(order).alias("order"), F.col(digest).alias("digest"), F.struct("*").alias("row"))
    levels, tops = grow(numbered(leaves), width)
    subroots = tops.select(F.lit("").alias("tree"), F.col("tree").alias("order"), "digest", F.struct("tree", "level", "row").alias("row"))
    upper, last = grow(numbered(subroots), width)
    last = last.select("*", F.array().cast("array<struct<left:string,right:string>>").alias("path"), F.struct(F.col("digest").alias("root")).alias("above"))
    ways = leaf_paths(upper, last, width).select(
        "row.tree", "row.level", "digest", "row.row", "path", F.struct(F.col("digest").alias("subroot"), "above.root").alias("above"))
    found = leaf_paths(levels, stored(ways, "ways"), width)
    return found.select("row", F.col("digest").alias("leaf"), "above.subroot", "above.root", "path")
