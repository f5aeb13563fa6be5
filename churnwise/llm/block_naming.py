"""Exact duplicates by naming blocks of text with integers.

A text is cut into blocks of fixed size. The distinct blocks are sorted, and their places in
that order become their names. Then the names of adjacent pairs are named in the same way, and
so on until each text has one name. Equal names mean equal bytes, without trusting any hash.

Only texts that agree with another in length and 64-bit hash can be equal to it, so the others
are their own group at once and their text is never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.scratch import stored

BLOCK_BYTES = 4096


def sorted_names(values: DataFrame) -> DataFrame:
    """The distinct rows with a ``name``: an integer that grows in their sorted order."""
    # Ranges follow the first bytes only, as a sample of what they are made from goes to the driver.
    starts = [F.substring(name, 1, 64) if kind == "binary" else F.col(name) for name, kind in values.dtypes]
    ordered = values.distinct().repartitionByRange(*starts).sortWithinPartitions(*values.columns)
    return stored(ordered.withColumn("name", F.monotonically_increasing_id()), "names")


def name_texts(texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(copy, level, name) for rows (copy, content): equal (level, name) exactly where contents are equal.

    ``copy`` is a unique number and ``content`` is binary, not null. ``level`` is the number of
    rounds of pairing, which follows from the length. An empty content is one empty block.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length("content") - 1, F.lit(0)), F.lit(block_bytes))
    blocks = texts.select("copy", F.posexplode(F.transform(starts, lambda at: F.substring("content", at + 1, F.lit(block_bytes)))))
    blocks = blocks.select("copy", F.col("pos").alias("place"), F.col("col").alias("block"))
    named = stored(blocks.join(sorted_names(blocks.select("block")).hint("merge"), "block").drop("block"), "blocks")
    level, done = 0, []
    while True:
        longest = named.groupBy("copy").agg(F.max("place").alias("last"))
        single = longest.filter("last = 0").select("copy")
        done.append(named.join(single, "copy").select("copy", F.lit(level).alias("level"), "name"))
        named = named.join(longest.filter("last > 0").select("copy"), "copy")
        pairs = named.groupBy("copy", F.shiftright("place", 1).alias("place")).agg(
            F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
        )
        pairs = stored(pairs, "pairs")
        if pairs.isEmpty():
            return reduce(DataFrame.unionAll, done)
        names, level = sorted_names(pairs.select("left", "right")), level + 1
        named = stored(pairs.join(names, ["left", "right"]).select("copy", "place", "name"), "named")


def exact_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(row, keep_id, group_size, kept) for every row: of equal texts, the row with the largest id stays.

    ``row`` holds all columns of the input row. A null text equals an empty one. A null id is
    smaller than any other. If rows repeat both text and largest id, exactly one of them stays.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(id_column).alias("id"),
        F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("content"),
    )
    rows = rows.withColumns({"hash": F.xxhash64("content"), "bytes": F.octet_length("content")})
    shared = stored(rows.groupBy("hash", "bytes").count().filter("count > 1").select("hash", "bytes"), "shared_hashes")
    alone = rows.join(shared, ["hash", "bytes"], "left_anti")
    copies = rows.join(shared, ["hash", "bytes"], "left_semi").select("row", "id", F.monotonically_increasing_id().alias("copy"))
    copies = stored(copies, "copies")
    content = F.coalesce(F.col(f"row.{text_column}"), F.lit("")).cast("binary").alias("content")
    named = stored(name_texts(copies.select("copy", content)).join(copies.select("copy", "id"), "copy"), "named_copies")
    groups = named.groupBy("level", "name").agg(F.max(F.struct("id", "copy")).alias("stays"), F.count("*").alias("group_size"))
    judged = named.join(groups, ["level", "name"]).select(
        "copy", F.col("stays.id").alias("keep_id"), "group_size", (F.col("stays.copy") == F.col("copy")).alias("kept")
    )
    # Texts never go through the driver: repeated ones look small on disk, where Spark would choose to broadcast them.
    return alone.select("row", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")).unionAll(
        copies.join(judged.hint("merge"), "copy").select("row", "keep_id", "group_size", "kept")
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with their own columns."""
    return exact_groups(docs).filter("kept").select("row.*")
