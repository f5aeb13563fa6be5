"""Mixing sources to target weights under a token budget.

The leaves of a tree (for example domain, language, source) hold documents. The budget flows
from the root down by the weights of siblings. A branch never gets more than its documents can
give in ``most_epochs`` passes; what it cannot use goes to its siblings first, and further up
only when the whole family is exhausted. Each leaf then takes whole passes over its documents
and a prefix of one more pass, in an order seeded anew for each pass.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.scratch import stored

BUCKETS = 4096


def share_budget(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """``nodes`` with ``budget``: their parent's ``given`` tokens by ``weight``, each at most its ``room``.

    Sorted by room per weight, the nodes that fill up come first; the rest share what is left.
    """
    by_level = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    order = by_level.orderBy(F.col("room") / F.col("weight"), "room", *[c for c in nodes.columns if c.startswith("level_")])
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("given") - F.coalesce(F.sum("room").over(before), F.lit(0))
    weight = F.sum("weight").over(by_level) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rated = nodes.withColumn("rate", left / weight)
    rated = rated.withColumn("open_rate", F.when(F.col("rate") * F.col("weight") < F.col("room"), F.col("rate")))
    # The first node that does not fill up sets the rate for itself and all after it.
    rate = F.first("open_rate", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    budget = F.least(F.col("room").cast("double"), F.coalesce(rate * F.col("weight"), F.col("room").cast("double")))
    return rated.withColumn("budget", budget).drop("rate", "open_rate")


def leaf_budgets(
    leaves: DataFrame, levels: list[str], weights: Mapping[str, Mapping[str, float]], exponent: float, epochs: float, most_epochs: int
) -> DataFrame:
    """(levels, tokens, budget) for ``leaves`` (levels, tokens)."""
    given, above = None, []
    for depth, level in enumerate(levels, 1):
        known = weights.get(level, {})
        stated = F.coalesce(*(F.when(F.col(level) == k, F.lit(float(v))) for k, v in known.items()), F.lit(1.0))
        nodes = leaves.groupBy(*levels[:depth]).agg(F.sum("tokens").alias("tokens"))
        nodes = nodes.withColumn("weight", stated * F.pow(F.greatest("tokens", F.lit(1)), F.lit(exponent)))
        nodes = nodes.withColumn("room", F.col("tokens") * most_epochs)
        if given is None:
            nodes = nodes.withColumn("given", F.sum("tokens").over(Window.partitionBy(F.lit(0))) * epochs)
        else:
            parents = given.select(*(F.col(c).alias(f"up_{c}") for c in above), F.col("budget").alias("given"))
            same = [F.col(c).eqNullSafe(F.col(f"up_{c}")) for c in above]
            nodes = nodes.join(parents, same).drop(*(f"up_{c}" for c in above))
        given, above = stored(share_budget(nodes, above), "budgets"), levels[:depth]
    return given.select(*levels, "tokens", "budget")


def mix_sources(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, Mapping[str, float]] | None = None,
    exponent: float = 0.7,
    epochs: float = 1.5,
    most_epochs: int = 4,
    seed: int = 17,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """(row, epoch, tokens): each input row once for every pass that takes it, from epoch 1.

    ``levels`` names the tree's levels from the top and says how to read them from a row; a null
    is a branch of its own. A node's weight is its stated weight (1 if ``weights`` has none) times
    its tokens to the power ``exponent``. The budget is ``epochs`` times all tokens (words). A
    prefix never exceeds its budget. Rows that repeat id and text are taken together or not at
    all; texts without words cost nothing and come with the first pass of their leaf.
    """
    names = [f"level_{name}" for name in levels]
    rows = docs.select(
        F.struct("*").alias("row"),
        *(column.cast("string").alias(name) for name, column in zip(names, levels.values())),
        F.coalesce(F.regexp_count(text_column, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("tokens"),
        F.xxhash64(id_column, text_column).alias("hash"),
    )
    light = stored(rows.drop("row"), "token_counts")
    stated = {f"level_{name}": own for name, own in (weights or {}).items()}
    leaves = leaf_budgets(light.groupBy(*names).agg(F.sum("tokens").alias("tokens")), names, stated, exponent, epochs, most_epochs)
    passes = F.floor(F.col("budget") / F.greatest("tokens", F.lit(1)) + 1e-9)
    leaves = leaves.select(
        *names,
        F.when(F.col("tokens") == 0, 1).otherwise(passes).cast("long").alias("full"),
        F.greatest(F.col("budget") - passes * F.col("tokens"), F.lit(0.0)).alias("rest"),
    )
    leaves = stored(leaves.withColumn("leaf", F.monotonically_increasing_id()), "leaves")
    key = F.xxhash64("hash", F.lit(seed), "full")
    bucket = F.shiftright(key, 52) + BUCKETS // 2

    def on_leaf(left: DataFrame) -> DataFrame:
        known = leaves.select("leaf", "full", "rest", *(F.col(n).alias(f"leaf_{n}") for n in names))
        return left.join(known, [F.col(n).eqNullSafe(F.col(f"leaf_{n}")) for n in names])

    # The prefix ends inside one bucket of the seeded order; only that bucket is ordered row by row.
    keyed = on_leaf(light).select("leaf", "rest", "tokens", key.alias("key"), bucket.alias("bucket"))
    in_order = Window.partitionBy("leaf").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = keyed.groupBy("leaf", "rest", "bucket").agg(F.sum("tokens").alias("size"))
    buckets = buckets.withColumn("before", F.coalesce(F.sum("size").over(in_order), F.lit(0)))
    ends = buckets.filter("before <= rest and before + size > rest").select("leaf", "bucket", "before")
    running = F.sum("tokens").over(Window.partitionBy("leaf").orderBy("key")) + F.col("before")
    inside = keyed.join(ends, ["leaf", "bucket"]).withColumn("running", running)
    last = inside.groupBy("leaf", "bucket").agg(F.max(F.when(F.col("running") <= F.col("rest"), F.col("key"))).alias("last"))
    # Without a key that fits, the prefix ends before the bucket; before the first one there is no key.
    before = F.when(F.col("bucket") > 0, F.shiftleft(F.col("bucket") - BUCKETS // 2, 52) - 1)
    last = stored(last.select("leaf", F.coalesce("last", before).alias("last")), "prefixes")
    taken = on_leaf(rows).join(last, "leaf", "left")
    copies = F.col("full") + F.when(key <= F.col("last"), 1).otherwise(0)
    return taken.filter(copies > 0).select("row", F.explode(F.sequence(F.lit(1).cast("long"), copies)).alias("epoch"), "tokens")


def document_form(text: Column) -> Column:
    """The domain of a text by its form: brief, article or longform, from its number of characters."""
    size = F.coalesce(F.length(text), F.lit(0))
    return F.when(size < 600, "brief").when(size < 12_000, "article").otherwise("longform")
