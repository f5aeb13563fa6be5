"""Connected components of links between numbered items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.scratch import stored


def components(links: DataFrame) -> DataFrame:
    """(item, component) for each item in ``links`` (a, b); a component is named after its smallest item.

    Each round takes the smallest name among an item's neighbours, then the name of that name,
    so long chains shorten about as fast as they are long in binary.
    """
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both.distinct(), "links")
    names = stored(both.groupBy(F.col("a").alias("item")).agg(F.min("b").alias("least")).select(
        "item", F.least("item", "least").alias("component")), "components")
    while True:
        near = both.join(names, both["b"] == names["item"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = names.join(near, names["item"] == near["a"]).select(
            "item", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        of = names.select(F.col("item").alias("component"), F.col("component").alias("further"))
        step = stored(lower.join(of, "component").select("item", "old", F.least("component", "further").alias("component")), "components")
        names = step.select("item", "component")
        if step.filter("component != old").isEmpty():
            return names
