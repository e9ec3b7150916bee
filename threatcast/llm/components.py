"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatcast.llm.shared import in_few_tasks, stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label`` for every end of a link; nodes share a label if links connect them.

    ``links`` is a stored table of two columns of hashes, as it is read several times.  In each round every node joins its smallest neighbour and the
    links between the merged nodes remain, so a star takes one round and a chain of n about log n.
    """
    links = links.toDF("a", "b").where("a != b")
    found, size = None, links.count()
    while True:
        both = links.union(links.select("b", "a"))
        merged = stored(in_few_tasks(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), 2 * size), "merged-nodes")
        if found is None:
            found = merged.toDF("node", "label")
        else:
            found = found.join(merged.toDF("label", "next"), "label", "left").select("node", F.coalesce("next", "label").alias("label"))
        links = (links.join(merged, "a").select("b", F.col("to").alias("x")).join(merged.toDF("b", "y"), "b")
                 .where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
        links = stored(in_few_tasks(links, size), "merged-links")
        size = links.count()
        if not size:
            return found
