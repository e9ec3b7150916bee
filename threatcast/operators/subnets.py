"""Subnet dimension and spelling collisions of the subnet codec."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatcast.functions.subnet_code import subnet_id


def subnet_dimension(ratings: DataFrame) -> DataFrame:
    """One row per distinct subnet text with its integer id (null if not encodable)."""
    return ratings.select("subnet").distinct().select("subnet", subnet_id(F.col("subnet")).alias("subnet_id"))


def subnet_code_collisions(*subnet_sets: DataFrame) -> DataFrame:
    """Ids shared by two or more spellings across the given subnet columns.

    Spellings are deduplicated before grouping, so each id's group holds at most
    the handful of texts that encode to it, however many rows used them.
    """
    texts = None
    for df in subnet_sets:
        part = df.select("subnet")
        texts = part if texts is None else texts.unionByName(part)
    coded = (texts.distinct().select(subnet_id(F.col("subnet")).alias("subnet_id"), "subnet")
             .filter(F.col("subnet_id").isNotNull()))
    return (coded.groupBy("subnet_id")
            .agg(F.count(F.lit(1)).alias("n_spellings"),
                 F.array_sort(F.collect_list("subnet")).alias("spellings"))
            .filter(F.col("n_spellings") >= 2))
