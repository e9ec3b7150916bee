"""Typed attack table: the raw log parsed once and stored as Parquet.

Model and evaluation jobs read this columnar table instead of re-parsing text:
it is a fraction of the raw size, prunes to the columns a job needs and prunes
``log_day`` partitions.  The table is written below the session's shared
checkpoint folder, so executors on any node can read it back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatcast.operators.cleaning import parse_attack_lines
from threatcast.session import fresh_dir

_STAGED: dict[tuple, str] = {}


def spread_small_scan(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer splits than there are cores.

    A single large row group gives one task; the regex-heavy parse then runs
    on one core.  Large inputs arrive in many splits and are left alone.
    """
    cores = spark.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        return lines.repartition(cores)
    return lines


def write_attacks(spark: SparkSession, lines: DataFrame, path: str) -> str:
    """Parse raw lines and write the typed attack table, partitioned by day file."""
    (parse_attack_lines(spread_small_scan(spark, lines))
     .write.mode("overwrite").partitionBy("log_day").parquet(path))
    return path


def input_signature(path: str) -> tuple:
    try:
        st = os.stat(path)
        return (path, st.st_mtime_ns, st.st_size)
    except OSError:
        return (path,)


def staged_attacks(spark: SparkSession, lines_path: str, read_lines) -> DataFrame:
    """The typed attack table for a raw-log location, parsed at most once per session."""
    key = (spark.sparkContext.applicationId, *input_signature(lines_path))
    path = _STAGED.get(key)
    if path is None:
        path = write_attacks(spark, read_lines(), fresh_dir(spark, "attacks"))
        _STAGED[key] = path
    cols = ["line_id", "log_day", "event_date", "victim_id", "source_ip", "subnet"]
    table = spark.read.parquet(path).select(*cols)
    # Kept lines never have nulls.  Stating it for the join keys keeps join-inferred
    # null filters from differing between branches of one plan, so Spark can
    # reuse a shared scan-and-aggregate stage instead of running it twice.
    not_null = None
    for c in ("log_day", "victim_id", "subnet"):
        cond = F.col(c).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    return table.filter(not_null)
