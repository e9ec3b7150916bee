"""Readers for the log, rating and factor tables and for raw day-file text.

Schemas are declared, never inferred.  Parquet tables are read with
``spark.read.parquet`` so that filters on ``log_day``/``target_day`` and the
column projection reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("log_day", T.IntegerType(), False),
    T.StructField("value", T.StringType(), False),
])

RATING_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("run", T.StringType(), False),
    T.StructField("target_day", T.IntegerType(), False),
    T.StructField("value", T.StringType(), False),
])


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_attack_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw log lines: ``line_id bigint, log_day int, value string``."""
    return read_table(spark, root, "attack_lines").select("line_id", "log_day", "value")


def read_rating_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw rating-file lines: ``line_id, run, target_day, value``."""
    return read_table(spark, root, "rating_files").select("line_id", "run", "target_day", "value")


def read_victim_factors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "victim_factors").select("target_day", "victim_id", "features")


def read_subnet_factors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "subnet_factors").select("target_day", "subnet", "features")


def read_daily_logs(spark: SparkSession, root: str, days) -> DataFrame:
    """Headerless text day files ``<root>/<day>``, one per day, tagged with ``log_day``.

    Each path may be a file or a folder of part files.  A missing day is an
    error, as it would leave a window silently short.  ``line_id`` is unique
    and increases with the line's position within each file.
    """
    raw = spark.read.text([os.path.join(root, str(d)) for d in days])
    # The day is the path's part after the root's own, whatever characters these hold.
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    file_system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    depth = file_system.makeQualified(hadoop_path).toUri().getPath().rstrip("/").count("/") + 1
    parts = F.split(F.regexp_replace("_metadata.file_path", r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", ""), "/")
    day_text = parts[depth]
    return raw.select(
        F.monotonically_increasing_id().alias("line_id"),
        day_text.cast("int").alias("log_day"),
        F.col("value"),
    )
