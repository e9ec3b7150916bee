"""Day files as a stream: typed ingest, quarantine, daily counts, lists and hits.

A file-source stream reads raw log lines (``line_id, log_day, value``) as day
files land in a folder, one file per micro-batch.  Each micro-batch is handled
by ``foreachBatch`` with idempotent writes only:

* kept lines go to ``attacks/`` and rejected ones to ``quarantine/``, both
  partitioned by (log_day, batch_id) with dynamic partition overwrite, so a
  replayed batch rewrites exactly its own files and nothing is lost or doubled;
* exact distinct counts of each day touched are recomputed from the stored
  day and overwrite that day's row in ``daily_cardinalities/``;
* ``window/`` holds which subnets attacked which victims on the last five days,
  one slot for each: a new day takes the slot of the one that leaves the window;
* when day file d arrives, the list for d is scored against it (``hits/``), its
  presence enters the window, and the list for d + 1 is published from the window
  (``lists/``), unless one of the five days is missing.  A published list stays
  as it is.  No step reads a day before the one that arrived.

The stream's checkpoint records which files were processed; after a stop the
next start resumes with the first unprocessed file.  Every write replaces a
partition determined by the data, so a batch that runs again gives the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatcast.defaults import ALPHA, K, WINDOW
from threatcast.operators.cleaning import ATTACK_COLUMNS, classify_lines
from threatcast.operators.evaluation import ground_truth, hit_counts
from threatcast.operators.profile import daily_cardinalities
from threatcast.operators.ranking import top_k_per_victim
from threatcast.operators.scoring import ewma_scores
from threatcast.operators.windows import with_age
from threatcast.sources.staging import spread_small_scan
from threatcast.sources.tables import LINES_SCHEMA

WINDOW_SCHEMA = "log_day int, victim_id int, subnet string, event_date date, slot int"


def _overwrite(df: DataFrame, path: str, *partition_by: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


class AttackStreamJob:
    """Output layout and per-batch logic of the streaming job."""

    def __init__(self, out_dir: str, alpha: float = ALPHA, k: int = K, window: int = WINDOW):
        self.out_dir = out_dir
        self.alpha = float(alpha)
        self.k = int(k)
        self.window = int(window)

    def path(self, name: str) -> str:
        return os.path.join(self.out_dir, name)

    def stored_attacks(self, spark: SparkSession, lo: int, hi: int) -> DataFrame:
        """Stored typed lines of day files lo..hi (partition-pruned)."""
        return (spark.read.parquet(self.path("attacks"))
                .filter(F.col("log_day").between(lo, hi)).select(*ATTACK_COLUMNS))

    def window_days(self, spark: SparkSession) -> set[int]:
        """The days whose presence is held, at most one for each slot."""
        if not _exists(spark, self.path("window")):
            return set()
        return {r.log_day for r in spark.read.schema(WINDOW_SCHEMA).parquet(self.path("window")).select("log_day").distinct().collect()}

    def enter_window(self, spark: SparkSession, day: int) -> None:
        """Put a stored day's presence into its slot, in place of the day that leaves the window."""
        arrived = spark.createDataFrame([(day, None, None, None)], "log_day int, victim_id int, subnet string, event_date date")
        presence = self.stored_attacks(spark, day, day).select(arrived.columns).distinct().union(arrived)
        _overwrite(presence.withColumn("slot", F.lit(day % self.window)), self.path("window"), "slot")

    def publish_list(self, spark: SparkSession, target: int) -> None:
        """Publish the list for ``target`` from the window, once."""
        if _exists(spark, f"{self.path('lists')}/target_day={target}"):
            return
        held = spark.read.schema(WINDOW_SCHEMA).parquet(self.path("window")).where("victim_id is not null")
        presence = held.select(F.lit(target).alias("target_day"), "victim_id", "subnet", "event_date").distinct()
        lists = top_k_per_victim(ewma_scores(with_age(presence), (self.alpha,)), self.k)
        _overwrite(lists, self.path("lists"), "target_day")

    def score_day(self, spark: SparkSession, day: int) -> None:
        """Score the list published for ``day`` against its file."""
        lists = self.lists(spark).where(F.col("target_day") == day)
        hits = hit_counts(lists, ground_truth(self.stored_attacks(spark, day, day)), [day])
        _overwrite(hits, self.path("hits"), "target_day")

    def store_lines(self, batch: DataFrame, batch_id: int) -> list[int]:
        """Write a batch's kept and rejected lines; returns the days of its lines.

        Further columns of the batch are stored with the lines.  A day file may come as a single split, so its
        lines are spread over the cores before they are parsed.
        """
        more = [c for c in batch.columns if c not in LINES_SCHEMA.names]
        classified = classify_lines(spread_small_scan(batch.sparkSession, batch)).withColumn("batch_id", F.lit(int(batch_id))).persist()
        try:
            days = sorted(r.log_day for r in classified.select("log_day").distinct().collect())
            kept = classified.filter(F.col("reason").isNull()).select(*ATTACK_COLUMNS, *more, "batch_id")
            _overwrite(kept, self.path("attacks"), "log_day", "batch_id")
            rejected = (classified.filter(F.col("reason").isNotNull())
                        .select("line_id", "log_day", "reason", "value", *more, "batch_id"))
            _overwrite(rejected, self.path("quarantine"), "log_day", "batch_id")
        finally:
            classified.unpersist()
        return days

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        held = self.window_days(spark)
        for day in self.store_lines(batch, batch_id):
            counts = daily_cardinalities(self.stored_attacks(spark, day, day))
            _overwrite(counts, self.path("daily_cardinalities"), "log_day")
            if held >= set(range(day - self.window, day)):
                self.score_day(spark, day)
            self.enter_window(spark, day)
            held = {d for d in held if d % self.window != day % self.window} | {day}
            if held >= set(range(day + 1 - self.window, day + 1)):
                self.publish_list(spark, day + 1)

    def start(self, spark: SparkSession, landing_dir: str, checkpoint_dir: str,
              available_now: bool = True, max_files: int = 1):
        """Start the stream over ``landing_dir``; returns the ``StreamingQuery``.

        Each micro-batch takes the next day file, or up to ``max_files`` of them.
        """
        source = spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(landing_dir)
        writer = (source.writeStream.foreachBatch(self.handle_batch)
                  .option("checkpointLocation", checkpoint_dir))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    # ---- results, read back
    def attacks(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path("attacks")).select(*ATTACK_COLUMNS)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path("quarantine")).select("line_id", "log_day", "reason", "value")

    def cardinalities(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path("daily_cardinalities")).select(
            "log_day", "n_ips", "n_victims", "n_subnets")

    def lists(self, spark: SparkSession) -> DataFrame:
        schema = "victim_id int, subnet string, score double, rank int, target_day int"
        lists = spark.read.schema(schema).parquet(self.path("lists")) if _exists(spark, self.path("lists")) else spark.createDataFrame([], schema)
        return lists.select("target_day", "victim_id", "subnet", "score", "rank")

    def hits(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path("hits")).select("target_day", "hit_count")
