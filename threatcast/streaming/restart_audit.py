"""Audit of a restart: does a micro-batch that runs twice leave the same rows?

The stream stops at the worst moment, after a batch's rows are written and before its progress is saved.
Each batch's rows are summed up right after they were first written, and again from the tables at the end.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatcast.streaming.attack_stream import AttackStreamJob

STOP = "stopped before the progress was saved"


def row_sums(job: AttackStreamJob, spark: SparkSession) -> DataFrame:
    """``delivery``, ``kind``, ``rows`` and ``digest`` of what the typed table and the quarantine hold.

    The digest adds up a hash of all columns of every row, so it does not depend on their order.
    """
    def sums(name: str, kind: str) -> DataFrame:
        table = spark.read.parquet(job.path(name))
        digest = F.sum(F.xxhash64(*sorted(table.columns)).cast("decimal(38,0)"))
        return table.groupBy("delivery").agg(F.count(F.lit(1)).alias("rows"), digest.alias("digest")).withColumn("kind", F.lit(kind))

    return sums("attacks", "kept").unionByName(sums("quarantine", "rejected"))


def audit_restart(spark: SparkSession, landing: str, out: str, stop_at: int) -> DataFrame:
    """Stream the deliveries in ``landing``, one file and micro-batch each, with a stop at the one numbered ``stop_at``.

    The files hold ``line_id, log_day, value, delivery`` and arrive in order.  Returns for every delivery whether it
    was replayed, its kept and rejected rows as first written and as finally stored, and whether they are the same.
    """
    job = AttackStreamJob(f"{out}/tables")
    source = spark.readStream.schema("line_id bigint, log_day int, value string, delivery int").option("maxFilesPerTrigger", 1).parquet(landing)

    def run(stops: bool) -> None:
        def handle(batch: DataFrame, batch_id: int) -> None:
            job.store_lines(batch, batch_id)
            if stops and batch_id == stop_at - 1:
                # What the first run leaves behind, the stopped delivery included.
                row_sums(job, spark).write.parquet(f"{out}/first")
                raise RuntimeError(STOP)

        query = source.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out}/progress").trigger(availableNow=True).start()
        query.awaitTermination()

    try:
        run(stops=True)
    except StreamingQueryException as stopped:
        if STOP not in str(stopped):
            raise
    first = spark.read.parquet(f"{out}/first")
    replayed = first.agg(F.max("delivery").alias("replayed"))  # one row
    run(stops=False)
    final = row_sums(job, spark)
    both = (final.withColumnsRenamed({"rows": "final", "digest": "final_digest"})
            .join(first.withColumnsRenamed({"rows": "first", "digest": "first_digest"}), ["delivery", "kind"], "full"))
    # Deliveries after the stop are written once, so their first rows are the final ones.
    both = both.join(F.broadcast(replayed)).withColumn("later", F.col("delivery") > F.col("replayed"))
    same = F.col("later") | (F.col("first").eqNullSafe(F.col("final")) & F.col("first_digest").eqNullSafe(F.col("final_digest")))
    count = lambda kind, column: F.coalesce(F.sum(F.when(F.col("kind") == kind, column)), F.lit(0)).cast("bigint")
    once = F.when(F.col("later"), F.col("final")).otherwise(F.col("first"))
    return both.groupBy("delivery").agg(
        F.first(F.col("delivery") == F.col("replayed")).alias("replayed"), count("kept", once).alias("kept_first"), count("rejected", once).alias("rejected_first"),
        count("kept", F.col("final")).alias("kept_final"), count("rejected", F.col("final")).alias("rejected_final"), F.bool_and(same).alias("unchanged"))
