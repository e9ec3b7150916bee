"""Per-victim ranking and top-k cut of a rating table.

Scores sort descending and ties break by subnet ascending in byte order, so a
list is deterministic and ties never lengthen it.  For a cut list Spark plans a
partial ``WindowGroupLimit`` before the shuffle, so a victim attacked by millions
of subnets sends at most k rows per map partition to its ranking task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatcast.session import ensure_group_limit


def _rank(ratings: DataFrame, keys, order: Column | None) -> Column:
    by = order if order is not None else F.col("score")
    spec = (Window.partitionBy(*keys, "target_day", "victim_id")
            .orderBy(by.desc(), F.col("subnet").asc()))
    return F.row_number().over(spec)


PREFIX_CHARS = 3


def rank_per_victim(ratings: DataFrame, keys=(), order: Column | None = None) -> DataFrame:
    """Uncapped ranking: every row gets its ``rank`` within (keys, target_day, victim).

    A victim's list is ranked in buckets that preserve the order: (score, first
    three characters of the subnet).  Each row's rank is its position inside its
    bucket plus the number of rows in earlier buckets, read from a histogram with
    one row per bucket.  No task sorts more than one bucket, so a victim attacked
    from millions of subnets is ranked by many tasks, and the result is the
    same as one sort of the whole list.
    """
    by = order if order is not None else F.col("score")
    group = [*keys, "target_day", "victim_id"]
    staged = ratings.withColumn("_ob", by).withColumn("_pre", F.substring("subnet", 1, PREFIX_CHARS))
    bucket = [*group, "_ob", "_pre"]
    local = F.row_number().over(Window.partitionBy(*bucket).orderBy(F.col("subnet").asc()))
    before = Window.partitionBy(*group).orderBy(F.col("_ob").desc(), F.col("_pre").asc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = (staged.groupBy(*bucket).agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    ranked = (staged.withColumn("_local", local).join(offsets, bucket)
              .withColumn("rank", (F.col("_off") + F.col("_local")).cast("int")))
    return ranked.select(*ratings.columns, "rank")


def top_k_per_victim(ratings: DataFrame, k: int, keys=(), order: Column | None = None) -> DataFrame:
    """At most ``k`` subnets per (keys, target_day, victim), ranked from 1.

    Ratings move once.  Each map partition first cuts its own part of a victim's subnets to the k best, so the task
    that ranks a victim attacked from millions of subnets gets at most k rows from every partition.
    """
    ensure_group_limit(ratings.sparkSession, k)
    return ratings.withColumn("rank", _rank(ratings, keys, order)).filter(F.col("rank") <= k)


SALT_BUCKETS = 16
TASK_RATINGS = 1_000_000  # ratings that one task ranks by several scores


def top_k_by_each_score(ratings: DataFrame, k: int, scores, n_ratings: int, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """The pairs among a victim's ``k`` best by any of the columns ``scores``, with an array ``ranks``: one for each score.

    Ranks of at most ``k`` are those of :func:`top_k_per_victim`; a greater one only tells that the pair is not on
    that score's list.  A pair moves once with all of its scores, not once for each, and twice: a victim's
    subnets are first cut within ``salt_buckets`` hash buckets, then together.
    Every score sorts a task's pairs again, so ``n_ratings``, the most there can be, sets the number of tasks.
    """
    tasks = max(int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n_ratings // TASK_RATINGS))
    ranked = ratings.withColumn("_salt", F.pmod(F.xxhash64("subnet"), F.lit(salt_buckets)))
    for group in (["target_day", "victim_id", "_salt"], ["target_day", "victim_id"]):
        places = [F.row_number().over(Window.partitionBy(*group).orderBy(F.col(s).desc(), F.col("subnet").asc())) for s in scores]
        ranked = (ranked.repartition(tasks, *group).select(*ratings.columns, "_salt", F.array(*places).alias("ranks"))
                  .where(F.array_min("ranks") <= k))
    return ranked.drop("_salt")
