"""Walk-forward evaluation: truth, hit counts and the counts printed beside them.

A hit is a distinct (victim, source IP, report date) of day file t whose
(victim, subnet) is on the list for t: three hosts of one listed subnet are
three hits.  Truth is pre-aggregated to one row per (target_day, victim, subnet)
with its number of distinct reports before it meets the lists, so the join
moves one row per listed pair instead of one per report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatcast.defaults import TOTAL_DAYS, WINDOW, target_days
from threatcast.operators.windows import daily_reports

PAIR = ["target_day", "victim_id", "subnet"]


def ground_truth(attacks: DataFrame, days=None) -> DataFrame:
    """Distinct (victim_id, source_ip, event_date) of each target day's file.

    With ``days=None`` every file's reports are returned, keyed by
    ``target_day``; joins against lists (which only exist for target days) and
    the day grids restrict them, so no filter splits the shared report exchange.
    """
    truth = daily_reports(attacks).select(
        F.col("log_day").alias("target_day"), "victim_id", "source_ip", "event_date", "subnet")
    if days is not None:
        truth = truth.filter(F.col("target_day").isin(list(days)))
    return truth


def truth_counts(truth: DataFrame) -> DataFrame:
    """Reports per (target_day, victim_id, subnet)."""
    return truth.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n_reports"))


def day_grid(days, keys: DataFrame) -> DataFrame:
    """Every key row once per target day (keys are few: models, runs, alphas)."""
    return keys.select("*", F.explode(F.array(*[F.lit(int(d)) for d in days])).alias("target_day"))


def _days_frame(spark, days) -> DataFrame:
    return spark.createDataFrame([(int(d),) for d in days], "target_day int")


def hit_counts(blacklist: DataFrame, truth: DataFrame, days=None, keys=(),
               key_values: DataFrame | None = None, distinct_lists: bool = False) -> DataFrame:
    """Hits per (keys, target_day); days without hits report 0.

    ``key_values`` lists the key combinations to report (default: those present
    in ``blacklist``).  Set ``distinct_lists`` when a list may repeat a pair
    (stored files): a pair on the list counts once.
    """
    spark = blacklist.sparkSession
    days = list(days) if days is not None else target_days(WINDOW, TOTAL_DAYS)
    keys = list(keys)
    met = blacklist.select(*keys, *PAIR).join(truth_counts(truth), PAIR)
    if distinct_lists:
        met = met.distinct()  # few entries are left here; equal ones have equal counts
    hits = met.groupBy(*keys, "target_day").agg(F.sum("n_reports").alias("hit_count"))
    if keys:
        values = key_values if key_values is not None else blacklist.select(*keys).distinct()
        grid = day_grid(days, values)
    else:
        grid = _days_frame(spark, days)
    return (grid.join(hits, [*keys, "target_day"], "left")
            .select(*keys, "target_day",
                    F.coalesce("hit_count", F.lit(0)).cast("bigint").alias("hit_count")))


def victim_hit_counts(blacklist: DataFrame, truth: DataFrame) -> DataFrame:
    """Per (target_day, victim) with truth rows: attacks and blocked attacks."""
    per_pair = truth_counts(truth)
    listed = blacklist.select(*PAIR).withColumn("_listed", F.lit(True))
    return (per_pair.join(listed, PAIR, "left")
            .groupBy("target_day", "victim_id")
            .agg(F.sum("n_reports").cast("bigint").alias("n_attacks"),
                 F.sum(F.when(F.col("_listed"), F.col("n_reports")).otherwise(0))
                 .cast("bigint").alias("hit_count")))


def truth_statistics(truth: DataFrame) -> DataFrame:
    """Per target day: truth rows and distinct (victim, subnet, date) among them."""
    return truth.groupBy("target_day").agg(
        F.count(F.lit(1)).alias("n_attacks"),
        F.count_distinct("victim_id", "subnet", "event_date").alias("n_subnet_attacks"))


def evaluation_counts(blacklist: DataFrame, truth: DataFrame, days=None, keys=(),
                      key_values: DataFrame | None = None) -> DataFrame:
    """Per (keys, target_day): n_attacks, n_subnet_attacks, n_predictions (zeros kept)."""
    spark = truth.sparkSession
    days = list(days) if days is not None else target_days(WINDOW, TOTAL_DAYS)
    keys = list(keys)
    stats = truth_statistics(truth)
    preds = blacklist.groupBy(*keys, "target_day").agg(F.count(F.lit(1)).alias("n_predictions"))
    if keys:
        values = key_values if key_values is not None else blacklist.select(*keys).distinct()
        grid = day_grid(days, values)
    else:
        grid = _days_frame(spark, days)
    out = (grid.join(F.broadcast(stats), "target_day", "left")
           .join(preds, [*keys, "target_day"], "left"))
    return out.select(*keys, "target_day",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("n_attacks", "n_subnet_attacks", "n_predictions")])


def unseen_pair_attacks(truth: DataFrame, presence: DataFrame, days=None) -> DataFrame:
    """Per target day: truth rows, those from pairs unseen in the window, and of
    those, the ones whose subnet attacked some other victim in the window."""
    spark = truth.sparkSession
    days = list(days) if days is not None else target_days(WINDOW, TOTAL_DAYS)
    seen_pairs = presence.select(*PAIR).distinct().withColumn("_seen", F.lit(True))
    seen_subnets = (presence.select("target_day", "subnet").distinct()
                    .withColumn("_known", F.lit(True)))
    per_pair = truth_counts(truth)
    flagged = (per_pair.join(seen_pairs, PAIR, "left")
               .join(seen_subnets, ["target_day", "subnet"], "left"))
    unseen = F.col("_seen").isNull()
    agg = flagged.groupBy("target_day").agg(
        F.sum("n_reports").alias("n_attacks"),
        F.sum(F.when(unseen, F.col("n_reports")).otherwise(0)).alias("n_unseen"),
        F.sum(F.when(unseen & F.col("_known"), F.col("n_reports")).otherwise(0))
        .alias("n_unseen_subnet_known"))
    return (_days_frame(spark, days).join(agg, "target_day", "left")
            .select("target_day", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                    for c in ("n_attacks", "n_unseen", "n_unseen_subnet_known")]))
