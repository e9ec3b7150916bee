"""The chance that a subnet attacks a victim again the next day, learnt from the windows before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatcast.defaults import TOTAL_DAYS, WINDOW
from threatcast.operators.evaluation import PAIR, ground_truth
from threatcast.operators.windows import training_windows

# From coarse to fine: each level's share is drawn towards that of the level before.
LEVELS = [[], ["last_seen", "days_seen"], ["last_seen", "days_seen", "breadth"], ["last_seen", "days_seen", "breadth", "activity"]]
WEIGHT = 30  # rows that the coarser level counts for


def window_pairs(attacks: DataFrame, window: int = WINDOW, total_days: int = TOTAL_DAYS) -> DataFrame:
    """Every pair of each window with what the window says about it, and whether it attacked on the target day.

    ``last_seen`` days ago, on ``days_seen`` day files; ``breadth`` and ``activity`` are the magnitudes (base 2) of
    the subnet's number of victims and the victim's number of subnets.
    """
    days = attacks.select("log_day", "victim_id", "subnet").distinct()
    pairs = training_windows(days, window, total_days).groupBy(*PAIR).agg(
        (F.col("target_day") - F.max("log_day")).alias("last_seen"), F.count(F.lit(1)).alias("days_seen"))

    def magnitude(key: str, name: str) -> DataFrame:
        return pairs.groupBy("target_day", key).agg(F.floor(F.log2(F.count(F.lit(1)))).alias(name))

    truth = ground_truth(attacks).select(*PAIR).distinct().withColumn("attacked", F.lit(True))
    return (pairs.join(magnitude("subnet", "breadth"), ["target_day", "subnet"])
            .join(magnitude("victim_id", "activity"), ["target_day", "victim_id"])
            .join(truth, PAIR, "left").withColumn("attacked", F.coalesce("attacked", F.lit(False))))


def attack_probabilities(attacks: DataFrame, window: int = WINDOW, total_days: int = TOTAL_DAYS) -> DataFrame:
    """Probability and outcome for every pair of each window that has an earlier one to learn from.

    The probability is the share of like pairs of earlier windows that attacked on the day after.  Pairs are alike
    in all traits of ``LEVELS``; where few are, those alike in fewer traits count as well.  The counts by trait
    have a few rows for each day and magnitude, whatever the size of the log, so they are broadcast.
    """
    pairs = window_pairs(attacks, window, total_days).checkpoint()
    traits = LEVELS[-1]
    later = F.explode(F.sequence(F.col("target_day") + 1, F.lit(total_days)))
    past = (pairs.where(F.col("target_day") < total_days).groupBy("target_day", *traits)
            .agg(F.count(F.lit(1)).alias("n"), F.count_if("attacked").alias("hits"))
            .select(later.alias("target_day"), *traits, "n", "hits")
            .groupBy("target_day", *traits).agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")).checkpoint())
    scored, chance = pairs.where(F.col("target_day") > window + 1), F.lit(0.5)
    for level, keys in enumerate(LEVELS):
        n, hits = f"n{level}", f"hits{level}"
        counts = past.groupBy("target_day", *keys).agg(F.sum("n").alias(n), F.sum("hits").alias(hits))
        scored = scored.join(F.broadcast(counts), ["target_day", *keys], "left")
        weight = WEIGHT if level else 2
        chance = (F.coalesce(hits, F.lit(0)) + weight * chance) / (F.coalesce(n, F.lit(0)) + weight)
    return scored.select(*PAIR, chance.alias("probability"), "attacked")
