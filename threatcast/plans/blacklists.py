"""Blacklists from the attack log: EWMA and linear decay, any window length.

Each function is one lazy plan over all target days (and all alphas): presence
is built once, anchored per window, scored in a single aggregation and ranked by
a window function.  No driver loop, no collect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatcast.defaults import ALPHA, ALPHAS, EWMA_PRECISION, K, TOTAL_DAYS, WINDOW
from threatcast.operators.ranking import rank_per_victim, top_k_by_each_score, top_k_per_victim
from threatcast.operators.scoring import PAIR_KEYS, ewma_score_columns, ewma_scores, linear_scores
from threatcast.operators.windows import MASK_DAYS, attack_presence, with_age


def aged_presence(attacks: DataFrame, window: int = WINDOW,
                  total_days: int = TOTAL_DAYS) -> DataFrame:
    """Presence rows of every window with anchor and age."""
    return with_age(attack_presence(attacks, window, total_days))


def ewma_ratings(attacks: DataFrame, alphas=(ALPHA,), window: int = WINDOW,
                 total_days: int = TOTAL_DAYS, precision: int = EWMA_PRECISION) -> DataFrame:
    """Uncut EWMA scores of every (target_day, victim, subnet) [and alpha]."""
    return ewma_scores(aged_presence(attacks, window, total_days), alphas, precision)


def ewma_blacklist(attacks: DataFrame, alpha: float = ALPHA, k: int | None = K,
                   window: int = WINDOW, total_days: int = TOTAL_DAYS,
                   precision: int = EWMA_PRECISION) -> DataFrame:
    """Top-k EWMA lists for one alpha: target_day, victim_id, subnet, score, rank."""
    ratings = ewma_ratings(attacks, (alpha,), window, total_days, precision)
    ranked = rank_per_victim(ratings) if k is None else top_k_per_victim(ratings, k)
    return ranked.select("target_day", "victim_id", "subnet", "score", "rank")


def ewma_blacklists(attacks: DataFrame, alphas=ALPHAS, k: int | None = K,
                    window: int = WINDOW, total_days: int = TOTAL_DAYS,
                    precision: int = EWMA_PRECISION, only: DataFrame | None = None) -> DataFrame:
    """Top-k EWMA lists for every alpha at once, keyed by ``alpha``.

    With ``only``, a table of (target_day, victim_id, subnet), the lists are ranked in full but just their entries
    for these pairs are returned.
    """
    alphas = [float(a) for a in alphas]
    columns = ["alpha", "target_day", "victim_id", "subnet", "score", "rank"]
    if k is None:
        ratings = ewma_ratings(attacks, alphas, window, total_days, precision)
        ratings = ratings if len(alphas) > 1 else ratings.withColumn("alpha", F.lit(alphas[0]))
        lists = rank_per_victim(ratings, keys=["alpha"]).select(*columns)
        return lists if only is None else lists.join(only.select(*PAIR_KEYS).distinct(), list(PAIR_KEYS), "left_semi").select(*columns)
    scored, labels = ewma_score_columns(aged_presence(attacks, window, total_days), alphas, precision)
    ranked = top_k_by_each_score(scored, k, labels, attacks.count() * window)  # a line rates one pair in each window
    if only is not None:
        ranked = ranked.join(only.select(*PAIR_KEYS).distinct(), list(PAIR_KEYS), "left_semi")
    entries = F.array(*(F.struct(F.lit(a).alias("alpha"), F.col(label).alias("score"), F.col("ranks")[i].alias("rank"))
                        for i, (a, label) in enumerate(zip(alphas, labels))))
    return ranked.select(*PAIR_KEYS, F.inline(entries)).where(F.col("rank") <= k).select(*columns)


def linear_ratings(attacks: DataFrame, window: int = WINDOW,
                   total_days: int = TOTAL_DAYS) -> DataFrame:
    """Uncut linear-decay scores (bigint) of every (target_day, victim, subnet)."""
    return linear_scores(aged_presence(attacks, window, total_days), window)


def linear_blacklist(attacks: DataFrame, k: int | None = None, window: int = WINDOW,
                     total_days: int = TOTAL_DAYS) -> DataFrame:
    """Linear-decay lists, uncapped by default: target_day, victim_id, subnet, score, rank."""
    ratings = linear_ratings(attacks, window, total_days)
    ranked = rank_per_victim(ratings) if k is None else top_k_per_victim(ratings, k)
    return ranked.select("target_day", "victim_id", "subnet", "score", "rank")


def list_changes(lists: DataFrame, days) -> DataFrame:
    """What each day's lists add to and remove from those of the day before: target_day, victim_id, subnet, change.

    One aggregation marks the days on which each victim's list has a subnet, a bit for each; where two days differ,
    the list has changed.  Lists of the day before the first of ``days`` count as empty, and a victim without a list
    loses all entries.
    """
    days = sorted(int(d) for d in days)
    firsts = range(days[0], days[-1] + 1, MASK_DAYS)
    bits = [F.when(F.col("target_day").between(first, first + MASK_DAYS - 1), F.expr(f"shiftleft(1L, target_day - {first})"))
            .otherwise(F.lit(0).cast("bigint")) for first in firsts]
    listed = lists.where(F.col("target_day").isin(days)).groupBy("victim_id", "subnet").agg(
        *(F.bit_or(bit).alias(f"_days{first}") for bit, first in zip(bits, firsts)))

    def on(day: int) -> F.Column:
        first = day - (day - days[0]) % MASK_DAYS
        return F.getbit(F.col(f"_days{first}"), F.lit(day - first)) == 1 if day in days else F.lit(False)

    changes = F.array(*(F.struct(F.lit(d).alias("target_day"), F.when(on(d) & ~on(d - 1), "added").when(~on(d) & on(d - 1), "removed").alias("change"))
                        for d in days))
    return listed.select("victim_id", "subnet", F.inline(changes)).where("change is not null").select(
        "target_day", "victim_id", "subnet", "change")


def shared_list(presence: DataFrame, k: int) -> DataFrame:
    """One list for everyone: the ``k`` subnets that attacked the most victims in each window, ties by subnet."""
    victims = presence.select("target_day", "subnet", "victim_id").distinct().groupBy("target_day", "subnet").agg(F.count(F.lit(1)).alias("score"))
    return top_k_per_victim(victims.withColumn("victim_id", F.lit(0)), k).select("target_day", "subnet", F.col("score").alias("n_victims"), "rank")


def cut(blacklist: DataFrame, k: int) -> DataFrame:
    """Shorten a ranked list to its first k entries."""
    return blacklist.filter(F.col("rank") <= k)
