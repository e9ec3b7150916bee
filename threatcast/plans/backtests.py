"""Backtests: lists for day t scored against day file t, for every model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatcast.defaults import ALPHA, ALPHAS, K, TOTAL_DAYS, WINDOW, target_days
from threatcast.operators.evaluation import (evaluation_counts, ground_truth, hit_counts,
                                             truth_counts)
from threatcast.operators.windows import attack_presence
from threatcast.plans.blacklists import (ewma_blacklist, ewma_blacklists, linear_blacklist,
                                         linear_ratings, shared_list)


def backtest(blacklist: DataFrame, attacks: DataFrame, days=None, keys=(),
             key_values: DataFrame | None = None, distinct_lists: bool = False) -> DataFrame:
    """Hits per (keys, target_day) of any blacklist against the log."""
    days = list(days) if days is not None else target_days()
    truth = ground_truth(attacks)
    return hit_counts(blacklist, truth, days, keys, key_values, distinct_lists)


def ewma_backtest(attacks: DataFrame, alpha: float = ALPHA, k: int = K,
                  window: int = WINDOW, total_days: int = TOTAL_DAYS) -> DataFrame:
    """Hits of the top-k EWMA lists: target_day, hit_count."""
    lists = ewma_blacklist(attacks, alpha, k, window, total_days)
    return backtest(lists, attacks, target_days(window, total_days))


def alpha_sweep(attacks: DataFrame, alphas=ALPHAS, k: int = K, window: int = WINDOW,
                total_days: int = TOTAL_DAYS) -> DataFrame:
    """Hits per (alpha, target_day) for EWMA lists of every alpha, in one plan."""
    spark = attacks.sparkSession
    alphas = [float(a) for a in alphas]
    lists = ewma_blacklists(attacks, alphas, k, window, total_days, only=ground_truth(attacks))
    values = spark.createDataFrame([(a,) for a in alphas], "alpha double")
    return backtest(lists, attacks, target_days(window, total_days), keys=["alpha"],
                    key_values=values)


def alpha_label(alpha: float) -> str:
    """Column label of an alpha, dot-free: 0.6 -> a060."""
    return "a%03d" % round(alpha * 100)


def compare_hit_counts(sweep: DataFrame, alphas=ALPHAS) -> DataFrame:
    """Day-by-day hit series of each alpha side by side, one column per alpha."""
    labels = [alpha_label(a) for a in alphas]
    labelled = sweep.withColumn(
        "label", F.concat(F.lit("a"), F.lpad(F.round(F.col("alpha") * 100).cast("int").cast("string"), 3, "0")))
    wide = labelled.groupBy("target_day").pivot("label", labels).agg(F.sum("hit_count"))
    return wide.select("target_day", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                       for c in labels]).orderBy("target_day")


def k_sweep(attacks: DataFrame, ks=(10, 100, 500, 2000), alpha: float = ALPHA,
            window: int = WINDOW, total_days: int = TOTAL_DAYS) -> DataFrame:
    """Hits per (k, target_day): the longest list is built once and cut per k."""
    spark = attacks.sparkSession
    ks = sorted(int(k) for k in ks)
    lists = ewma_blacklist(attacks, alpha, ks[-1], window, total_days)
    per_k = lists.select("*", F.explode(F.filter(
        F.array(*[F.lit(k) for k in ks]), lambda k: F.col("rank") <= k)).alias("k"))
    values = spark.createDataFrame([(k,) for k in ks], "k int")
    return backtest(per_k, attacks, target_days(window, total_days), keys=["k"],
                    key_values=values)


def shared_list_backtest(attacks: DataFrame, ks=(10, 100, 500, 2000), window: int = WINDOW, total_days: int = TOTAL_DAYS) -> DataFrame:
    """Attacks and hits per (k, target_day) of one list that holds for every victim, known or not."""
    days, ks = target_days(window, total_days), sorted(int(k) for k in ks)
    truth = ground_truth(attacks).groupBy("target_day", "subnet").agg(F.count(F.lit(1)).alias("n_reports"))
    listed = shared_list(attack_presence(attacks, window, total_days), ks[-1]).select("target_day", "subnet", "rank")
    hits = truth.join(listed, ["target_day", "subnet"], "left").groupBy("target_day").agg(
        F.sum("n_reports").alias("n_attacks"), *(F.sum(F.when(F.col("rank") <= k, F.col("n_reports"))).alias(f"_{k}") for k in ks))
    grid = attacks.sparkSession.createDataFrame([(d,) for d in days], "target_day int")
    wide = grid.join(hits, "target_day", "left").select("target_day", "n_attacks", F.inline(F.array(
        *(F.struct(F.lit(k).alias("k"), F.col(f"_{k}").alias("hit_count")) for k in ks))))
    return wide.select("k", "target_day", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_attacks", "hit_count")))


def hits_by_rank(lists: DataFrame, truth: DataFrame, others: DataFrame, ranges=((1, 10), (11, 100), (101, 500), (501, 2000)),
                 days=None, lengths: DataFrame | None = None) -> DataFrame:
    """Per target day and range of list ranks: entries, attacks, hits, and the hits that ``others`` do not list.

    ``lists`` may hold just the entries that ``truth`` has, if ``lengths`` gives the entries of each whole list
    (target_day, victim_id, n_listed).
    """
    pair = ["target_day", "victim_id", "subnet"]
    known = others.select(*pair).distinct().withColumn("_known", F.lit(True))
    first = F.coalesce(*(F.when(F.col("rank").between(a, b), a) for a, b in ranges))
    counts = (lists.withColumn("rank_from", first).where("rank_from is not null")
              .join(truth_counts(truth), pair, "left").join(known, pair, "left").groupBy("target_day", "rank_from")
              .agg(F.count(F.lit(1)).alias("n_listed"), F.sum("n_reports").alias("hit_count"),
                   F.sum(F.when(F.col("_known").isNull(), F.col("n_reports"))).alias("added_hits")))
    if lengths is not None:
        parts = F.inline(F.array(*(F.struct(F.lit(a).alias("rank_from"), F.greatest(F.least("n_listed", F.lit(b)) - (a - 1), F.lit(0)).alias("n"))
                                   for a, b in ranges)))
        listed = lengths.select("target_day", parts).groupBy("target_day", "rank_from").agg(F.sum("n").alias("n_listed"))
        counts = listed.join(counts.drop("n_listed"), ["target_day", "rank_from"], "left")
    attacks = truth.groupBy("target_day").agg(F.count(F.lit(1)).alias("n_attacks"))
    grid = lists.sparkSession.createDataFrame([(d, a, b) for d in (days or target_days()) for a, b in ranges],
                                              "target_day int, rank_from int, rank_to int")
    whole = grid.join(F.broadcast(attacks), "target_day", "left").join(counts, ["target_day", "rank_from"], "left").fillna(0)
    return whole.select("target_day", "rank_from", "rank_to", *(F.col(c).cast("bigint").alias(c) for c in ("n_listed", "n_attacks", "hit_count", "added_hits")),
                        F.try_divide(F.col("hit_count").cast("double"), F.col("n_attacks")).alias("hit_rate"))


def window_sweep(attacks: DataFrame, windows=(3, 5, 7), alpha: float = ALPHA, k: int = K,
                 total_days: int = TOTAL_DAYS) -> DataFrame:
    """Hits per (window, target_day) for EWMA lists trained on windows of each length."""
    parts = []
    for w in windows:
        hits = ewma_backtest(attacks, alpha, k, w, total_days)
        parts.append(hits.select(F.lit(int(w)).alias("window"), "target_day", "hit_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def model_lists(attacks: DataFrame, alpha: float = ALPHA, k: int = K,
                window: int = WINDOW, total_days: int = TOTAL_DAYS) -> DataFrame:
    """The three main lists in one table keyed by model: ewma, linear, linear_capped."""
    ewma = ewma_blacklist(attacks, alpha, k, window, total_days)
    linear = linear_ratings(attacks, window, total_days)
    capped = linear_blacklist(attacks, k, window, total_days)
    cols = ["target_day", "victim_id", "subnet"]
    return (ewma.select(F.lit("ewma").alias("model"), *cols)
            .unionByName(linear.select(F.lit("linear").alias("model"), *cols))
            .unionByName(capped.select(F.lit("linear_capped").alias("model"), *cols)))


MODEL_PARAMS = {"ewma": (ALPHA, K), "linear": (None, None), "linear_capped": (None, K)}


def model_backtests(attacks: DataFrame, alpha: float = ALPHA, k: int = K,
                    window: int = WINDOW, total_days: int = TOTAL_DAYS) -> DataFrame:
    """Hits per (model, target_day) for the three main models, labelled with alpha and k."""
    spark = attacks.sparkSession
    days = target_days(window, total_days)
    lists = model_lists(attacks, alpha, k, window, total_days)
    params = spark.createDataFrame(
        [("ewma", float(alpha), int(k)), ("linear", None, None), ("linear_capped", None, int(k))],
        "model string, alpha double, k int")
    hits = backtest(lists, attacks, days, keys=["model"], key_values=params.select("model"))
    return (hits.join(F.broadcast(params), "model")
            .select("model", "alpha", "k", "target_day", "hit_count"))


def model_summary(attacks: DataFrame, alpha: float = ALPHA, k: int = K,
                  window: int = WINDOW, total_days: int = TOTAL_DAYS) -> DataFrame:
    """Per model over all target days: hits, truth attacks, list entries, hit rate.

    One left join of every list row with the reports of its pair gives both the
    list entries and the hits, so each model's lists are built once.
    """
    spark = attacks.sparkSession
    days = target_days(window, total_days)
    lists = model_lists(attacks, alpha, k, window, total_days)
    truth = ground_truth(attacks, days)
    pair = ["target_day", "victim_id", "subnet"]
    per_model = (lists.join(truth_counts(truth), pair, "left").groupBy("model")
                 .agg(F.coalesce(F.sum("n_reports"), F.lit(0)).cast("bigint").alias("hits"),
                      F.count(F.lit(1)).cast("bigint").alias("predictions")))
    total = truth.groupBy(F.lit(1).alias("_one")).agg(F.count(F.lit(1)).alias("attacks"))
    models = spark.createDataFrame([("ewma", 1), ("linear", 1), ("linear_capped", 1)],
                                   "model string, _one int")
    out = (models.join(F.broadcast(total), "_one", "left").join(per_model, "model", "left"))
    return out.select(
        "model", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
        F.coalesce("attacks", F.lit(0)).cast("bigint").alias("attacks"),
        F.coalesce("predictions", F.lit(0)).cast("bigint").alias("predictions"),
        F.try_divide(F.coalesce("hits", F.lit(0)).cast("double"), F.col("attacks")).alias("hit_rate"))
