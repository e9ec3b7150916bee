"""Time-decayed ratings of (victim, subnet) pairs from aged presence rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatcast.defaults import ALPHA, EWMA_PRECISION, WINDOW

PAIR_KEYS = ("target_day", "victim_id", "subnet")


def _label(alpha: float) -> str:
    return "_s" + format(alpha, ".17g").replace(".", "_").replace("-", "m")


def ewma_score_columns(aged: DataFrame, alphas, precision: int = EWMA_PRECISION, keys=()) -> tuple[DataFrame, list[str]]:
    """One row per pair with a score column for every alpha, and the names of these columns."""
    labels = [_label(a) for a in alphas]
    sums = [F.round(F.sum(F.lit(a) * F.pow(F.lit(1.0 - a), F.col("age"))), precision).alias(label)
            for a, label in zip(alphas, labels)]
    return aged.groupBy(*keys, *PAIR_KEYS).agg(*sums), labels


def ewma_scores(aged: DataFrame, alphas=(ALPHA,), precision: int = EWMA_PRECISION,
                keys=()) -> DataFrame:
    """Per pair, ``sum(alpha * (1 - alpha) ** age)`` rounded to ``precision`` places.

    All alphas are computed in one aggregation over the presence rows, so the
    sweep shuffles each pair once rather than once per alpha; the result has an
    ``alpha`` column when several alphas are given.
    """
    alphas = [float(a) for a in alphas]
    scored, labels = ewma_score_columns(aged, alphas, precision, keys)
    if len(alphas) == 1:
        return scored.withColumnRenamed(labels[0], "score")
    group = [*keys, *PAIR_KEYS]
    pairs = F.array(*[F.struct(F.lit(a).alias("alpha"), F.col(label).alias("score"))
                      for a, label in zip(alphas, labels)])
    return scored.select(*group, F.inline(pairs)).select("alpha", *group, "score")


def linear_scores(aged: DataFrame, window: int = WINDOW, keys=()) -> DataFrame:
    """Per pair, ``sum(window - age)`` as a bigint; weights are not clamped."""
    group = [*keys, *PAIR_KEYS]
    return aged.groupBy(*group).agg(
        F.sum((F.lit(window) - F.col("age")).cast("bigint")).alias("score"))
