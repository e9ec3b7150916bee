"""Data profiles: daily cardinalities, log totals, feed quality, matrix statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatcast.defaults import TOTAL_DAYS

# Sketch size for approximate distinct counts: 2^14 HLL buckets give a relative
# standard error near 0.8%, so a 5% error bound sits beyond six standard errors.
HLL_LG_K = 14


def daily_cardinalities(attacks: DataFrame) -> DataFrame:
    """Exact distinct source IPs, victims and subnets per day file (text compared exactly)."""
    return attacks.groupBy("log_day").agg(
        F.count_distinct("source_ip").alias("n_ips"),
        F.count_distinct("victim_id").alias("n_victims"),
        F.count_distinct("subnet").alias("n_subnets"))


def return_rates(attacks: DataFrame, total_days: int = TOTAL_DAYS) -> DataFrame:
    """How often a (victim, subnet) pair comes back, by days since it was last seen and number of days seen.

    A pair is seen in a day file that has a line of it.  Every later day file is a case, however long ago the pair
    was seen: ``gap, days_seen, n_pairs, n_returned, return_rate``.
    """
    seen = (attacks.where(F.col("log_day").between(1, total_days)).groupBy("victim_id", "subnet")
            .agg(F.collect_set("log_day").alias("days")).where(F.array_min("days") < total_days))  # a pair has one entry for each day
    cases = seen.select("days", F.explode(F.sequence(F.array_min("days") + 1, F.lit(total_days))).alias("day"))
    earlier = F.filter("days", lambda d: d < F.col("day"))
    cases = cases.select((F.col("day") - F.array_max(earlier)).alias("gap"), F.size(earlier).alias("days_seen"),
                         F.array_contains("days", F.col("day")).alias("returned"))
    return cases.groupBy("gap", "days_seen").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.count_if("returned").alias("n_returned"), F.avg(F.col("returned").cast("double")).alias("return_rate"))


def dataset_totals(daily: DataFrame) -> DataFrame:
    """Sums of the daily counts: a source seen on three days counts three times."""
    return daily.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                       for c in ("n_ips", "n_victims", "n_subnets")])


def daily_sketches(attacks: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Mergeable HLL sketches of each day's sources, victims and subnets."""
    return attacks.groupBy("log_day").agg(
        F.hll_sketch_agg("source_ip", lg_k).alias("ips_sketch"),
        F.hll_sketch_agg("victim_id", lg_k).alias("victims_sketch"),
        F.hll_sketch_agg("subnet", lg_k).alias("subnets_sketch"))


def approx_daily_cardinalities(attacks: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated daily distinct counts from fixed-size sketches (no per-value state).

    Small counts are exact: the sketch keeps individual coupons until it fills.
    """
    sk = daily_sketches(attacks, lg_k)
    return sk.select("log_day",
                     F.hll_sketch_estimate("ips_sketch").alias("n_ips"),
                     F.hll_sketch_estimate("victims_sketch").alias("n_victims"),
                     F.hll_sketch_estimate("subnets_sketch").alias("n_subnets"))


def approx_dataset_totals(attacks: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated sums of daily distinct counts (each day's estimate, summed)."""
    return dataset_totals(approx_daily_cardinalities(attacks, lg_k))


def file_date(first_file_date: str, log_day: F.Column) -> F.Column:
    """Calendar date of a day file: day 1 is ``first_file_date``."""
    return F.date_add(F.lit(first_file_date).cast("date"), log_day - 1)


def misdated_reports(attacks: DataFrame, first_file_date: str) -> DataFrame:
    """Kept lines dated away from their file's date, with the gap in days."""
    offset = F.datediff("event_date", file_date(first_file_date, F.col("log_day")))
    return (attacks.select("line_id", "log_day", "event_date", "victim_id",
                           offset.alias("offset_days"))
            .filter(F.col("offset_days") != 0))


def daily_line_quality(classified: DataFrame, first_file_date: str) -> DataFrame:
    """Per day file: lines read, kept, rejected, distinct reports, misdated and late lines.

    ``classified`` is the output of ``classify_lines``: every line with its
    rejection reason (null when kept) and typed fields.
    """
    kept = F.col("reason").isNull()
    offset = F.datediff("event_date", file_date(first_file_date, F.col("log_day")))
    report = F.when(kept, F.struct("victim_id", "source_ip", "event_date"))
    return classified.groupBy("log_day").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(kept).alias("n_kept"),
        F.count_if(~kept).alias("n_rejected"),
        F.count_distinct(report).alias("n_reports"),
        F.count_if(kept & (offset != 0)).alias("n_misdated"),
        F.count_if(kept & (offset < 0)).alias("n_late"))


def matrix_stats(ratings: DataFrame, keys=("target_day",)) -> DataFrame:
    """Victim x subnet matrix description per key: subnets, victims, ratings, size, density.

    ``n_ratings`` counts distinct (victim, subnet) cells, so a repeated line
    counts once; density is null for an empty matrix.
    """
    cells = ratings.select(*keys, "victim_id", "subnet").distinct()
    agg = cells.groupBy(*keys).agg(
        F.count_distinct("subnet").alias("n_subnets"),
        F.count_distinct("victim_id").alias("n_victims"),
        F.count(F.lit(1)).alias("n_ratings"))
    size = (F.col("n_subnets") * F.col("n_victims")).cast("bigint")
    return agg.select(*keys, "n_subnets", "n_victims", "n_ratings", size.alias("matrix_size"),
                      F.try_divide(F.col("n_ratings").cast("double"), size).alias("density"))
