"""Command-line entry point: run a job on a log location and store its outputs.

    python -m threatcast ewma-blacklists --tables DIR --out DIR [--alphas 0.6,0.9 --k 2000]
    python -m threatcast linear-blacklists --tables DIR --out DIR
    python -m threatcast ewma-backtest --tables DIR --out DIR [--alpha 0.9 --k 2000]
    python -m threatcast alpha-sweep --tables DIR --out DIR
    python -m threatcast log-statistics --tables DIR

On text day files (``<logs>/1`` to ``<logs>/17``) the experiment runs in stages, each of which reads what
earlier ones wrote to ``--out``; ``text-experiment`` runs them all:

    python -m threatcast ingest-logs --logs DIR --out DIR
    python -m threatcast publish-ewma|publish-linear|publish-ridge-als|publish-als-wr --out DIR
    python -m threatcast score-lists --model ewma|linear|ridge_als|als_wr --out DIR
    python -m threatcast text-experiment --logs DIR --out DIR

``--tables`` is the folder holding ``attack_lines.parquet``.  Lists are written
as headerless ``victim,subnet,score`` text, one folder per (alpha,) target day,
with their matrix statistics and a result table labelled with model, alpha
and k beside them.  Rewriting replaces only the folders a run produces.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatcast import defaults as D
from threatcast import jobs
from threatcast.operators import profile
from threatcast.plans import backtests as B
from threatcast.plans import blacklists as L
from threatcast.plans import experiment as E
from threatcast.session import build_session
from threatcast.sources import ratings_io


def _floats(text: str) -> list[float]:
    return [float(x) for x in text.split(",") if x]


def _show(hits: DataFrame) -> None:
    for row in hits.orderBy("target_day").collect():  # one row for each day
        print(" ".join(f"{name}={value}" for name, value in row.asDict().items()))


TEXT_STAGES = {
    "ingest-logs": lambda spark, a: E.ingest_logs(spark, a.logs, a.out, a.total_days),
    "publish-ewma": lambda spark, a: E.publish_ewma(spark, a.out, a.total_days),
    "publish-linear": lambda spark, a: E.publish_linear(spark, a.out, a.total_days),
    "publish-ridge-als": lambda spark, a: E.publish_ridge_als(spark, a.out),
    "publish-als-wr": lambda spark, a: E.publish_als_wr(spark, a.out),
    "score-lists": lambda spark, a: E.score_lists(spark, a.out, a.model, a.total_days),
    "text-experiment": lambda spark, a: _show(E.run(spark, a.logs, a.out, a.total_days)),
}
TABLE_JOBS = ["ewma-blacklists", "linear-blacklists", "ewma-backtest", "alpha-sweep", "log-statistics"]


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="threatcast")
    p.add_argument("job", choices=[*TABLE_JOBS, *TEXT_STAGES])
    p.add_argument("--tables")
    p.add_argument("--logs")
    p.add_argument("--out")
    p.add_argument("--master")
    p.add_argument("--model", choices=E.MODELS, default="ewma")
    p.add_argument("--alpha", type=float, default=D.ALPHA)
    p.add_argument("--alphas", type=_floats, default=list(D.ALPHAS))
    p.add_argument("--k", type=int, default=D.K)
    p.add_argument("--window", type=int, default=D.WINDOW)
    p.add_argument("--total-days", type=int, default=D.TOTAL_DAYS)
    a = p.parse_args(argv)
    needed = {"tables": a.job in TABLE_JOBS, "logs": a.job in ("ingest-logs", "text-experiment"), "out": a.job != "log-statistics"}
    for name, needs in needed.items():
        if needs and not getattr(a, name):
            p.error(f"{a.job} needs --{name}")
    started_here = SparkSession.getActiveSession() is None
    spark = build_session(a.master)
    if a.job in TEXT_STAGES:
        TEXT_STAGES[a.job](spark, a)
    else:
        _run_table_job(spark, a)
    if started_here:
        spark.stop()


def _run_table_job(spark: SparkSession, a: argparse.Namespace) -> None:
    attacks = jobs.attacks_of(spark, a.tables)
    out = a.out
    if a.job == "ewma-blacklists":
        lists = L.ewma_blacklists(attacks, a.alphas, a.k, a.window, a.total_days)
        ratings_io.write_ratings(lists, os.path.join(out, "ratings"), keys=("alpha", "target_day"))
        stats = profile.matrix_stats(lists, keys=("alpha", "target_day"))
        ratings_io.write_results(stats, os.path.join(out, "matrix_stats"), model="ewma", k=a.k)
    elif a.job == "linear-blacklists":
        lists = L.linear_ratings(attacks, a.window, a.total_days)
        ratings_io.write_ratings(lists, os.path.join(out, "ratings"))
        stats = profile.matrix_stats(lists)
        ratings_io.write_results(stats, os.path.join(out, "matrix_stats"), model="linear")
    elif a.job == "ewma-backtest":
        hits = B.ewma_backtest(attacks, a.alpha, a.k, a.window, a.total_days)
        ratings_io.write_results(hits, os.path.join(out, "hits"), model="ewma", alpha=a.alpha, k=a.k)
        _show(hits)
    elif a.job == "alpha-sweep":
        sweep = B.alpha_sweep(attacks, a.alphas, a.k, a.window, a.total_days)
        (sweep.withColumn("model", F.lit("ewma")).withColumn("k", F.lit(a.k))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("model", "alpha").parquet(os.path.join(out, "hits")))
        table = B.compare_hit_counts(sweep, a.alphas)
        table.coalesce(1).write.mode("overwrite").option("sep", "\t").option("header", True) \
            .csv(os.path.join(out, "alpha_table"))
    elif a.job == "log-statistics":
        r = profile.dataset_totals(profile.daily_cardinalities(attacks)).collect()[0]
        print(f"source addresses {r.n_ips}, victims {r.n_victims}, subnets {r.n_subnets}")


if __name__ == "__main__":
    main()
