"""Top-k cut: salted two-stage ranking equals a single sort, hot victim included."""

import datetime
import random

from pyspark.sql import functions as F

from threatcast.operators.ranking import rank_per_victim, top_k_per_victim
from threatcast.plans.blacklists import ewma_blacklist, ewma_blacklists


def _ratings(spark):
    rnd = random.Random(4)
    rows = []
    # A made-up hot victim with thousands of subnets and many tied scores.
    for s in range(5000):
        rows.append((6, 7770007, "%03d.%03d.%03d" % (s % 256, s // 256, s % 7), float(rnd.randint(0, 40))))
    for v in range(30):
        for s in range(rnd.randint(1, 40)):
            rows.append((6 + v % 3, 1000 + v, "010.%03d.%03d" % (s, v), float(rnd.randint(0, 5))))
    return rows, spark.createDataFrame(rows, "target_day int, victim_id int, subnet string, score double")


def test_salted_top_k_equals_single_sort(spark):
    rows, df = _ratings(spark)
    want = {}
    for t, v, s, x in sorted(rows, key=lambda r: (r[0], r[1], -r[3], r[2])):
        want.setdefault((t, v), []).append(s)
    for k in (1, 50, 2000):
        got = {}
        for r in sorted(top_k_per_victim(df, k).collect(), key=lambda r: r.rank):
            got.setdefault((r.target_day, r.victim_id), []).append(r.subnet)
        assert got == {key: subs[:k] for key, subs in want.items()}


def test_cut_lists_move_ratings_once(spark):
    plan = top_k_per_victim(_ratings(spark)[1], 50)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Window [") == 1 and "Partial" in plan


def test_uncapped_ranks_are_a_permutation(spark):
    rows, df = _ratings(spark)
    ranks = rank_per_victim(df).filter("victim_id = 7770007").select("rank").collect()
    assert sorted(r.rank for r in ranks) == list(range(1, 5001))


def test_uncapped_ranks_equal_one_full_sort(spark):
    rows, df = _ratings(spark)
    want = {}
    for t, v, s, x in sorted(rows, key=lambda r: (r[0], r[1], -r[3], r[2])):
        want.setdefault((t, v), []).append(s)
    got = {}
    for r in sorted(rank_per_victim(df).collect(), key=lambda r: r.rank):
        got.setdefault((r.target_day, r.victim_id), []).append(r.subnet)
    assert got == want


def test_lists_of_several_decay_rates_move_each_pair_once(spark):
    days = [datetime.date(2025, 3, d) for d in range(1, 6)]
    rows = [(i, d + 1, day, v, f"10.{v}.{i % 23}.{i}", f"10.{v}.{i % 23}") for d, day in enumerate(days)
            for v in (1, 2) for i in range(d, 40, d + 2)]  # made up for the test
    attacks = spark.createDataFrame(rows, "line_id bigint, log_day int, event_date date, victim_id int, source_ip string, subnet string")
    lists = ewma_blacklists(attacks, (0.6, 0.95), k=7)
    assert "hashpartitioning(alpha" not in lists._jdf.queryExecution().executedPlan().toString()
    single = [ewma_blacklist(attacks, a, 7).select(F.lit(a).alias("alpha"), "*") for a in (0.6, 0.95)]
    expected = sorted(map(tuple, single[0].union(single[1]).collect()))
    assert sorted(map(tuple, lists.collect())) == expected and expected
    listed = attacks.where("subnet = '10.1.3'").select(F.lit(6).alias("target_day"), "victim_id", "subnet")
    some = ewma_blacklists(attacks, (0.6, 0.95), k=7, only=listed)
    assert sorted(map(tuple, some.collect())) == [r for r in expected if r[1:4] == (6, 1, "10.1.3")]
