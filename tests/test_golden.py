"""Hand-worked results on the four-day log (window 3, target day 4)."""

import pytest
from pyspark.sql import functions as F

from threatcast.functions.subnet_code import subnet_id, subnet_text
from threatcast.operators import profile
from threatcast.operators.evaluation import evaluation_counts, ground_truth, hit_counts
from threatcast.plans.blacklists import ewma_blacklist, linear_blacklist

from fixtures import golden_attacks

W, N, DAYS = 3, 4, [4]


def _lists(df):
    return {(r.victim_id, r.subnet): (r.score, r.rank) for r in df.collect()}


def test_linear_scores_and_ranks(spark):
    got = _lists(linear_blacklist(golden_attacks(spark), None, W, N))
    assert got == {(1, "010.000.001"): (3, 1), (1, "010.000.003"): (3, 2), (1, "089.098.123"): (3, 3),
                   (1, "010.000.002"): (1, 4), (2, "089.098.123"): (5, 1), (2, "010.000.002"): (3, 2),
                   (2, "010.000.001"): (1, 3)}


def test_ewma_scores_and_ranks(spark):
    got = _lists(ewma_blacklist(golden_attacks(spark), 0.6, None, W, N))
    want = {(1, "010.000.003"): (0.6, 1), (1, "089.098.123"): (0.6, 2), (1, "010.000.001"): (0.336, 3),
            (1, "010.000.002"): (0.096, 4), (2, "089.098.123"): (0.84, 1), (2, "010.000.002"): (0.6, 2),
            (2, "010.000.001"): (0.096, 3)}
    assert got.keys() == want.keys()
    for key, (score, rank) in want.items():
        assert got[key][0] == pytest.approx(score) and got[key][1] == rank


@pytest.mark.parametrize("model,k,hits", [("linear", None, 5), ("ewma", None, 5),
                                          ("linear", 2, 3), ("ewma", 2, 2)])
def test_hits(spark, model, k, hits):
    a = golden_attacks(spark)
    lists = linear_blacklist(a, k, W, N) if model == "linear" else ewma_blacklist(a, 0.6, k, W, N)
    got = hit_counts(lists, ground_truth(a), DAYS).collect()
    assert [(r.target_day, r.hit_count) for r in got] == [(4, hits)]


@pytest.mark.parametrize("model,k,stats", [
    ("linear", None, (4, 2, 7, 8, 0.875)), ("linear", 2, (4, 2, 4, 8, 0.5)),
    ("ewma", 2, (3, 2, 4, 6, 4 / 6))])
def test_matrix_stats(spark, model, k, stats):
    a = golden_attacks(spark)
    lists = linear_blacklist(a, k, W, N) if model == "linear" else ewma_blacklist(a, 0.6, k, W, N)
    r = profile.matrix_stats(lists).collect()[0]
    assert (r.n_subnets, r.n_victims, r.n_ratings, r.matrix_size) == stats[:4]
    assert r.density == pytest.approx(stats[4])


def test_truth_counts(spark):
    a = golden_attacks(spark)
    r = evaluation_counts(linear_blacklist(a, None, W, N), ground_truth(a), DAYS).collect()[0]
    assert (r.n_attacks, r.n_subnet_attacks, r.n_predictions) == (6, 5, 7)


def test_daily_cardinalities_and_totals(spark):
    daily = profile.daily_cardinalities(golden_attacks(spark))
    got = sorted((r.log_day, r.n_ips, r.n_victims, r.n_subnets) for r in daily.collect())
    assert got == [(1, 3, 2, 2), (2, 2, 2, 2), (3, 4, 2, 3), (4, 5, 3, 2)]
    t = profile.dataset_totals(daily).collect()[0]
    assert (t.n_ips, t.n_victims, t.n_subnets) == (14, 9, 9)


def test_subnet_codec(spark):
    df = spark.createDataFrame([("089.098.123",), ("89.98.123",), ("1.2",), ("256.1.1",), (" 1.2.3",)], "subnet string")
    got = [r.c for r in df.select(subnet_id(F.col("subnet")).alias("c")).collect()]
    assert got == [1089098123, 1089098123, None, None, None]
    back = df.limit(1).select(subnet_text(subnet_id(F.col("subnet"))).alias("t")).collect()[0].t
    assert back == "089.098.123"


def test_row_dated_ahead_moves_every_victims_anchor(spark):
    from fixtures import GOLDEN_ROWS, attacks_frame
    from threatcast.operators.windows import anchor_report, attack_presence, with_age
    # Made-up misdated rows: file 3 carries a report dated one day ahead and one years old.
    rows = GOLDEN_ROWS + [(3, "2024-01-04", 1, "010.000.009.001"), (2, "2019-06-01", 2, "010.000.008.001")]
    a = attacks_frame(spark, rows)
    aged = {(r.victim_id, r.subnet, str(r.event_date)): (str(r.anchor), r.age)
            for r in with_age(attack_presence(a, W, N)).collect()}
    assert aged[(2, "010.000.002", "2024-01-03")] == ("2024-01-04", 1)
    assert aged[(2, "010.000.008", "2019-06-01")][1] > 1000
    lin = {(r.victim_id, r.subnet): r.score for r in linear_blacklist(a, None, W, N).collect()}
    assert lin[(2, "010.000.008")] < 0  # weights are not clamped
    assert lin[(1, "010.000.009")] == 3
    rep = anchor_report(a, "2024-01-01", W, N).collect()[0]
    assert (str(rep.anchor), rep.anchor_shift, rep.n_ahead) == ("2024-01-04", 1, 1)
