"""Hand-worked results: the shared list, list changes, hits by rank, decay rates side by side and long histories."""

import pytest

from threatcast.operators import profile
from threatcast.operators.evaluation import ground_truth
from threatcast.operators.windows import attack_presence
from threatcast.plans import backtests, blacklists

from fixtures import attacks_frame, golden_attacks

LISTS = "target_day int, victim_id int, subnet string, score double, rank int"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_shared_list_also_holds_for_unknown_victims(spark):
    """Three subnets attacked two victims each, one a single victim; victim 3 has no list of its own."""
    attacks = golden_attacks(spark)
    listed = blacklists.shared_list(attack_presence(attacks, 3, 4), 3)
    assert rows(listed) == [(4, "010.000.001", 2, 1), (4, "010.000.002", 2, 2), (4, "089.098.123", 2, 3)]
    found = backtests.shared_list_backtest(attacks.union(attacks), (1, 2, 3), 3, 5)
    assert rows(found) == [(1, 4, 6, 4), (1, 5, 0, 0), (2, 4, 6, 4), (2, 5, 0, 0), (3, 4, 6, 6), (3, 5, 0, 0)]


def test_changes_lead_from_one_day_to_the_next(spark):
    """A new score changes nothing, a victim without a list loses all, and the day before the first is empty."""
    lists = {5: {(1, "old")}, 6: {(1, "a"), (1, "b"), (2, "a")}, 7: {(1, "b"), (1, "c")}, 8: set(), 9: {(2, "a")}}
    table = spark.createDataFrame([(d, v, s, float(d), 1) for d, found in lists.items() for v, s in found], LISTS)
    changes = rows(blacklists.list_changes(table, range(6, 10)))
    assert (7, 1, "a", "removed") in changes and (7, 2, "a", "removed") in changes and (7, 1, "b", "added") not in changes
    held = set()
    for day in range(6, 10):
        added, removed = ({(v, s) for d, v, s, c in changes if (d, c) == (day, kind)} for kind in ("added", "removed"))
        assert removed <= held and not added & held
        held = held - removed | added
        assert held == lists[day]


def test_hits_by_rank_name_what_other_lists_miss(spark):
    """Of victim 1's three attacks on day 4, two come from the subnet ranked first and one from that ranked third."""
    truth = ground_truth(golden_attacks(spark), [4])
    lists = spark.createDataFrame([(4, 1, "010.000.001", 3.0, 1), (4, 1, "x", 2.0, 2), (4, 1, "089.098.123", 1.0, 3)], LISTS)
    others = lists.where("rank = 1")
    found = rows(backtests.hits_by_rank(lists, truth, others.union(others), ((1, 2), (3, 9)), [4, 5]))
    assert found == [(4, 1, 2, 2, 6, 2, 0, pytest.approx(2 / 6)), (4, 3, 9, 1, 6, 1, 1, pytest.approx(1 / 6)),
                     (5, 1, 2, 0, 0, 0, 0, None), (5, 3, 9, 0, 0, 0, 0, None)]
    lengths = spark.createDataFrame([(4, 1, 3)], "target_day int, victim_id int, n_listed int")
    assert found == rows(backtests.hits_by_rank(lists.where("rank <> 2"), truth, others, ((1, 2), (3, 9)), [4, 5], lengths))


def test_return_rates_count_every_later_day(spark):
    """One pair seen on days 1, 2 and 5 of 6, another on day 6 alone, which no later day follows."""
    log = [(1, "x", 1), (2, "x", 1), (2, "x", 1), (5, "x", 1), (6, "y", 1)]
    attacks = spark.createDataFrame(log, "log_day int, subnet string, victim_id int")
    assert rows(profile.return_rates(attacks, 6)) == [(1, 1, 1, 1, 1.0), (1, 2, 1, 0, 0.0), (1, 3, 1, 0, 0.0), (2, 2, 1, 0, 0.0), (3, 2, 1, 1, 1.0)]


def test_decay_rates_rank_differently(spark):
    """One attack today against four before: a fast decay prefers the first, a slow one the second.

    With alpha 0.9 today counts 0.9 and the earlier days 0.09 + 0.009 + 0.0009 + 0.00009; with alpha 0.3 they
    count 0.3 against 0.21 + 0.147 + 0.1029 + 0.07203.
    """
    log = [(5, "2024-01-05", 1, "010.000.001.001")] + [(d, f"2024-01-0{d}", 1, "010.000.002.001") for d in range(1, 5)]
    log += [(6, "2024-01-06", 1, "010.000.001.007"), (6, "2024-01-06", 1, "010.000.001.008"), (6, "2023-12-01", 1, "010.000.002.001")]
    attacks = attacks_frame(spark, log + log[:2])
    sweep = backtests.alpha_sweep(attacks, (0.3, 0.9), 1, 5, 7)
    assert rows(sweep) == [(0.3, 6, 1), (0.3, 7, 0), (0.9, 6, 2), (0.9, 7, 0)]
    assert [tuple(r) for r in backtests.compare_hit_counts(sweep, (0.3, 0.9)).collect()] == [(6, 1, 2), (7, 0, 0)]


@pytest.mark.parametrize("window,total_days", [(5, 17), (5, 130), (70, 130)])
def test_presence_in_histories_of_any_length(spark, window, total_days):
    """A pair seen on few days far apart, with one report date, so that all its windows come from one row."""
    days = [d for d in (1, 2, 16, 60, 61, 62, 63, 64, 99, 123, 124, 125, 129, 130, 131) if d <= total_days + 1]
    attacks = attacks_frame(spark, [(d, "2024-01-01", 1, "010.000.001.001") for d in days])
    expected = [t for t in range(window + 1, total_days + 1) if any(t - window <= d < t for d in days)]
    assert [r[0] for r in rows(attack_presence(attacks, window, total_days))] == expected


def test_changes_mark_each_entry_once_over_many_days(spark):
    rows = [(d, 1, "010.000.001") for d in range(5, 80) if d != 70] + [(67, 1, "010.000.002")]  # made up for the test
    changes = blacklists.list_changes(spark.createDataFrame(rows, "target_day int, victim_id int, subnet string"), range(6, 80))
    assert sorted(tuple(r) for r in changes.collect()) == [
        (6, 1, "010.000.001", "added"), (67, 1, "010.000.002", "added"), (68, 1, "010.000.002", "removed"),
        (70, 1, "010.000.001", "removed"), (71, 1, "010.000.001", "added")]
    plan = changes._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [victim_id" in plan and plan.count("Generate") == 1
