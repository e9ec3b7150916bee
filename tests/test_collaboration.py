"""Attack probabilities, coordinated subnets and neighbours' lists, against brute force on small logs made up for the tests."""

import datetime as dt
import itertools
import math
import random

import pytest
from threatcast.operators.evaluation import ground_truth
from threatcast.plans import probabilities
from threatcast.plans.blacklists import linear_ratings

from fixtures import attacks_frame

DAYS = 8


@pytest.fixture(scope="module")
def attacks(spark):
    """Subnets that come back to some victims, a repeated line and one that is dated ahead."""
    draw = random.Random(5)
    habits = [(v, f"010.000.{s:03d}.001", draw.random() ** 2) for v in range(25) for s in draw.sample(range(40), 12)]
    date = lambda day: str(dt.date(2024, 1, 1) + dt.timedelta(day - 1))
    rows = [(d, date(d), v, ip) for d in range(1, DAYS + 1) for v, ip, often in habits if draw.random() < often]
    return attacks_frame(spark, [*rows, rows[0], (2, date(4), 3, "010.000.001.009")]).checkpoint()


def test_probabilities_beat_the_overall_share_and_ignore_the_future(attacks):
    found = probabilities.attack_probabilities(attacks, 3, DAYS).collect()
    truth = {(r["target_day"], r["victim_id"], r["subnet"]) for r in ground_truth(attacks).collect()}
    assert {r["target_day"] for r in found} == set(range(5, DAYS + 1))
    assert all(0 < r["probability"] < 1 and r["attacked"] == (tuple(r)[:3] in truth) for r in found)
    share = sum(r["attacked"] for r in found) / len(found)
    loss = lambda chance: -sum(math.log(chance(r) if r["attacked"] else 1 - chance(r)) for r in found)
    assert loss(lambda r: r["probability"]) < 0.95 * loss(lambda r: share)
    before = {tuple(r)[:4] for r in found if r["target_day"] <= 6}
    earlier = probabilities.attack_probabilities(attacks.where("log_day < 6"), 3, DAYS).where("target_day <= 6").collect()
    assert {tuple(r)[:4] for r in earlier} == before
