"""The experiment on text day files, by function and by command, and the lists of victims that a saved model lacks."""

import os
import tempfile

import numpy as np
import pytest
from threatcast.sources.tables import read_daily_logs

from fixtures import quoted_line

DAYS = 8


def day_lines(day):
    """Log lines made up for the tests: repeat attackers, one of them without a first part, and broken lines."""
    date = f"2025-03-{day + 2:02d}"
    out = [quoted_line(date, str(100 + v), f"010.{v:03d}.{(s * day) % 7:03d}.{s:03d}") for v in range(4) for s in range(5)]
    return [*out, quoted_line(date, "100", ".5"), out[0], '"short"', ""]


@pytest.fixture(scope="module")
def logs():
    folder = os.path.join(tempfile.mkdtemp(prefix="threatcast-logs-"), "run=5", "a+b (c), d", "2024")
    for day in range(1, DAYS + 1):
        os.makedirs(os.path.join(folder, str(day)))
        with open(os.path.join(folder, str(day), "part-0"), "w") as file:
            file.write("\n".join(day_lines(day)) + "\n")
    return folder


def test_days_are_read_below_any_folder(spark, logs):
    counts = {r["log_day"]: r["count"] for r in read_daily_logs(spark, logs, range(1, DAYS + 1)).groupBy("log_day").count().collect()}
    assert counts == {day: len(day_lines(day)) for day in range(1, DAYS + 1)}
