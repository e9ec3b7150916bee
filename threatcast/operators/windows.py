"""Sliding training windows, presence, anchors and ages.

Window membership follows the day file (``log_day``); age follows the report
date (``event_date``).  Target day t uses files t-W..t-1 for t in W+1..N.

Presence is built without replicating raw lines: the typed attacks are first
reduced to one row per (victim, subnet, event_date) carrying a bit mask of the
day files it occurs in (a map-side combinable ``bit_or``, one mask for each 62 days), and only that reduced
table is expanded into the windows whose file range intersects the mask.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatcast.defaults import TOTAL_DAYS, WINDOW

PRESENCE_KEYS = ("victim_id", "subnet", "event_date")
MASK_DAYS = 62
REPORT_KEYS = ("log_day", "victim_id", "subnet", "source_ip", "event_date")


def daily_reports(attacks: DataFrame) -> DataFrame:
    """Distinct (log_day, victim_id, subnet, source_ip, event_date): one row per report.

    This is the first and only shuffle of the raw log in a backtest.  Copies of
    a line collapse map-side, and both the training presence and the next-day
    truth are derived from this one exchange, so the log is scanned once.
    """
    return attacks.select(*REPORT_KEYS).distinct()


def _window_days(day: F.Column, window: int, total_days: int) -> F.Column:
    """Target days whose window holds day file ``day`` (possibly empty)."""
    first = F.greatest(day + 1, F.lit(window + 1))
    last = F.least(day + window, F.lit(total_days))
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def training_windows(attacks: DataFrame, window: int = WINDOW,
                     total_days: int = TOTAL_DAYS) -> DataFrame:
    """Every kept line once per target day whose window contains its file."""
    days = _window_days(F.col("log_day"), window, total_days)
    return (attacks.filter(F.col("log_day").between(1, total_days - 1))
            .select(F.explode(days).alias("target_day"), *attacks.columns))


def attack_presence(attacks: DataFrame, window: int = WINDOW,
                    total_days: int = TOTAL_DAYS) -> DataFrame:
    """Distinct (target_day, victim_id, subnet, event_date) of each window."""
    reports = daily_reports(attacks)
    bases = range(1, max(total_days, 2), MASK_DAYS)
    # Days outside 1..N-1 lie in no window; they add no bit.  The test sits
    # inside the aggregate so the shared report exchange stays reusable.
    bits = [F.when(F.col("log_day").between(base, min(base + MASK_DAYS, total_days) - 1), F.expr(f"shiftleft(1L, log_day - {base})"))
            .otherwise(F.lit(0).cast("bigint")) for base in bases]
    masks = reports.groupBy(*PRESENCE_KEYS).agg(*(F.bit_or(bit).alias(f"_days{base}") for bit, base in zip(bits, bases)))

    def seen(target: F.Column) -> F.Column:
        """Whether a mask has a day of this target's window."""
        found = F.lit(False)
        for base in bases:
            first = target - (window + base)  # place of the window's first day in this mask
            days = F.least(F.lit(window), first + window, F.lit(MASK_DAYS))
            inside = F.call_function("shiftright", F.col(f"_days{base}"), F.greatest(first, F.lit(0))).bitwiseAND(
                F.call_function("shiftleft", F.lit(1).cast("bigint"), days) - 1) != 0
            found = found | ((first + window > 0) & (first < MASK_DAYS) & inside)
        return found

    targets = (F.sequence(F.lit(window + 1), F.lit(total_days)) if total_days > window else F.array().cast("array<int>"))
    return masks.select(F.explode(F.filter(targets, seen)).alias("target_day"), *PRESENCE_KEYS)


def window_anchors(presence: DataFrame, keys=("target_day",)) -> DataFrame:
    """Latest report date of each window, over all victims."""
    return presence.groupBy(*keys).agg(F.max("event_date").alias("anchor"))


def with_age(presence: DataFrame, keys=("target_day",)) -> DataFrame:
    """Presence rows with their window's anchor and age in days (never negative).

    The anchor table has one row per window, so it is broadcast: its size is
    bounded by the number of target days, not by the data.
    """
    anchors = window_anchors(presence, keys)
    return (presence.join(F.broadcast(anchors), list(keys))
            .withColumn("age", F.datediff("anchor", "event_date")))


def anchor_report(attacks: DataFrame, first_file_date: str, window: int = WINDOW,
                  total_days: int = TOTAL_DAYS) -> DataFrame:
    """Per target day: anchor, its shift past the last file date, lines dated ahead.

    The last file date of day t's window is ``first_file_date + (t - 2)`` days.
    """
    lines = training_windows(attacks, window, total_days)
    last_file = F.date_add(F.lit(first_file_date).cast("date"), F.col("target_day") - 2)
    return (lines.groupBy("target_day")
            .agg(F.max("event_date").alias("anchor"),
                 F.count_if(F.col("event_date") > last_file).alias("n_ahead"))
            .select("target_day", "anchor",
                    F.datediff("anchor", last_file).alias("anchor_shift"), "n_ahead"))
