"""Line cleaning rules: what is kept, what is quarantined and why."""

import datetime as dt

from fixtures import quoted_line
from threatcast.operators.cleaning import (classify_lines, parse_attack_lines, parse_rating_lines,
                                           rejected_attack_lines, usable_factors)

# Made-up log lines, one per rule.
LINES = [
    '"2024-01-01","x","1","x","010.000.001.001","x","x","x","x","x","x","x"',
    '"2024-01-01","","2","","010.000.001.001","","","","","","",""',
    '"2024-01-01","x","3","x","010.000.001.001","x","x","x","x","x","x","x",',
    '"2024-01-01","x",1234,"x","010.000.001.001","x","x","x","x","x","x","x"',
    '"2024-01-01","x","5","x","010.000.001.001","x","x","x","x","x","x"',
    '"2024-01-01","x","6","x","010.000.001.001","x","x","x","x","x","x",',
    '"2024-01-01","a,b","7","x","010.000.001.001","x","x","x","x","x","x","x"',
    '"2024-01-01",,"8","x","010.000.001.001","x","x","x","x","x","x","x"',
    '"2024-01-01","x","","x","010.000.001.001","x","x","x","x","x","x","x"',
    '"2024-01-01","x","10","x","nodot","x","x","x","x","x","x","x"',
    '"date","x","11","x","010.000.001.001","x","x","x","x","x","x","x"',
    '"2025-02-30","x","12","x","010.000.001.001","x","x","x","x","x","x","x"',
    '"2025-3-5","x","13","x","10.0.1.5","x","x","x","x","x","x","x",,,',
    '"03/05/2025","x","14","x","010.000.001.001","x","x","x","x","x","x","x"',
    '"2025-03-05","x"," 15","x","010.000.001.001","x","x","x","x","x","x","x"',
    '"2025-03-05","x","99999999999","x","010.000.001.001","x","x","x","x","x","x","x"',
    '"2025-03-05","x","N/A","x","010.000.001.001","x","x","x","x","x","x","x"',
    '"2025-03-05","x","2147483648","x","010.000.001.001","x","x","x","x","x","x","x"',
    '"2025-03-05","x","2147483647","x","1.2.3.4","x","x","x","x","x","x","nötë"',
    '',
]

REASONS = {5: "tokens", 6: "tokens", 7: "tokens", 8: "short_token", 9: "victim",
           10: "source", 11: "date", 12: "date", 14: "date", 15: "victim", 16: "victim",
           17: "victim", 18: "victim", 20: "tokens"}


def _lines(spark):
    return spark.createDataFrame([(i + 1, 1, v) for i, v in enumerate(LINES)],
                                 "line_id bigint, log_day int, value string")


def test_kept_lines_are_typed(spark):
    rows = {r.line_id: r for r in parse_attack_lines(_lines(spark)).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 13, 19]
    assert rows[4].victim_id == 23  # unquoted token loses its end characters
    assert rows[13].event_date == dt.date(2025, 3, 5)
    assert rows[13].subnet == "10.0.1"  # never re-padded
    assert rows[19].victim_id == 2147483647
    assert rows[1].source_ip == "010.000.001.001" and rows[1].subnet == "010.000.001"


def test_rejected_lines_name_first_broken_rule(spark):
    got = {r.line_id: r.reason for r in rejected_attack_lines(_lines(spark)).collect()}
    assert got == REASONS


def test_kept_and_rejected_cover_every_line_once(spark):
    lines = _lines(spark)
    kept = {r.line_id for r in parse_attack_lines(lines).collect()}
    rejected = {r.line_id for r in rejected_attack_lines(lines).collect()}
    assert not kept & rejected and kept | rejected == set(range(1, len(LINES) + 1))


def test_rating_lines(spark):
    # Made-up stored rating lines.
    values = ["1,089.098.123,0.99", "2,1.2.3,9.0E-4", "3,010.000.001,-0.25", "4,x,3",
              "5,010.000.001", "6,010.000.001,1,2", " 7,010.000.001,1", "8,010.000.001,n/a",
              "9,,1", "10,a,1e999", "11,a,+.5"]
    df = spark.createDataFrame([(i, "r", 6, v) for i, v in enumerate(values)],
                               "line_id bigint, run string, target_day int, value string")
    got = {r.victim_id: (r.subnet, r.score) for r in parse_rating_lines(df).collect()}
    assert got == {1: ("089.098.123", 0.99), 2: ("1.2.3", 9.0e-4), 3: ("010.000.001", -0.25),
                   4: ("x", 3.0), 11: ("a", 0.5)}


def test_usable_factors(spark):
    df = spark.createDataFrame(
        [(6, 1, [1.0] * 5), (6, 1, [1.0] * 5), (6, 2, None), (6, 3, [1.0] * 4), (6, 4, [1.0, None, 1.0, 1.0, 1.0])],
        "target_day int, victim_id int, features array<double>")
    assert [r.victim_id for r in usable_factors(df, "victim_id").collect()] == [1]


def test_line_breaks_are_part_of_a_line(spark):
    """A carriage return or line feed at the end of a field or line is never trimmed."""
    good = quoted_line("2025-03-05", "17", "010.000.001.001")
    lines = [good, good + ",", good + ",\r", quoted_line("2025-03-05", "17\r", "010.000.001.001"),
             quoted_line("2025-03-05\n", "17", "010.000.001.001"), quoted_line("0000-03-05", "17", "010.000.001.001")]
    raw = spark.createDataFrame([(i, 3, v) for i, v in enumerate(lines)], "line_id bigint, log_day int, value string")
    assert sorted(r["line_id"] for r in parse_attack_lines(raw).collect()) == [0, 1]


def test_rating_lines_are_split_once(spark):
    lines = spark.createDataFrame([(1, "1,010.000.001,2.5"), (1, "1,010.000.001"), (1, "x,010.000.001,1"), (1, "1,,1")],
                                  "target_day int, value string")  # made up for the test
    typed = parse_rating_lines(lines)
    assert [tuple(r) for r in typed.collect()] == [(1, 1, "010.000.001", 2.5)]
    plan = typed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(value") == 1 and plan.count("RLIKE") == 2


def test_only_single_fields_are_matched_by_pattern(spark):
    values = [quoted_line("2025-03-05", "23", "010.000.001.001") + end for end in ("", ",,", ",\U0001f600", ", ,")]  # made up for the test
    lines = spark.createDataFrame([(i, 1, v) for i, v in enumerate([*values, values[0].replace('"S"', "\U0001f600")])], "line_id bigint, log_day int, value string")
    typed = classify_lines(lines)
    assert [r["reason"] for r in typed.orderBy("line_id").collect()] == [None, None, "tokens", "tokens", "short_token"]
    plan = typed._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace" not in plan and "RLIKE(regexp" not in plan and "RLIKE(value" not in plan
