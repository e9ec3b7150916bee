"""Raw day-file text: reading numbered day files gives the same attacks as the table."""

import os
import tempfile

from pyspark.sql import functions as F

from threatcast.operators.cleaning import parse_attack_lines
from threatcast.sources.tables import read_attack_lines, read_daily_logs


def test_text_day_files_match_table(spark, small_tables):
    lines = read_attack_lines(spark, small_tables)
    root = tempfile.mkdtemp(prefix="threatcast-days-")
    days = sorted(r.log_day for r in lines.select("log_day").distinct().collect())
    for day in days:
        with open(os.path.join(root, str(day)), "w", encoding="utf-8") as out:
            for r in lines.filter(F.col("log_day") == day).orderBy("line_id").collect():
                out.write(r.value + "\n")
    from_text = parse_attack_lines(read_daily_logs(spark, root, days)).drop("line_id")
    from_table = parse_attack_lines(lines).drop("line_id")
    assert from_text.exceptAll(from_table).count() == 0
    assert from_table.exceptAll(from_text).count() == 0


def test_missing_day_file_is_an_error(spark):
    root = tempfile.mkdtemp(prefix="threatcast-days-")
    with open(os.path.join(root, "1"), "w", encoding="utf-8") as out:
        out.write('"2025-03-03","x","1","x","010.000.001.001","x","x","x","x","x","x","x"\n')
    try:
        read_daily_logs(spark, root, [1, 2]).count()
    except Exception as err:
        assert "2" in str(err)
    else:
        raise AssertionError("a missing day file must fail")


def test_day_number_comes_from_below_the_root(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="threatcast days-"), "2025")
    os.makedirs(os.path.join(root, "2"))
    for name in ("1", "2/0"):
        with open(os.path.join(root, name), "w", encoding="utf-8") as out:
            out.write(f"line of {name}\n")
    got = {(r.log_day, r.value) for r in read_daily_logs(spark, root + "/", [1, 2]).collect()}
    assert got == {(1, "line of 1"), (2, "line of 2/0")}
