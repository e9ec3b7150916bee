"""The day-file stream equals the batch jobs, also across a stop and restart."""

import os
import tempfile
import time

from pyspark.sql import functions as F

from threatcast.operators.cleaning import parse_attack_lines, rejected_attack_lines
from threatcast.plans.backtests import ewma_backtest
from threatcast.plans.blacklists import ewma_blacklist
from threatcast.streaming.attack_stream import AttackStreamJob
from threatcast.streaming.restart_audit import audit_restart

from fixtures import quoted_line


def _day_lines(day):
    # Made-up log lines: a few victims, repeat attackers, one bad line per day.
    date = "2025-03-%02d" % (2 + day)
    out = []
    for v in range(3):
        for s in range(day % 4 + 3):
            out.append(quoted_line(date, str(100 + v), "010.%03d.%03d.%03d" % (v, (s + day) % 9, s)))
    out.append(quoted_line(date, str(100), "010.000.001.001"))
    out.append('"bad line"')
    return out


def _land(spark, landing, days):
    os.makedirs(landing, exist_ok=True)
    base = time.time() - 100
    line_id = 0
    for day in days:
        rows = []
        for value in _day_lines(day):
            rows.append((line_id, day, value))
            line_id += 1
        tmp = os.path.join(landing + "-tmp", str(day))
        spark.createDataFrame(rows, "line_id bigint, log_day int, value string").coalesce(1) \
            .write.mode("overwrite").parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        target = os.path.join(landing, "day-%02d.parquet" % day)
        os.replace(os.path.join(tmp, part), target)
        os.utime(target, (base + day, base + day))


def test_stream_matches_batch_after_restart(spark):
    root = tempfile.mkdtemp(prefix="threatcast-stream-")
    landing, ckpt = os.path.join(root, "landing"), os.path.join(root, "ckpt")
    job = AttackStreamJob(os.path.join(root, "out"), alpha=0.9, k=3)
    _land(spark, landing, range(1, 9))
    job.start(spark, landing, ckpt).awaitTermination()
    # More day files arrive after a stop; the restarted stream resumes.
    _land(spark, landing, range(9, 13))
    job.start(spark, landing, ckpt).awaitTermination()

    lines = spark.read.parquet(landing)
    attacks = parse_attack_lines(lines)
    assert job.attacks(spark).exceptAll(attacks).count() == 0
    assert attacks.exceptAll(job.attacks(spark)).count() == 0
    assert job.quarantine(spark).count() == rejected_attack_lines(lines).count()

    hits = {r.target_day: r.hit_count for r in job.hits(spark).collect()}
    want = {r.target_day: r.hit_count for r in ewma_backtest(attacks, 0.9, 3, 5, 12).collect()}
    assert hits == want
    lists = job.lists(spark)
    batch = ewma_blacklist(attacks, 0.9, 3, 5, 12)
    assert lists.filter("target_day <= 12").exceptAll(batch).count() == 0
    assert batch.exceptAll(lists).count() == 0
    assert lists.filter("target_day = 13").count() > 0


def _batch(spark, day):
    return spark.createDataFrame([(i, day, v) for i, v in enumerate(_day_lines(day))], "line_id bigint, log_day int, value string")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_each_list_appears_after_its_fifth_day_and_stays(spark):
    """Day by day; the last batch runs twice, and a day that comes again with other lines changes no list."""
    job = AttackStreamJob(tempfile.mkdtemp(prefix="threatcast-stream-"), k=3)
    for day in range(1, 8):
        job.handle_batch(_batch(spark, day), day)
        published = {r[0] for r in job.lists(spark).select("target_day").distinct().collect()}
        assert published == set(range(6, day + 2))
        assert job.window_days(spark) == set(range(max(1, day - 4), day + 1))
    before = [_rows(f(spark)) for f in (job.attacks, job.quarantine, job.lists, job.hits, job.cardinalities)]
    job.handle_batch(_batch(spark, 7), 7)
    assert before == [_rows(f(spark)) for f in (job.attacks, job.quarantine, job.lists, job.hits, job.cardinalities)]
    job.handle_batch(_batch(spark, 7).limit(2), 8)
    assert before[2] == _rows(job.lists(spark))


def test_missing_day_publishes_no_list(spark):
    job = AttackStreamJob(tempfile.mkdtemp(prefix="threatcast-stream-"), k=3)
    for day in (1, 2, 4, 5, 6):
        job.handle_batch(_batch(spark, day), day)
    assert job.lists(spark).count() == 0


def test_audit_finds_a_replayed_delivery_unchanged(spark):
    root = tempfile.mkdtemp(prefix="threatcast-audit-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    for delivery in (1, 2, 3):
        lines = _day_lines(delivery) if delivery != 2 else ['"header only"']
        part = os.path.join(root, str(delivery))
        spark.createDataFrame([(i, delivery, v, delivery) for i, v in enumerate(lines)],
                              "line_id bigint, log_day int, value string, delivery int").coalesce(1).write.parquet(part)
        target = os.path.join(landing, f"{delivery}.parquet")
        os.replace(next(os.path.join(part, f) for f in os.listdir(part) if f.endswith(".parquet")), target)
        os.utime(target, (1000 + delivery, 1000 + delivery))
    kept = {d: len(_day_lines(d)) - 1 for d in (1, 3)}
    assert _rows(audit_restart(spark, landing, root, 2)) == [
        (1, False, kept[1], 1, kept[1], 1, True), (2, True, 0, 1, 0, 1, True), (3, False, kept[3], 1, kept[3], 1, True)]


def test_a_day_file_in_one_split_is_parsed_by_several_tasks(spark):
    rows = [(i, 1, quoted_line("2025-03-03", str(100 + i), "010.000.%03d.001" % i)) for i in range(100)]  # made up for the test
    job = AttackStreamJob(tempfile.mkdtemp(prefix="threatcast-stream-"))
    lines = spark.createDataFrame(rows, "line_id bigint, log_day int, value string").coalesce(1)
    assert job.store_lines(lines, 0) == [1]
    assert len(spark.read.parquet(job.path("attacks")).inputFiles()) > 1
    assert job.attacks(spark).exceptAll(parse_attack_lines(lines)).count() == 0
    assert job.attacks(spark).count() == 100
