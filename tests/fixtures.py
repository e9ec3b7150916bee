"""Small hand-made inputs shared by the tests."""

import datetime as dt

from pyspark.sql import functions as F

from threatcast.functions.parsing import subnet_of

# A four-day log (made up for the tests); with window 3 the only target day is 4.
GOLDEN_ROWS = [
    (1, "2024-01-01", 1, "010.000.001.001"), (1, "2024-01-01", 1, "010.000.001.002"),
    (1, "2024-01-01", 1, "010.000.002.001"), (1, "2024-01-01", 2, "010.000.001.001"),
    (2, "2024-01-02", 1, "010.000.001.001"), (2, "2024-01-02", 1, "010.000.001.001"),
    (2, "2024-01-02", 2, "089.098.123.007"), (3, "2024-01-03", 1, "089.098.123.007"),
    (3, "2024-01-03", 1, "010.000.003.001"), (3, "2024-01-03", 2, "010.000.002.001"),
    (3, "2024-01-03", 2, "089.098.123.008"), (4, "2024-01-04", 1, "010.000.001.005"),
    (4, "2024-01-04", 1, "010.000.001.006"), (4, "2024-01-04", 1, "010.000.001.006"),
    (4, "2024-01-04", 1, "089.098.123.009"), (4, "2024-01-04", 2, "010.000.001.001"),
    (4, "2024-01-04", 2, "089.098.123.007"), (4, "2024-01-04", 3, "010.000.001.001"),
]


def attacks_frame(spark, rows):
    """Typed attack rows from (log_day, date text, victim, source) tuples."""
    data = [(i, d, dt.date.fromisoformat(t), v, ip) for i, (d, t, v, ip) in enumerate(rows)]
    df = spark.createDataFrame(data, "line_id bigint, log_day int, event_date date, victim_id int, source_ip string")
    return df.withColumn("subnet", subnet_of(F.col("source_ip")))


def golden_attacks(spark):
    return attacks_frame(spark, GOLDEN_ROWS)


def quoted_line(date, victim, source, note="x"):
    """A well-formed 12-field log line (made up for the tests)."""
    fields = [date, "10:00:00", victim, "1", source, "80", "198.051.100.001", "22", "6", "S", "NL", note]
    return ",".join(f'"{f}"' for f in fields)
