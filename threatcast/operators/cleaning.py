"""Line cleaning: typed attack rows, a quarantine of rejected lines, rating lines.

Every rule is a JVM expression evaluated once per line; a malformed line never
fails the run, it is classified and routed to the quarantine instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatcast.functions.parsing import (calendar_date, finite_number, int_id,
                                          line_tokens, subnet_of, token, unquote)

# Rejection reasons, in the order the rules are checked.
REASONS = ("tokens", "short_token", "victim", "source", "date")

ATTACK_COLUMNS = ("line_id", "log_day", "event_date", "victim_id", "source_ip", "subnet")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``reason`` (null for kept lines) and the typed fields of kept lines.

    A line is kept when it has exactly 12 tokens after trailing commas are
    removed, every token has at least two characters, field 3 unquotes to an
    integer victim id, field 5 to a dotted source and field 1 to a real date.
    """
    staged = lines.withColumn("_tokens", line_tokens(F.col("value")))
    t = F.col("_tokens")
    fields = F.struct(
        (F.size(t) == 12).alias("_arity_ok"),
        F.exists(t, lambda x: F.length(x) < 2).alias("_short"),
        int_id(unquote(token(t, 3))).alias("victim_id"),
        unquote(token(t, 5)).alias("source_ip"),
        calendar_date(unquote(token(t, 1))).alias("event_date"),
    )
    # Parsing through a one-element generator computes every field once per
    # line: Catalyst cannot inline generator output into the kept/rejected
    # filters that follow, which would otherwise re-parse the line per use.
    parsed = staged.select(*lines.columns, F.inline(F.array(fields)))
    reason = (
        F.when(~F.col("_arity_ok"), F.lit("tokens"))
        .when(F.col("_short"), F.lit("short_token"))
        .when(F.col("victim_id").isNull(), F.lit("victim"))
        .when(F.instr(F.col("source_ip"), ".") == 0, F.lit("source"))
        .when(F.col("event_date").isNull(), F.lit("date"))
    )
    return parsed.select(
        *lines.columns,
        reason.alias("reason"),
        "event_date",
        "victim_id",
        "source_ip",
        subnet_of(F.col("source_ip")).alias("subnet"),
    )


def parse_attack_lines(lines: DataFrame) -> DataFrame:
    """Kept lines as ``line_id, log_day, event_date, victim_id, source_ip, subnet``.

    Repeated lines stay repeated; deduplication is each job's own business.
    """
    return classify_lines(lines).filter(F.col("reason").isNull()).select(*ATTACK_COLUMNS)


def rejected_attack_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: one row per dropped line with the first rule it breaks."""
    return (classify_lines(lines).filter(F.col("reason").isNotNull())
            .select("line_id", "log_day", "reason", "value"))


def parse_rating_lines(rating_lines: DataFrame, empty_subnets: bool = False) -> DataFrame:
    """Stored ``victim,subnet,score`` lines as typed rows; malformed lines dropped.

    A line is kept when it splits into exactly three comma-separated fields: an
    integer victim id, a non-empty subnet (exact text) and a finite number.
    Nothing is trimmed.  With ``empty_subnets`` the subnet may be empty.
    """
    extra = [c for c in rating_lines.columns if c != "value"]
    # As with log lines, each generator computes its columns once per line, not again for every use.
    split = rating_lines.select(*extra, F.inline(F.array(F.struct(F.split(F.col("value"), ",", -1).alias("_parts")))))
    p = F.col("_parts")
    fields = F.struct(F.size(p).alias("_n"), int_id(token(p, 1)).alias("victim_id"),
                      token(p, 2).alias("subnet"), finite_number(token(p, 3)).alias("score"))
    typed = split.select(*extra, F.inline(F.array(fields)))
    ok = ((F.col("_n") == 3) & F.col("victim_id").isNotNull()
          & ((F.length("subnet") > 0) | F.lit(empty_subnets)) & F.col("score").isNotNull())
    return typed.filter(ok).select(*extra, "victim_id", "subnet", "score")


def usable_factors(factors: DataFrame, key: str, rank: int = 5, finite: bool = False) -> DataFrame:
    """Factor vectors that have exactly ``rank`` non-null components; copies once.

    With ``finite`` the components must also be finite numbers.
    """
    number = (lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) if finite else (lambda x: x.isNotNull())
    ok = F.col("features").isNotNull() & (F.size("features") == rank) & F.forall("features", number)
    return factors.filter(ok).select("target_day", key, "features").dropDuplicates()
