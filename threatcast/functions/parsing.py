"""Column expressions that parse raw log and rating text.

Log lines are not CSV: they are split on every comma, quotes included, after
trailing commas are removed, and each token is "unquoted" by dropping its first
and last character whatever they are.  A comma inside a quoted note therefore
adds a token and the line is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MAX = 2147483647

# A report date: 4-digit year, 1- or 2-digit month and day, dash separated.
DATE_PATTERN = r"^(?!0000)([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
# An integer id: 1 to 10 ASCII digits (the value is checked separately).
DIGITS_PATTERN = r"^[0-9]{1,10}\z"
# A finite decimal number, optionally signed, with optional fraction and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def line_tokens(value: Column) -> Column:
    """Tokens of a log line: strip all trailing commas, then split on every comma."""
    return F.split(F.rtrim(value, F.lit(",")), ",", -1)


def token(tokens: Column, position: int) -> Column:
    """Token at a 1-based position, null when the line is shorter."""
    return F.try_element_at(tokens, F.lit(position))


def unquote(tok: Column) -> Column:
    """Drop the first and last character of a token."""
    return F.substring(tok, F.lit(2), F.length(tok) - 2)


def int_id(text: Column) -> Column:
    """``text`` as an int when it is 1-10 ASCII digits no larger than 2^31-1, else null."""
    as_long = text.try_cast("bigint")
    return F.when(text.rlike(DIGITS_PATTERN) & (as_long <= F.lit(INT_MAX)),
                  as_long.cast("int"))


def calendar_date(text: Column) -> Column:
    """A real calendar date written year-month-day (4-digit year), else null.

    The shape is checked by pattern first; the strict date parser then rejects
    impossible days such as 2025-02-30 instead of rolling them over.
    """
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-M-d"))


def subnet_of(ip: Column) -> Column:
    """The /24 prefix: the address up to, not including, its last dot."""
    return F.regexp_extract(ip, r"(?s)^(.*)[.]", 1)


def finite_number(text: Column) -> Column:
    """``text`` as a double when it is a finite decimal number, else null."""
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & ~F.isnan(value)
                  & (F.abs(value) < F.lit(float("inf"))), value)
