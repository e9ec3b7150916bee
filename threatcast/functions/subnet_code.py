"""Integer codes of /24 subnets, as used by the factorisation job.

``a.b.c`` with each group 1-3 ASCII digits no larger than 255 encodes to
``1000000000 + a*1000000 + b*1000 + c``: ``089.098.123`` -> 1089098123, and the
unpadded ``89.98.123`` gives the same id.  Decoding writes zero-padded octets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUBNET_PATTERN = r"^([0-9]{1,3})[.]([0-9]{1,3})[.]([0-9]{1,3})\z"


def subnet_id(subnet: Column) -> Column:
    """Integer id of a subnet text, null when it is not three octets."""
    octets = [F.regexp_extract(subnet, SUBNET_PATTERN, i).try_cast("int") for i in (1, 2, 3)]
    ok = subnet.rlike(SUBNET_PATTERN) & octets[0].between(0, 255) \
        & octets[1].between(0, 255) & octets[2].between(0, 255)
    code = F.lit(1000000000) + octets[0] * 1000000 + octets[1] * 1000 + octets[2]
    return F.when(ok, code.cast("int"))


def subnet_text(code: Column) -> Column:
    """Zero-padded subnet text of an integer id."""
    rest = code - F.lit(1000000000)
    return F.format_string("%03d.%03d.%03d", (rest / 1000000).cast("int"),
                           ((rest / 1000).cast("int") % 1000), rest % 1000)
