"""URL filter: host and path rules first, then the ratio of two character language models.

One model learns from the URLs that the rules allow, the other from those that they block.  Both are
variable-order Markov models with Witten-Bell smoothing: a context that training never met falls back to
the next shorter one.  A URL without a rule is allowed if its log-likelihood difference per character
reaches a threshold, which is calibrated on the URLs that have one.  All steps are DataFrame operations.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatcast.llm.shared import stored

RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
ORDER = 3  # characters of context
# Letters, one symbol for all digits, some punctuation, one symbol for the rest, and both text edges.
PUNCTUATION = "./-_~%:"
ALPHABET = len(string.ascii_lowercase) + 1 + len(PUNCTUATION) + 1 + 2


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or end, in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or end; empty where the host is missing."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host (or a subdomain of it) and path prefix fit; null without one."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, prefix = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + prefix)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def character_grams(text: Column) -> Column:
    """Every character of the text, and its end, with the ``ORDER`` characters before it."""
    plain = F.regexp_replace(F.lower(text), r"[0-9]", "0")
    plain = F.regexp_replace(plain, rf"[^a-z0{PUNCTUATION.replace('-', chr(92) + '-')}]", "*")
    padded = F.concat(F.lit("^" * ORDER), plain, F.lit("$"))
    return F.regexp_extract_all(padded, F.lit(rf"(?=(.{{{ORDER + 1}}}))"), F.lit(1))


def gram_log_ratios(grams: DataFrame) -> DataFrame:
    """For each gram the log of its last character's probability, allowed over blocked.

    ``grams`` has ``gram`` and ``known`` (allow, block or null).  The result has at most
    ``ALPHABET ** (ORDER + 1)`` rows however many URLs there are.
    """
    classes = ("allow", "block")
    table = grams.groupBy("gram").agg(*(F.count(F.when(F.col("known") == c, 1)).alias(c) for c in classes))
    chance = {c: F.lit(1 / ALPHABET) for c in classes}
    for k in range(ORDER + 1):
        ending = Window.partitionBy(F.substring("gram", ORDER + 1 - k, k + 1))
        context = Window.partitionBy(F.substring("gram", ORDER + 1 - k, k))
        table = table.withColumns({f"{c}_{k}": F.sum(c).over(ending) for c in classes})
        # Each gram gives its share of its ending, so the shares add up to the distinct endings seen.
        table = table.withColumns({f"{c}_kinds_{k}": F.sum(F.when(F.col(c) > 0, F.col(c) / F.col(f"{c}_{k}")).otherwise(0.0)).over(context) for c in classes}
                                  | {f"{c}_all_{k}": F.sum(c).over(context) for c in classes})
        for c in classes:
            kinds, seen = F.col(f"{c}_kinds_{k}"), F.col(f"{c}_all_{k}")
            smooth = (F.col(f"{c}_{k}") + kinds * chance[c]) / (seen + kinds)
            table = table.withColumn(f"{c}_chance_{k}", F.when(seen > 0, smooth).otherwise(chance[c]))
            chance[c] = F.col(f"{c}_chance_{k}")
    return table.select("gram", F.log(chance["allow"] / chance["block"]).alias("ratio"))


def threshold(scored: DataFrame) -> float:
    """The score at which both known classes are equally many standard deviations from their mean.

    Zero if a class has no URLs.
    """
    found = {r["known"]: r for r in scored.where("known is not null").groupBy("known").agg(
        F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()}
    if len(found) < 2:
        return 0.0
    allow, block = found["allow"], found["block"]
    spread = allow["spread"] + block["spread"]
    share = block["spread"] / spread if spread else 0.5
    return block["mean"] + share * (allow["mean"] - block["mean"]) if math.isfinite(share) else 0.0


def filter_urls(pages: DataFrame, rules: dict[str, str] = RULES, key: str = "page_id", url: str = "url") -> DataFrame:
    """Judge every row's URL: ``key``, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    A null URL or one without ``://`` has an empty host and path and is judged like any other.  Repeated
    rows and null keys each keep their own row.
    """
    parts = pages.select(F.col(key).alias(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    parts = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))
    parts = parts.withColumns({"known": verdicts[F.col("rule")], "row": F.monotonically_increasing_id()})
    grams = parts.withColumn("gram", F.explode(character_grams(F.concat("host", "path"))))
    ratios = F.broadcast(gram_log_ratios(grams.select("known", "gram")))
    columns = [key, "host", "path", "rule", "known"]
    # A row's grams stay together, so they add up before the exchange.
    scored = stored(grams.join(ratios, "gram").groupBy("row", *columns).agg(F.avg("ratio").alias("score")), "url-scores")
    by_model = F.when(F.col("score") >= threshold(scored), "allow").otherwise("block")
    return scored.select(*columns[:-1], F.coalesce("known", by_model).alias("verdict"), "score")
