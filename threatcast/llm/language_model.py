"""N-gram language model in a log-frequency Bloom filter.

Counts are quantised to powers of ``BASE``.  An n-gram of level q is in the filter q times, each time with
its level; a reader probes level after level until one is missing, and so finds the count to within one
level.  Smoothed probabilities come from such probes alone.

The filter grows with the number of distinct n-grams.  It is broadcast in parts of bounded size, one after the
other: each pass over the texts keeps the levels of the n-grams that its part holds, and the last one scores.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatcast.llm.shared import stored
from threatcast.llm.words import mix, word_blocks

BASE = 2.0
LEVELS = 40
BITS_PER_ENTRY = 12
PART_BITS = 1 << 30  # of the filter that one broadcast holds
PROBES = 4
EVEN = ~np.uint64(1)  # tokens have even hashes, pairs of tokens odd ones
END = np.uint64(0x5851F42D4C957F2E)  # the token after a text's last word
PAIR = np.uint64(0x9E3779B97F4A7C15)
SEGMENT_BYTES = 1 << 21  # of text whose n-grams one task counts
HELD_GRAMS = 1 << 20  # that a task gathers before it counts them
BUCKET_BYTES = 1 << 23  # of text whose rare tokens one task counts
COMMON = 1 << 16  # at most so many tokens make up more than this fraction of all each
PAIR_WEIGHT = 0.1  # of the chance after the token before, against the token's own


def with_ends(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of every text: its words, closed by the end token."""
    return np.insert(words & EVEN, ends[1:], END), ends + np.arange(ends.size)


def pairs_of(tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of every token with the one before it; a text's first token follows the end token."""
    before = np.roll(tokens, 1)
    before[ends[:-1]] = END
    return mix(before * PAIR + tokens) | np.uint64(1)


def levels(counts: np.ndarray) -> np.ndarray:
    """Quantised counts: 1 for a count of 1, one more for each factor of ``BASE``."""
    return np.minimum(1 + np.floor(np.log(np.maximum(counts, 1)) / math.log(BASE) + 1e-9), LEVELS).astype(np.int64)


def _slots(grams: np.ndarray, level: int, width: int) -> np.ndarray:
    """Places of each n-gram at a level, within its segment of the filter."""
    mixed = mix(grams + np.uint64(level) * PAIR)
    step = (mixed >> np.uint64(32)) | np.uint64(1)
    return np.stack([(mixed + np.uint64(k) * step) % np.uint64(width) for k in range(PROBES)])


def probe(bits: np.ndarray, width: int, segments: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """The level of every n-gram, given its segment in ``bits``; 0 if its first level is missing."""
    found, left = np.zeros(grams.size, np.uint8), np.arange(grams.size)
    for level in range(1, LEVELS + 1):
        at = segments[left] * np.uint64(width) + _slots(grams[left], level, width)
        left = left[((bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)]
        if not left.size:
            break
        found[left] = level
    return found


def _packed(keys: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row for each key, holding its part of every column as bytes."""
    order = np.argsort(keys, kind="stable")
    found, starts = np.unique(keys[order], return_index=True)
    parts = ([x.tobytes() for x in np.split(c[order], starts[1:])] if found.size else [] for c in columns)
    return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), *(pa.array(p, pa.binary()) for p in parts)],
                                      names=["key", *(f"part{i}" for i in range(len(columns)))])


def _joined(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.concatenate([np.frombuffer(v.as_py(), kind) for v in table.column(name)])


def count_grams(texts: DataFrame, depth: int) -> DataFrame:
    """Counts of all tokens and token pairs: a row for each of 2 ** ``depth`` segments, by the hashes' first bits."""
    def packed(found: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(found), return_counts=True)
        return _packed(values >> np.uint64(64 - depth), values, counts.astype(np.int32))

    def grams(batches):
        for batch in batches:
            found, held = [], 0
            for block in word_blocks(batch.column(0)):
                tokens, ends = with_ends(block.hashes, block.ends)
                found += [tokens, pairs_of(tokens, ends)]
                held += 2 * tokens.size
                if held > HELD_GRAMS:
                    yield packed(found)
                    found, held = [], 0
            if found:
                yield packed(found)

    def add_up(table: pa.Table) -> pa.Table:
        values, place = np.unique(_joined(table, "part0", np.uint64), return_inverse=True)
        counts = np.bincount(place, _joined(table, "part1", np.int32)).astype(np.int64)
        return pa.table({"segment": table.column("key").slice(0, 1), "grams": pa.array([values.tobytes()], pa.binary()),
                         "counts": pa.array([counts.tobytes()], pa.binary())})

    return (texts.mapInArrow(grams, "key bigint, part0 binary, part1 binary").groupBy("key")
            .applyInArrow(add_up, "segment bigint, grams binary, counts binary"))


def _segments(batches):
    """Segment, n-grams and counts of every row of ``count_grams``."""
    for batch in batches:
        for i in range(len(batch)):
            segment, grams, counts = (batch.column(j)[i] for j in range(3))
            yield segment.as_py(), np.frombuffer(grams.as_buffer(), np.uint64), np.frombuffer(counts.as_buffer(), np.int64)


def level_totals(counted: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How many n-grams each level has and the sum of their counts, for tokens and for pairs."""
    shape = 2, LEVELS + 1

    def add_up(batches):
        number, total = np.zeros((2, math.prod(shape)))
        for _, grams, counts in _segments(batches):
            place = (grams & np.uint64(1)).astype(np.int64) * shape[1] + levels(counts)
            number += np.bincount(place, minlength=number.size)
            total += np.bincount(place, counts, number.size)
        yield pa.RecordBatch.from_pydict({"place": np.arange(number.size), "number": number, "total": total})

    found = np.zeros((2, math.prod(shape)))
    for row in (counted.mapInArrow(add_up, "place bigint, number double, total double").groupBy("place")
                .agg(F.sum("number").alias("number"), F.sum("total").alias("total")).collect()):
        found[:, row["place"]] = row["number"], row["total"]
    return found[0].reshape(shape), found[1].reshape(shape)


def common_tokens(counted: DataFrame, tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the tokens that make up at least one in ``COMMON`` of all; so there are no more than that."""
    def pick(batches):
        for _, grams, counts in _segments(batches):
            keep = (grams & np.uint64(1) == 0) & (counts * COMMON >= tokens)
            yield pa.RecordBatch.from_pydict({"token": grams[keep].view(np.int64), "count": counts[keep]})

    rows = counted.mapInArrow(pick, "token bigint, count bigint").toArrow()
    # The last entry is odd, so it equals no token; it makes every search end inside the table.
    hashes = np.append(rows.column("token").to_numpy().view(np.uint64), ~np.uint64(0))
    order = np.argsort(hashes)
    return hashes[order], np.append(rows.column("count").to_numpy(), 0)[order]


def _common_counts(common: tuple[np.ndarray, np.ndarray], tokens: np.ndarray) -> np.ndarray:
    """The count of each token that is common, 0 for others."""
    at = np.searchsorted(common[0], tokens)
    return np.where(common[0][at] == tokens, common[1][at], 0)


def rare_statistics(docs: DataFrame, common: Broadcast, buckets: int) -> DataFrame:
    """What the exact counts of tokens that are not common say about each row of ``row``, ``learns`` and ``text``.

    Per ``row`` with any such token, ``known`` (those with a count) and ``logs`` (their sum of log10(count + 1)).
    """
    def words(batches):
        for batch in batches:
            for block in word_blocks(batch.column(2)):
                tokens, ends = with_ends(block.hashes, block.ends)
                rows = np.repeat(np.arange(ends.size - 1), np.diff(ends))
                rare = _common_counts(common.value, tokens) == 0
                tokens, rows = tokens[rare], rows[rare]
                order = np.lexsort((tokens, rows))
                tokens, rows = tokens[order], rows[order]
                first = np.flatnonzero(np.append(True, (tokens[1:] != tokens[:-1]) | (rows[1:] != rows[:-1]))[:tokens.size])
                times, tokens, rows = np.diff(first, append=tokens.size).astype(np.int32), tokens[first], rows[first]
                ids, learns = (batch.column(i).slice(block.first, ends.size - 1).to_numpy(zero_copy_only=False) for i in (0, 1))
                yield _packed((tokens >> np.uint64(1)) % np.uint64(buckets), tokens, ids[rows], np.where(learns[rows], times, -times))

    def count(table: pa.Table) -> pa.Table:
        tokens, rows, times = (_joined(table, f"part{i}", k) for i, k in enumerate((np.uint64, np.int64, np.int32)))
        kinds, place = np.unique(tokens, return_inverse=True)
        held = np.bincount(place, np.maximum(times, 0), kinds.size)[place]
        times = np.abs(times)
        ids, row = np.unique(rows, return_inverse=True)
        sums = [np.bincount(row, w, ids.size) for w in (times * (held > 0), times * np.log10(held + 1))]
        return pa.Table.from_batches([_packed(ids % buckets, ids, *sums)])

    def add_up(table: pa.Table) -> pa.Table:
        ids, row = np.unique(_joined(table, "part0", np.int64), return_inverse=True)
        sums = [np.bincount(row, _joined(table, f"part{i}", np.float64), ids.size) for i in (1, 2)]
        return pa.table({"row": ids, "known": sums[0].astype(np.int64), "logs": sums[1]})

    packed = "key bigint, part0 binary, part1 binary, part2 binary"
    return (docs.mapInArrow(words, packed).groupBy("key").applyInArrow(count, packed)
            .groupBy("key").applyInArrow(add_up, "row bigint, known bigint, logs double"))


def filter_part(counted: DataFrame, width: int, first: int, last: int) -> np.ndarray:
    """The filter's segments from ``first`` up to ``last``, each of ``width`` bits."""
    def fill(batches):
        for segment, grams, counts in _segments(batches):
            level, marks = levels(counts), np.zeros(width, bool)
            for one in range(1, level.max() + 1):
                marks[_slots(grams[level >= one], one, width)] = True
            yield pa.RecordBatch.from_pydict({"segment": [segment], "bits": [np.packbits(marks, bitorder="little").tobytes()]})

    bits = np.zeros((last - first, width // 8), np.uint8)
    held = counted.where(F.col("segment").between(first, last - 1))
    for row in held.mapInArrow(fill, "segment bigint, bits binary").collect():
        bits[row["segment"] - first] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _grams_of(column: pa.Array):
    """For each run of texts: tokens, where each text's begin and end, and every token followed by its pair."""
    for block in word_blocks(column):
        tokens, ends = with_ends(block.hashes, block.ends)
        yield block.first, tokens, ends, np.stack([tokens, pairs_of(tokens, ends)], 1).ravel()


def text_levels(rows: DataFrame, part: Broadcast, width: int, depth: int, first: int, last: int) -> DataFrame:
    """Per ``row`` the levels of those of its n-grams that lie in one part of the filter, in the text's order."""
    def find(batches):
        for batch in batches:
            for start, _, ends, grams in _grams_of(batch.column(1)):
                segments = grams >> np.uint64(64 - depth)
                inside = (segments >= first) & (segments < last)
                found = probe(part.value, width, segments[inside] - np.uint64(first), grams[inside])
                limits = np.append(0, np.cumsum(inside))[2 * ends]
                yield pa.RecordBatch.from_pydict({
                    "row": batch.column(0).slice(start, ends.size - 1), "first": np.full(ends.size - 1, first),
                    "levels": pa.array([found[a:b].tobytes() for a, b in zip(limits[:-1], limits[1:])], pa.binary())})

    return rows.select("row", "text").mapInArrow(find, "row bigint, first bigint, levels binary")


def chances(found: np.ndarray, starts: np.ndarray, means: np.ndarray, tokens: int, texts: int,
            discount: tuple[float, float]) -> np.ndarray:
    """The chance of every token, given the levels of tokens and pairs and where texts start.

    A token's own chance is the mean count of its level, less the first ``discount``; the unknown token gets the
    second, what these leave, so all add up to 1.  Mixed with it is the chance after the token before.
    """
    counts, pairs = means[0][found[:, 0]], means[1][found[:, 1]]
    own = np.where(counts > 0, counts - discount[0], discount[1]) / max(tokens, 1)
    before = np.roll(counts, 1)
    before[starts] = texts
    after = np.minimum(pairs, np.minimum(before, counts)) / np.maximum(before, 1)
    return np.minimum(np.where(before > 0, (1 - PAIR_WEIGHT) * own + PAIR_WEIGHT * after, own), 1)


def score_documents(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text", part_bits: int = PART_BITS) -> DataFrame:
    """Score every text by a model of the texts that are not held out.

    Returns ``key``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (single tokens,
    exact counts, one added to each) and ``score`` (the model).  A null or empty text is its end token alone.
    Repeated rows and null keys each keep their own row.  ``docs`` is read several times and numbered by its
    order, so it must be a stored table.  ``part_bits`` bounds the memory of the filter's broadcasts; a smaller
    bound means more passes over the texts and the same scores.
    """
    share = docs.sparkSession.sparkContext.broadcast
    rows = docs.select(F.col(key).alias("key"), held_out.alias("held_out"), F.monotonically_increasing_id().alias("row"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    size, learnt = rows.agg(F.sum(F.octet_length("text") + 1), F.count_if(~F.col("held_out"))).first()
    size = size or 0
    depth = max(6, (size // SEGMENT_BYTES).bit_length())
    counted = stored(count_grams(rows.where("not held_out").select("text"), depth), "gram-counts")
    number, total = level_totals(counted)
    tokens, kinds = int(total[0].sum()), int(number[0].sum())
    # A false find may name a level that no n-gram has; it reads as the level's lowest count.
    means = np.where(number > 0, total / np.maximum(number, 1), BASE ** (np.arange(LEVELS + 1) - 1.0))
    means[:, 0] = 0
    off = min(max(number[0, 1] / max(kinds, 1), 0.1), 0.9)
    discount = off, max(off * kinds, 1)

    common = share(common_tokens(counted, tokens))
    rare = stored(rare_statistics(rows.select("row", (~F.col("held_out")).alias("learns"), "text"), common, size // BUCKET_BYTES + 1),
                  "rare-tokens")

    entries = int((number * np.arange(LEVELS + 1)).sum())
    width = max(1024, -(-BITS_PER_ENTRY * entries >> depth) // 64 * 64 + 64)
    step = max(1, part_bits // width)
    *earlier, last = range(0, 1 << depth, step)
    found = [stored(text_levels(rows, share(filter_part(counted, width, first, first + step)), width, depth, first, first + step),
                    "gram-levels") for first in earlier]
    if found:
        known = found[0]
        for one in found[1:]:
            known = known.union(one)
        known = known.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("first", "levels")))["levels"].alias("levels"))
        rows = rows.join(known, "row")
    else:
        rows = rows.withColumn("levels", F.array().cast("array<binary>"))
    part = share(filter_part(counted, width, last, 1 << depth))

    def score(batches):
        for batch in batches:
            sums = [np.empty((4, 0))]
            for start, words, ends, grams in _grams_of(batch.column(3)):
                segments = grams >> np.uint64(64 - depth)
                found_ = np.zeros(grams.size, np.uint8)
                here = segments >= last
                found_[here] = probe(part.value, width, segments[here] - np.uint64(last), grams[here])
                for i in range(ends.size - 1 if last else 0):
                    a, b = 2 * ends[i], 2 * ends[i + 1]
                    before = a + np.flatnonzero(~here[a:b])
                    order = np.argsort(segments[before] // np.uint64(step), kind="stable")
                    found_[before[order]] = np.frombuffer(b"".join(batch.column(4)[start + i].as_py()), np.uint8)
                counts = _common_counts(common.value, words)
                chance = chances(found_.reshape(-1, 2), ends[:-1], means, tokens, learnt, discount)
                sums.append(np.add.reduceat([np.ones(words.size), counts > 0, np.log10(counts + 1), np.log10(chance)], ends[:-1], axis=1))
            n, n_known, logs, scores = np.concatenate(sums, axis=1)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(3)), pa.array(n.astype(np.int64)), pa.array(n_known.astype(np.int64)), pa.array(logs), pa.array(scores)],
                names=["key", "held_out", "row", "n_tokens", "known_common", "logs_common", "score"])

    rows = rows.select("key", "held_out", "row", "text", "levels")
    schema = rows.select("key", "held_out", "row", *(F.lit(0).cast(t).alias(n) for n, t in (
        ("n_tokens", "long"), ("known_common", "long"), ("logs_common", "double"), ("score", "double")))).schema
    base = F.col("logs_common") + F.coalesce("logs", F.lit(0.0)) - F.col("n_tokens") * math.log10(tokens + kinds + 1)
    return rows.mapInArrow(score, schema).join(rare, "row", "left").select(
        F.col("key").alias(key), "held_out", "n_tokens", (F.col("known_common") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score")
