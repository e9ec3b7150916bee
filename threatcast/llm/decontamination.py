"""Finds benchmark items inside documents: MinHash containment search, then exact shingle containment.

A short item inside a long document hardly shows in the document's own MinHash.  So items are partitioned
by size, and documents are sketched in blocks about as long as the items of each partition.  An item and a
block that share a minimum share a shingle, so every such meeting is real and worth verifying.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatcast.llm.shared import id_filter, may_hold, stored
from threatcast.llm.words import shingle_blocks, shingle_sets

THRESHOLD = 0.75
# An item meets the blocks that hold it in at least 3 of 8 sketch places, so 24 miss one in 80,000.
PLACES = 24
_rng = np.random.default_rng(41)
FACTORS = _rng.integers(1 << 62, size=PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SALTS = _rng.integers(1 << 62, size=PLACES, dtype=np.uint64)


def block_minima(shingles: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's row and, by place, the smallest hash of its every block of ``length`` shingles."""
    counts = -(-np.diff(ends) // length)
    rows = np.repeat(np.arange(counts.size), counts)
    starts = ends[rows] + length * (np.arange(rows.size) - np.repeat(np.cumsum(counts) - counts, counts))
    if not rows.size:
        return rows, np.empty((PLACES, 0), np.uint64)
    return rows, np.stack([np.minimum.reduceat(shingles * f, starts) for f in FACTORS])


def _places(minima: np.ndarray, length: int) -> np.ndarray:
    """Sketch values that also tell their place and size partition."""
    return minima ^ (SALTS[:, None] + np.uint64(length))


def _pairs(keys, values, names) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.asarray(values, np.uint64).view(np.int64))], names=names)


def item_shingles(items: DataFrame, key: str, text: str) -> DataFrame:
    """Every item's distinct shingles: ``key``, ``size`` and ``shingle``; items without words have none."""
    def sets(batches):
        for batch in batches:
            for row, found in shingle_sets(batch.column(1)):
                yield pa.RecordBatch.from_arrays([
                    pa.repeat(batch.column(0)[row], found.size), pa.array(np.full(found.size, found.size)),
                    pa.array(found.view(np.int64))], names=[key, "size", "shingle"])

    source = items.select(key, text).where(F.col(key).isNotNull()).dropDuplicates([key])
    return source.mapInArrow(sets, f"`{key}` {dict(items.dtypes)[key]}, size bigint, shingle bigint")


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", item_key: str = "item_id", text: str = "text",
               threshold: float = THRESHOLD) -> DataFrame:
    """Pairs of a document and an item of whose shingles it holds at least ``threshold``.

    Returns ``key``, ``item_key``, ``shared`` and ``size`` (shingles) and ``containment``.  Rows with a null
    key take no part; documents that share a key count as one, and of items that share one any is taken.
    An item with fewer than five words only matches a document that has the same words and no others.
    """
    shingles = stored(item_shingles(items, item_key, text), "item-shingles")
    lengths = [int(r[0]) for r in shingles.select(F.expr("1 << cast(log2(size) as int)")).distinct().collect()]

    def sketch_items(batches):
        for batch in batches:
            found = batch.column(2).to_numpy().view(np.uint64)
            length = 1 << np.log2(batch.column(1).to_numpy()).astype(np.int64)
            for place, factor in enumerate(FACTORS):
                values = (found * factor) ^ (SALTS[place] + length.astype(np.uint64))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array(np.full(found.size, place)), pa.array((found * factor >> np.uint64(1)).view(np.int64)),
                    pa.array(values.view(np.int64))], names=[item_key, "place", "rank", "value"])

    id_type = dict(items.dtypes)[item_key]
    sketches = stored(shingles.mapInArrow(sketch_items, f"`{item_key}` {id_type}, place bigint, rank bigint, value bigint")
                      .groupBy(item_key, "place").agg(F.min_by("value", "rank").alias("value")).select(item_key, "value"), "item-sketches")
    wanted = id_filter(F.col("value"), sketches)

    def meet(batches):
        for batch in batches:
            for block in shingle_blocks(batch.column(1)):
                ids = batch.column(0).slice(block.first, block.ends.size - 1).to_numpy()
                for length in lengths:
                    rows, minima = block_minima(block.hashes, block.ends, length)
                    values = _places(minima, length)
                    hit = may_hold(wanted.value, values.ravel()).reshape(values.shape)
                    yield _pairs(ids[np.broadcast_to(rows, values.shape)[hit]], values[hit], [key, "value"])

    source = docs.select(F.col(key).cast("bigint").alias(key), F.col(text).alias("text")).where(F.col(key).isNotNull())
    candidates = stored(source.mapInArrow(meet, f"`{key}` bigint, value bigint").join(sketches, "value")
                        .select(key, item_key).distinct(), "leak-candidates")
    needed, known = id_filter(F.col(key), candidates), id_filter(F.col("shingle"), shingles)

    def verify(batches):
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(needed.value, batch.column(0).to_numpy())))
            for row, found in shingle_sets(batch.column(1)):
                found = found[may_hold(known.value, found)]
                if found.size:
                    yield _pairs(np.full(found.size, batch.column(0)[row].as_py()), found, [key, "shingle"])

    held = source.mapInArrow(verify, f"`{key}` bigint, shingle bigint").distinct()
    shared = held.join(shingles, "shingle").groupBy(key, item_key, "size").agg(F.count("*").alias("shared"))
    found = shared.where(F.col("shared") >= threshold * F.col("size")).join(candidates, [key, item_key], "left_semi")
    return found.select(key, item_key, "shared", "size", (F.col("shared") / F.col("size")).alias("containment"))


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; those without an id stay."""
    return docs.join(find_leaks(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
