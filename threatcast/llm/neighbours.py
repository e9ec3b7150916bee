"""Approximate nearest neighbours by a permutation index.

A vector is represented by its nearest pivots, in order of nearness.  Blocks of vectors post these places
in one inverted file per pivot.  A query reads the files of its own pivots, ranks the block's vectors by
the footrule distance between both orders, and compares the closest ones exactly.  Equal vectors are indexed
once, with their smallest keys, so that many copies take no places from other vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatcast.llm.shared import stored

PIVOTS = 256  # vectors that the index is fitted on, at most
PREFIX = 64  # nearest pivots that represent a vector
SHARE, LEAST = 0.1, 200  # of a block's vectors that are compared exactly, and how many at least
BLOCK, QUERY_BLOCK = 10_000, 2000  # vectors and queries that one task holds


def usable(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows with a finite, non-zero vector of ``width`` components, and these vectors as doubles."""
    rows, vectors = [], []
    for row, value in enumerate(column):
        vector = np.array(value.values.to_numpy(zero_copy_only=False) if value.is_valid else [], float)
        if vector.size and np.isfinite(vector).all() and vector.any() and vector.size == width:
            rows.append(row)
            vectors.append(vector)
    return np.array(rows, np.int64), np.stack(vectors) if vectors else np.empty((0, width))


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors ** 2).sum(1, keepdims=True))


def places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The numbers of each vector's nearest pivots, nearest first."""
    return np.argsort(-(unit(vectors) @ pivots.T), axis=1, kind="stable")[:, :PREFIX]


def inverted_files(orders: np.ndarray, pivots: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For every pivot the vectors that it represents and its place in their order."""
    by_pivot = np.argsort(orders.ravel(), kind="stable")
    ends = np.searchsorted(orders.ravel()[by_pivot], np.arange(1, pivots))
    rows, place = np.divmod(by_pivot, orders.shape[1])
    return [*zip(np.split(rows, ends), np.split(place, ends))]


def footrule(order: np.ndarray, files: list, size: int) -> np.ndarray:
    """Distance of every vector's pivot order from ``order``, less a constant; absent pivots count as last."""
    distance = np.zeros(size, np.int64)
    for at, pivot in enumerate(order):
        rows, place = files[pivot]
        # Relative to a vector without this pivot, which is len(order) - at away here and saves nothing there.
        distance[rows] += np.abs(place - at) - (order.size - at) - (order.size - place)
    return distance


def nearest(vectors: DataFrame, every: int = 50, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors by cosine for each key that ``every`` divides.

    Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score``; ties go to the smaller key.  Null keys
    and vectors that are null, zero, of another length or hold null or non-finite components take no part.
    Of rows that share a key any one counts.
    """
    source = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(vector).alias("vector")).dropna().dropDuplicates(["id"])
    drawn = source.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(2 * PIVOTS).toArrow().combine_chunks().column(0)
    lengths = [len(v) for v in drawn if len(v)]
    width = max(set(lengths), key=lengths.count, default=0)
    pivots = unit(usable(drawn, width)[1][:PIVOTS])
    copy = F.row_number().over(Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id"))
    # One more than asked for, as a query is no neighbour of itself.
    copies = source.withColumn("copy", copy).where(F.col("copy") <= k + 1).groupBy(F.xxhash64("vector"), "vector")
    copies = stored(copies.agg(F.sort_array(F.collect_list("id")).alias("ids")).select(F.col("ids")[0].alias("id"), "ids", "vector"), "distinct-vectors")
    count = copies.count()
    queries = source.where(F.col("id") % every == 0)
    blocks, query_blocks = -(-count // BLOCK) or 1, -(-queries.count() // QUERY_BLOCK) or 1
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    others = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def search(held: pa.Table, asked: pa.Table) -> pa.Table:
        out = {"query_id": [np.empty(0, np.int64)], key: [np.empty(0, np.int64)], "score": [np.empty(0)]}
        (rows, found), (ask, queries) = (usable(t.column("vector"), width) for t in (held, asked))
        ids, ask = held.column("id").to_numpy()[rows], asked.column("id").to_numpy()[ask]
        copies = held.column("ids").combine_chunks()
        if ids.size and ask.size:
            files = inverted_files(places(found, pivots), len(pivots))
            lengths = np.sqrt((found ** 2).sum(1))
            compared = max(LEAST, int(SHARE * ids.size)) + 1
            for query, vector, order in zip(ask, queries, places(queries, pivots)):
                distance = footrule(order, files, ids.size)
                # All that tie with the last one are compared too.
                near = np.flatnonzero(distance <= np.partition(distance, compared)[compared]) if compared < ids.size else np.arange(ids.size)
                score = (found[near] * vector).sum(1) / (lengths[near] * np.sqrt((vector ** 2).sum()))
                best = np.lexsort((ids[near], -score))[:k + 1]
                same = [np.array(copies[int(row)].as_py(), np.int64) for row in rows[near[best]]]
                keys, score = np.concatenate(same), np.repeat(score[best], [s.size for s in same])
                best = np.lexsort((keys, -score))
                best = best[keys[best] != query][:k]
                for name, values in zip(out, (np.full(best.size, query), keys[best], score[best])):
                    out[name].append(values)
        return pa.table({name: np.concatenate(values) for name, values in out.items()})

    held = copies.select("id", "ids", "vector", block(blocks).alias("block"), others(query_blocks).alias("part"))
    asked = queries.select("id", "vector", others(blocks).alias("block"), block(query_blocks).alias("part"))
    found = (held.groupBy("block", "part").cogroup(asked.groupBy("block", "part"))
             .applyInArrow(search, f"query_id bigint, `{key}` bigint, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), key))
    return found.select("query_id", rank.alias("rank"), key, "score").where(F.col("rank") <= k)
