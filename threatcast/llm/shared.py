"""Intermediate tables in the shared folder, and a filter of bounded size for sets of ids."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatcast.llm.words import mix
from threatcast.session import fresh_dir

FILTER_BITS, MOST_BITS = 1 << 25, 1 << 30
CHUNKS = 64
TASK_ROWS = 250_000  # narrow rows that one task of a small table holds


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that a lost executor costs no recomputation."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_few_tasks(df: DataFrame, rows: int) -> DataFrame:
    """``df``, a grouped table of about so many narrow rows, with partitions merged where they would be tiny.

    Not for joins: a task would hold the memory of all partitions that it merges.
    """
    return df.coalesce(max(df.sparkSession.sparkContext.defaultParallelism, rows // TASK_ROWS))


def _slots(ids: np.ndarray, size: int) -> np.ndarray:
    """Two places in a filter of ``size`` bits for each id."""
    mixed = mix(ids.astype(np.int64).view(np.uint64))
    return np.stack([mixed, mixed >> np.uint64(32)]) % np.uint64(size)


def filter_size(count: int) -> int:
    """Bits of a filter that lets few other ids pass: 16 for each of ``count`` ids, and ``MOST_BITS`` at most."""
    return min(max(FILTER_BITS, 1 << (16 * count).bit_length()), MOST_BITS)


def id_filter(ids: Column, df: DataFrame, size: int = FILTER_BITS) -> Broadcast:
    """A Bloom filter of the ids, ``size`` bits long whatever their number.

    It lets a scan skip what nothing needs.  With very many ids more of it passes, never less.
    """
    def fill(batches):
        marks = np.zeros(size // 8, np.uint8)
        for batch in batches:
            at = _slots(batch.column(0).drop_null().to_numpy(zero_copy_only=False), size).ravel()
            np.bitwise_or.at(marks, at >> np.uint64(3), np.uint8(128) >> (at & np.uint64(7)).astype(np.uint8))
        if marks.any():
            parts = marks.reshape(CHUNKS, -1)
            yield pa.RecordBatch.from_pydict({"chunk": range(CHUNKS), "bits": [zlib.compress(p.tobytes(), 1) for p in parts]})

    def merge(tables: pa.Table) -> pa.Table:
        whole = np.zeros(size // CHUNKS // 8, np.uint8)
        for part in tables.column("bits"):
            whole |= np.frombuffer(zlib.decompress(part.as_py()), np.uint8)
        return pa.table({"chunk": tables.column("chunk").slice(0, 1), "bits": pa.array([zlib.compress(whole.tobytes(), 1)], pa.binary())})

    schema = "chunk bigint, bits binary"
    rows = df.select(ids.cast("bigint")).mapInArrow(fill, schema).groupBy("chunk").applyInArrow(merge, schema).collect()
    bits = np.zeros((CHUNKS, size // CHUNKS // 8), np.uint8)
    for row in rows:
        bits[row["chunk"]] = np.frombuffer(zlib.decompress(row["bits"]), np.uint8)
    return df.sparkSession.sparkContext.broadcast(bits.ravel())


def may_hold(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """False only for ids that the filter never took in."""
    at = _slots(ids, 8 * bits.size).astype(np.int64)
    return ((bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).all(axis=0)


def texts_of(docs: DataFrame, ids: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``text`` of the documents whose key is in the one column of ``ids``, which has no repeats."""
    bits = id_filter(F.col(ids.columns[0]), ids)

    def skim(batches):
        for batch in batches:
            yield batch.filter(pa.array(may_hold(bits.value, batch.column(0).to_numpy(zero_copy_only=False))))

    held = docs.select(F.col(key).cast("bigint").alias(key), F.col(text).alias(text)).where(F.col(key).isNotNull())
    return held.mapInArrow(skim, held.schema).join(ids.toDF(key), key)
