"""Two-pass external shuffle of a corpus into shards.

The first pass scatters the rows over memory-sized buckets by seeded hashes.  The second shuffles each
bucket in memory (Fisher-Yates) and writes it.  A row's shard depends only on its key and the number of
shards, so one more shard takes rows from the others and moves none between them.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatcast.session import fresh_dir

BUCKET_BYTES = 16 << 20


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard with the highest hash for this key."""
    drawn = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.struct(F.xxhash64(F.lit(seed), key, s).alias("drawn"), s.alias("shard")))
    return F.array_max(drawn)["shard"]


def write_shards(docs: DataFrame, shards: int, folder: str, key: str = "doc_id", text: str = "text",
                 seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write all rows as Parquet, partitioned by ``shard``, in a random order that the seed fixes; returns them.

    ``bucket`` and ``place`` give each row's bucket within the shard and its place there.  Rows with equal
    keys share a shard, null keys included.  Columns of ``docs`` with these three names are left out.
    """
    docs = docs.drop("shard", "bucket", "place")
    total = docs.agg(F.sum(F.octet_length(text) + 64)).first()[0] or 0
    buckets = max(1, math.ceil(total / shards / bucket_bytes))
    scattered = docs.withColumns({
        "shard": shard_of(F.col(key), shards, seed),
        "bucket": F.pmod(F.xxhash64(F.lit(seed + 1), F.col(key), F.col(text)), F.lit(buckets)).cast("int"),
    })
    schema = f"{', '.join(f'`{n}` {t}' for n, t in scattered.dtypes)}, place int"

    def shuffle(group: pa.Table) -> pa.Table:
        shard, bucket = (group.column(c)[0].as_py() for c in ("shard", "bucket"))
        # Rows arrive in any order, so a fixed order comes first: a repeated task then writes the same bucket.
        marks = [zlib.crc32((t.as_py() or "").encode()) for t in group.column(text)]
        ids = group.column(key).cast(pa.string()).fill_null("").to_numpy(zero_copy_only=False).astype(str)
        order = np.lexsort((marks, ids))
        order = np.random.default_rng([seed, shard, bucket]).permutation(order)
        return group.take(pa.array(order)).append_column("place", pa.array(np.arange(order.size), pa.int32()))

    shuffled = scattered.groupBy("shard", "bucket").applyInArrow(shuffle, schema)
    shuffled.write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(shuffled.schema).parquet(folder)


def read_slots(written: DataFrame) -> DataFrame:
    """Add ``slot``, each row's gapless place in its shard, to rows that :func:`write_shards` wrote."""
    sizes = written.groupBy("shard", "bucket").count()
    before = F.coalesce(F.sum("count").over(Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("shard", "bucket", before.alias("start"))
    return written.join(starts, ["shard", "bucket"]).withColumn("slot", F.col("start") + F.col("place"))


def shard_report(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Shard the documents and say where each row went, read from the written files."""
    folder = fresh_dir(docs.sparkSession, "shards")
    written = write_shards(docs.select("doc_id", "text"), shards, folder)
    # The texts stay where they are: only their sizes and checksums meet the buckets' starts.
    rows = read_slots(written.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), "shard", "bucket", "place"))
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"),
        F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"),
        shard_of(F.col("doc_id"), shards + 1).cast("int").alias("grown_shard"))
