"""Exact join of documents whose word-shingle sets are similar, by partitioning the universe of shingles.

Two sets with a Jaccard similarity of 3/4 differ in at most a seventh of their summed sizes.  If shingles
are hashed into more segments than that, some segment holds the same subset of both.  So documents meet on
hashes of their segments' subsets, and each meeting is verified on the whole sets.

- Size bands: a set only meets its own band and the next, and each band has its own number of segments.
- Small bands use half as many segments that may differ in one shingle: they also index each subset with
  one shingle deleted.
- Allocation: large bands have spare segments, so that a set may leave out its costliest.  Towards the next
  band it leaves out the smallest subsets, which meet most others by chance; within its own band those that
  proved to be shared by the most sets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threatcast.llm.components import components
from threatcast.llm.shared import id_filter, in_few_tasks, may_hold, stored
from threatcast.llm.words import mix, shingle_sets

SMALL = 8  # segments up to which a band indexes deletions
COARSE = 4  # times that a parity is folded for a first comparison
BUCKET = 2_000_000  # shingles whose signatures one task matches
COMPARED = 4_000_000  # shingles for every eight tasks that compare parties; more tasks find more pairs twice


def _edges() -> np.ndarray:
    """First size of every band; sets whose sizes are similar enough are at most one band apart."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(edges[-1] * 4 // 3 + 1)
    return np.array(edges)


EDGES = _edges()


def _subsets(shingles: np.ndarray, segments: int, band: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and size of every segment's subset, and the segment of each shingle."""
    salted = mix(shingles + np.uint64(band))
    segment = (salted % np.uint64(segments)).astype(np.int64)
    halves = [np.bincount(segment, (half & np.uint64(0xFFFFFFFF)).astype(float), segments).astype(np.uint64)
              for half in (salted, salted >> np.uint64(32))]
    return halves[0] + (halves[1] << np.uint64(32)), np.bincount(segment, minlength=segments), segment


def signatures(shingles: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """What a set meets others on, in its own band and in the next, and how many of these it may leave out.

    Any two sets that are similar enough share a signature, also after one of them left out so many.
    """
    size = shingles.size
    own, found = int(np.searchsorted(EDGES, size, "right")) - 1, []
    for band in (own, own + 1):
        largest = int(EDGES[band + 1]) - 1
        differ = 2 * largest // 7
        name = lambda hashes, places: mix(hashes + (places + np.uint64(band << 40)) * np.uint64(0x9E3779B97F4A7C15))
        if differ < SMALL:
            segments = (differ + 2) // 2 if differ else 1
            hashes, _, segment = _subsets(shingles, segments, band)
            places = np.arange(segments, dtype=np.uint64)
            deleted = hashes[segment] - mix(shingles + np.uint64(band))
            every = [name(hashes, places)] + ([name(deleted, places[segment])] if differ else [])
            found.append((np.unique(np.concatenate(every)), 0))
            continue
        segments = differ + 1 + math.ceil((differ + 1) / 4)
        hashes, sizes, _ = _subsets(shingles, segments, band)
        filled = sizes > 0
        spare = segments - (size + min(largest, size * 4 // 3)) // 7 - int((~filled).sum()) - 1
        values = name(hashes, np.arange(segments, dtype=np.uint64))
        if spare < 0:  # empty subsets must count as equal, too
            found.append((values, 0))
        elif band == own:
            found.append((values[filled], spare))
        else:
            order = np.argsort(-sizes[filled], kind="stable")
            found.append((values[filled][order[:order.size - spare]], 0))
    return found


def fingerprint(shingles: np.ndarray) -> int:
    """One hash for the whole set."""
    return int(mix(np.array([mix(shingles).sum() ^ np.uint64(shingles.size)]))[0].view(np.int64)) if shingles.size else 0


def parity(shingles: np.ndarray) -> bytes:
    """One bit for each place that an odd number of shingles falls on; four to eight places for each shingle.

    Two sets differ in at least as many shingles as their parities differ in bits.
    """
    places = COARSE * max(16, 1 << (max(shingles.size, 1) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def differing_bits(one: bytes, other: bytes) -> int:
    """Bits in which two parities differ, the longer one folded to the length of the other."""
    one, other = (np.frombuffer(x, np.uint8) for x in sorted((one, other), key=len))
    while other.size > one.size:
        other = other[:other.size // 2] ^ other[other.size // 2:]
    return int(np.bitwise_count(one ^ other).sum())


def _folded(parities: np.ndarray, width: int) -> np.ndarray:
    """Parities, one a row, folded to ``width`` bytes."""
    return np.bitwise_xor.reduce(parities.reshape(len(parities), parities.shape[1] // width, width), axis=1)


def _sizes(docs: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            found = [(s.size, fingerprint(s), parity(s)) for _, s in shingle_sets(batch.column(1))]
            columns = (pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.binary())))
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", "size", "print", "parity"])

    return docs.mapInArrow(run, "id bigint, size bigint, print bigint, parity binary")


def _meetings(docs: DataFrame, buckets: int) -> DataFrame:
    """Groups of sets that share signatures: ``party`` (a hash of its members), ``print``, ``weight``, ``members``, ``spare``."""
    def index(batches):
        for batch in batches:
            seen, prints, spares, values = set(), [], [], []
            for _, found in shingle_sets(batch.column(1)):
                own = fingerprint(found)
                if found.size and own not in seen:  # copies meet others as one
                    seen.add(own)
                    for value, spare in signatures(found):
                        prints.append(np.full(value.size, own, np.int64))
                        spares.append(np.full(value.size, spare, np.int32))
                        values.append(value)
                if sum(map(len, values[-2:])) and len(values) >= 2000:
                    yield from packed(prints, spares, values)
                    prints, spares, values = [], [], []
            if values:
                yield from packed(prints, spares, values)

    def packed(prints, spares, values):
        """One row for each bucket, with every set named once.

        A negative count belongs to the same set as the count before it.  Within a bucket half of a signature is
        enough: the few sets that meet by chance are told apart later.
        """
        prints, spares, values = map(np.concatenate, (prints, spares, values))
        bucket = (values >> np.uint64(40)).astype(np.int64) % buckets
        order = np.argsort(bucket, kind="stable")
        rows = []
        for part in np.split(order, np.searchsorted(bucket[order], np.arange(1, buckets))):
            if part.size:
                other = np.append(True, np.diff(prints[part]) != 0)
                starts = np.flatnonzero(other | np.append(True, np.diff(spares[part]) != 0))
                counts = np.diff(starts, append=part.size) * np.where(other[starts], 1, -1)
                rows.append((bucket[part[0]], prints[part][other].tobytes(), spares[part][starts].tobytes(),
                             counts.astype(np.int32).tobytes(), values[part].astype(np.uint32).tobytes()))
        yield pa.RecordBatch.from_pydict(dict(zip(("bucket", "prints", "spares", "counts", "signatures"), map(list, zip(*rows)))))

    def match(table: pa.Table) -> pa.Table:
        read = lambda name, kind: np.concatenate([np.frombuffer(v.as_py(), kind) for v in table.column(name)])
        counts = read("counts", np.int32)
        prints, spares = read("prints", np.int64)[np.cumsum(counts > 0) - 1], read("spares", np.int32)
        values, owner = read("signatures", np.uint32), np.repeat(np.arange(counts.size), np.abs(counts))
        order = np.lexsort((prints[owner], values))
        values, owner = values[order], owner[order]
        new = np.append(True, (values[1:] != values[:-1]) | (prints[owner[1:]] != prints[owner[:-1]]))
        values, owner = values[new], owner[new]
        starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))[:values.size]
        members = np.diff(starts, append=values.size)
        shared = np.repeat(members > 1, members)
        owner, starts, members = owner[shared], np.cumsum(members[members > 1]) - members[members > 1], members[members > 1]
        if not starts.size:
            return pa.table({n: pa.array([], t) for n, t in (("party", pa.int64()), ("print", pa.int64()), ("weight", pa.int64()), ("members", pa.int64()), ("spare", pa.int32()))})
        party = mix(np.add.reduceat(mix(prints[owner].view(np.uint64)), starts))
        kept, first, weight = np.unique(party, return_index=True, return_counts=True)
        sizes = members[first]
        at = np.repeat(starts[first] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        return pa.table({"party": np.repeat(kept.view(np.int64), sizes), "print": prints[owner[at]], "weight": np.repeat(weight, sizes),
                         "members": np.repeat(sizes, sizes), "spare": spares[owner[at]]})

    rows = docs.mapInArrow(index, "bucket bigint, prints binary, spares binary, counts binary, signatures binary")
    return (rows.groupBy("bucket").applyInArrow(match, "party bigint, print bigint, weight bigint, members bigint, spare int")
            .groupBy("party", "print").agg(F.sum("weight").alias("weight"), F.max("members").alias("members"), F.min("spare").alias("spare")))


def _likely_pairs(table: pa.Table) -> pa.Table:
    """Pairs within each party that are in different components and that sizes and parities do not rule out.

    Every set that asks is compared with its whole party, block by block; only what passes leaves the task.
    """
    table = table.sort_by("party")
    party, prints, label, size = (table.column(c).to_numpy() for c in ("party", "print", "label", "size"))
    asks, raw = table.column("asks").is_valid().to_numpy(), table.column("parity").to_pylist()
    found = [np.empty((2, 0), np.int64)]
    for group in np.split(np.arange(party.size), np.flatnonzero(np.diff(party)) + 1):
        lengths = np.array([len(raw[i]) for i in group])
        bits = {n: np.frombuffer(b"".join(raw[i] for i in group[lengths == n]), np.uint8).reshape(-1, n) for n in np.unique(lengths)}
        for n, one in bits.items():
            rows = np.flatnonzero(asks[group[lengths == n]])
            for m, other in bits.items():
                fine = _folded(one[rows], min(n, m)), _folded(other, min(n, m))
                left, right = (_folded(x, min(n, m) // COARSE) for x in fine)
                step = max(1, (16 << 20) // max(right.size, 1))
                for start in range(0, rows.size, step):
                    mine, others = group[lengths == n][rows[start:start + step]], group[lengths == m]
                    most = (size[mine][:, None] + size[others][None]) // 7
                    near = np.bitwise_count(left[start:start + step, None] ^ right[None]).sum(2, dtype=np.int64) <= most
                    near &= (np.abs(size[mine][:, None] - size[others][None]) <= most) & (label[mine][:, None] != label[others][None])
                    i, j = np.nonzero(near)
                    for part in range(0, i.size, 1 << 14):
                        x, y = i[part:part + (1 << 14)], j[part:part + (1 << 14)]
                        close = np.bitwise_count(fine[0][start + x] ^ fine[1][y]).sum(1, dtype=np.int64) <= most[x, y]
                        found.append(np.sort([prints[mine[x[close]]], prints[others[y[close]]]], axis=0))
    a, b = np.unique(np.concatenate(found, axis=1), axis=1)
    return pa.table({"a": a, "b": b})


def _not_ruled_out(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` that sizes and parities leave possible."""
    @F.pandas_udf(T.IntegerType())
    def differing(one, other):
        return type(one)([differing_bits(x, y) for x, y in zip(one, other)], dtype="int32")

    for end in ("a", "b"):
        pairs = pairs.join(sizes.toDF(end, f"{end}_size", f"{end}_parity"), end)
    pairs = pairs.where("4 * least(a_size, b_size) >= 3 * greatest(a_size, b_size)")
    return pairs.where(7 * differing("a_parity", "b_parity") <= F.col("a_size") + F.col("b_size")).select("a", "b")


def _verified(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar enough."""
    pairs = stored(pairs, "set-pairs")
    needed = in_few_tasks(pairs.select("a").union(pairs.select("b")).distinct(), 2 * pairs.count())
    bits = id_filter(F.col("a"), needed)

    def sets(batches):
        for batch in batches:
            seen, rows = set(), []
            for _, found in shingle_sets(batch.column(1)):
                own = fingerprint(found)
                if own not in seen and may_hold(bits.value, np.array([own]))[0]:
                    seen.add(own)
                    rows.append((own, found.tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())], names=["print", "shingles"])

    @F.pandas_udf(T.BooleanType())
    def similar(one, other):
        def check(x, y):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            common = np.intersect1d(x, y, assume_unique=True).size
            return 100 * common >= 75 * (x.size + y.size - common)
        return type(one)([check(x, y) for x, y in zip(one, other)], dtype=bool)

    held = stored(docs.mapInArrow(sets, "print bigint, shingles binary").dropDuplicates(["print"]), "shingle-sets")
    joined = pairs.join(held.toDF("a", "one"), "a").join(held.toDF("b", "other"), "b")
    return joined.where(similar("one", "other")).select("a", "b")


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every row.

    Rows link if their sets of distinct five-word shingles have a Jaccard similarity of 3/4 or more; the
    component's id is the smallest key that links reach.  A text with fewer than five words is one shingle;
    one without words has none and links with nothing.  A null key keeps its row and has its own component
    (null) unless it links to others.
    """
    source = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    rows = stored(_sizes(source), "set-sizes")
    prints = rows.where("size > 0").groupBy("print").agg(F.min("id").alias("first"), F.first("size").alias("size"), F.first("parity").alias("parity"))
    sizes = stored(prints, "prints")
    total = rows.agg(F.sum("size")).first()[0] or 0
    met = stored(_meetings(source, total // BUCKET + 1), "set-meetings")

    # First every set meets the smallest of each party; most parties then turn out to be one component.
    heads = met.join(met.groupBy("party").agg(F.min("print").alias("head")), "party")
    pairs = heads.where("print != head").select(F.col("head").alias("a"), F.col("print").alias("b")).distinct()
    size_of = sizes.select("print", "size", "parity")
    links = stored(_verified(source, _not_ruled_out(pairs, size_of)), "links")
    label = components(links).toDF("print", "label")
    # In the others, sets of different components meet, but for the parties that a set may leave out.
    known = met.join(label, "print", "left").withColumn("label", F.coalesce("label", "print"))
    mixed = known.groupBy("party").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high").select("party")
    open_ = stored(known.join(mixed, "party"), "open-parties")
    dearest = Window.partitionBy("print").orderBy(F.desc("members"), "party").rowsBetween(Window.unboundedPreceding, 0)
    asking = open_.withColumn("left_out", F.sum("weight").over(dearest)).where("left_out > spare")
    asks = asking.select("party", "print", F.lit(True).alias("asks"))
    members = open_.select("party", "print", "label").join(asks, ["party", "print"], "left").join(size_of, "print")
    more = (members.withColumn("task", F.pmod("party", F.lit(8 * (total // COMPARED + 1))))
            .groupBy("task").applyInArrow(_likely_pairs, "a bigint, b bigint").distinct())
    links = links.union(stored(_verified(source, more), "more-links"))
    label = components(links).toDF("print", "label")

    grouped = sizes.join(label, "print", "left").withColumn("label", F.coalesce("label", "print"))
    least = grouped.groupBy("label").agg(F.min("first").alias("component"))
    found = rows.join(grouped.join(least, "label").select("print", "component"), "print", "left")
    return found.select(F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def keep_first(docs: DataFrame) -> DataFrame:
    """One document of each group of similar ones: that with the smallest id.  Documents without an id stay."""
    others = similar_groups(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)
