"""Finds passages that repeat across documents, and cuts the repeats out.

Every run of shingles has a smallest hash.  The Cartesian tree over the hashes groups all runs that share
one into a compact window, so a text needs only a few windows for all its passages.  Windows of different
documents with the same smallest hash are candidates.  Each is first tried with the smallest id; where those of
enough hash functions overlap, the shingles themselves are compared.  That document may hold only a part of a
passage that later ones share.  Windows that it does not explain are therefore grouped once more, by the minima
of the stretches beside the first minimum too, and so meet only where most of a passage is the same.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threatcast.llm.shared import filter_size, id_filter, may_hold, stored
from threatcast.llm.words import WIDTH, hash_words, mix, shingle_blocks, text_blocks

LEAST_WORDS = 50
THRESHOLD = 0.75
# Passages at the threshold share at least 2 of 6 minima in 99.5 % of cases, equal ones all 6.
HASHES, ENOUGH = 6, 2
STRETCHES = 3  # beside a minimum, each a quarter of a passage long, that every passage around it holds whole
PLACE_BITS = 26  # of a hash, or more in a longer text, that give way to the position of a minimum
_rng = np.random.default_rng(97)
FACTORS = _rng.integers(1 << 62, size=HASHES + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def smaller_neighbours(values: list[int]) -> tuple[list[int], list[int]]:
    """For each value the nearest smaller one on either side: the limits of its subtree in the Cartesian tree."""
    left, right, open_ = [-1] * len(values), [len(values)] * len(values), []
    for i, value in enumerate(values):
        while open_ and values[open_[-1]] > value:
            right[open_.pop()] = i
        if open_:
            left[i] = open_[-1]
        open_.append(i)
    return left, right


def running_minima(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of every ``length`` values in a row."""
    span = 1
    while span < length:
        step = min(span, length - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def compact_windows(hashes: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Position of every hash that is the smallest of some ``least`` in a row, and first and last of its window.

    Windows end at ``least`` from their minimum, as further positions belong to other windows as well.
    """
    none = np.empty(0, np.int64)
    if hashes.size < least:
        return none, none, none
    low = np.uint64((1 << max(PLACE_BITS, hashes.size.bit_length())) - 1)
    smallest = running_minima((hashes & ~low) | np.arange(hashes.size, dtype=np.uint64), least)
    starts = np.arange(smallest.size)
    whole = starts + least <= ends[np.searchsorted(ends, starts, "right")]
    minima = np.unique((smallest[whole] & low).astype(np.int64))
    # A value below all others marks where each text begins.
    marks = np.searchsorted(minima, ends[:-1])
    at = np.insert(minima, marks, ends[:-1] - 1)
    ranks = np.insert((hashes[minima] >> np.uint64(1)).astype(np.int64), marks, -1)
    left, right = (np.array(x, np.int64) for x in smaller_neighbours(ranks.tolist()))
    real = ranks >= 0
    first = at[left[real]] + 1
    last = np.append(at, hashes.size)[right[real]] - 1
    stop = ends[np.searchsorted(ends, minima, "right")] - 1
    # A mark stands one place before its text, so a window that it limits on the right ends there too.
    last = np.minimum(np.where(ranks[np.minimum(right[real], ranks.size - 1)] < 0, stop, last), stop)
    return minima, np.maximum(first, minima - least + 1), np.minimum(last, minima + least - 1)


def stretch_values(values: np.ndarray, smallest: np.ndarray, minima: np.ndarray, begins: np.ndarray, ends: np.ndarray, size: int):
    """Finer values for windows: places in ``minima``, and ``values`` mixed with the minima of the stretches beside them.

    ``smallest`` holds the minimum of the stretch of ``size`` shingles that begins at each place.  A passage around a
    minimum holds ``STRETCHES`` whole ones, some on its left and the others on its right.  Each way to divide them
    gives one value, where the text from ``begins`` to ``ends`` has room.
    """
    for left in range(STRETCHES + 1):
        fits = np.flatnonzero((minima - left * size >= begins) & (minima + (STRETCHES - left) * size < ends))
        finer = values[fits] ^ np.uint64(left)
        for stretch in range(STRETCHES):
            finer = mix(finer ^ smallest[minima[fits] + (stretch - left) * size + (stretch >= left)])
        yield fits, finer


def _windows(docs: DataFrame, least: int, finer_for: Broadcast | None = None) -> DataFrame:
    """``value`` (a minimum and its hash function), ``id``, and ``first`` and ``last`` shingle of every window.

    With a filter of windows (``value`` XOR ``id``) only these, under the finer values of ``stretch_values``.
    """
    size = max(least // (STRETCHES + 1), 1)

    def run(batches):
        for batch in batches:
            for block in shingle_blocks(batch.column(1)):
                ids = batch.column(0).slice(block.first, block.ends.size - 1).to_numpy()
                if finer_for is not None and block.hashes.size >= size:
                    smallest = running_minima(block.hashes * FACTORS[HASHES], size)
                for place, factor in enumerate(FACTORS[:HASHES]):
                    hashes = block.hashes * factor
                    minima, first, last = compact_windows(hashes, block.ends, least)
                    value = (hashes[minima] & ~np.uint64(7)) | np.uint64(place)
                    rows = np.searchsorted(block.ends, minima, "right") - 1
                    found = [(slice(None), value)]
                    if finer_for is not None:
                        held = may_hold(finer_for.value, value.view(np.int64) ^ ids[rows])
                        minima, first, last, value, rows = minima[held], first[held], last[held], value[held], rows[held]
                        found = stretch_values(value, smallest, minima, block.ends[rows], block.ends[rows + 1], size) if minima.size else []
                    for some, values in found:
                        begins = block.ends[rows[some]]
                        yield pa.RecordBatch.from_arrays([
                            pa.array(values.view(np.int64)), pa.array(ids[rows[some]]), pa.array((first[some] - begins).astype(np.int32)),
                            pa.array((last[some] - begins).astype(np.int32))], names=["value", "id", "first", "last"])

    return docs.mapInArrow(run, "value bigint, id bigint, first int, last int")


def _with_first(windows: DataFrame) -> DataFrame:
    """Each window beside that of the smallest id with the same value; rows arrive sorted, one value after another."""
    def run(batches):
        held = None
        for batch in batches:
            value, ids, first, last = (batch.column(i).to_numpy() for i in range(4))
            if not value.size:
                continue
            leads = np.flatnonzero(np.append(True, value[1:] != value[:-1]))
            lead = np.repeat(leads, np.diff(leads, append=value.size))
            source = np.stack([ids[lead], first[lead], last[lead]])
            if held is not None and held[0] == value[0]:
                source[:, lead == 0] = np.array(held[1:])[:, None]
            held = (value[-1], *source[:, -1])
            keep = source[0] != ids
            yield pa.RecordBatch.from_arrays([
                pa.array(value[keep]), *(pa.array(c[keep]) for c in (ids, first, last)),
                pa.array(source[0][keep]), *(pa.array(c[keep].astype(np.int32)) for c in source[1:])],
                names=["value", "id", "first", "last", "source", "source_first", "source_last"])

    ordered = windows.repartition("value").sortWithinPartitions("value", "id", "first")
    return ordered.mapInArrow(run, "value bigint, id bigint, first int, last int, source bigint, source_first int, source_last int")


def _spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """The shingles of each span (``id``, ``first``, ``last``) as ``shingles``."""
    by_text = stored(spans.groupBy("id").agg(F.collect_set(F.struct("first", "last")).alias("spans")), "passage-spans")
    bits = id_filter(F.col("id"), by_text)

    def skim(batches):
        for batch in batches:
            yield batch.filter(pa.array(may_hold(bits.value, batch.column(0).to_numpy())))

    def cut(batches):
        for batch in batches:
            for block in shingle_blocks(batch.column(1)):
                for row in range(block.ends.size - 1):
                    found = block.hashes[block.ends[row]:block.ends[row + 1]]
                    wanted = batch.column(2)[block.first + row].as_py()
                    yield pa.RecordBatch.from_pydict({
                        "id": pa.repeat(batch.column(0)[block.first + row], len(wanted)),
                        "first": pa.array([w["first"] for w in wanted], pa.int32()), "last": pa.array([w["last"] for w in wanted], pa.int32()),
                        "shingles": pa.array([found[w["first"]:w["last"] + 1].tobytes() for w in wanted], pa.binary())})

    texts = docs.mapInArrow(skim, docs.schema).join(by_text, "id")
    return texts.select("id", "text", "spans").mapInArrow(cut, "id bigint, first int, last int, shingles binary")


def similar_runs(shared: np.ndarray, least: int, threshold: float) -> list[tuple[int, int]]:
    """First and end of the longest runs, at least ``least`` long, that are similar enough.

    ``shared`` tells which shingles the other text has.  A run's similarity counts as many foreign shingles
    on the other side as on this one.  A run below the threshold is split at its longest foreign stretch.
    """
    found, waiting = [], [(0, shared.size)]
    while waiting:
        a, b = waiting.pop()
        own = np.flatnonzero(shared[a:b]) + a
        if own.size < least * threshold:
            continue
        a, b = int(own[0]), int(own[-1]) + 1
        if b - a >= least and own.size >= threshold * (2 * (b - a) - own.size):
            found.append((a, b))
        elif b - a >= least:
            widest = int(np.argmax(np.diff(own)))
            waiting += [(a, int(own[widest]) + 1), (int(own[widest + 1]), b)]
    return sorted(found)


def _unexplained(met: DataFrame, runs: DataFrame, least: int) -> DataFrame:
    """The windows of ``met`` that none of the ``runs`` covers."""
    known = runs.select("id", F.col("first_word").alias("from"), (F.col("end_word") - WIDTH).alias("to")).alias("known")
    common = F.least("last", "to") - F.greatest("first", "from") + 1
    return met.alias("met").join(known, (F.col("met.id") == F.col("known.id")) & (common >= least), "left_anti")


def _runs(docs: DataFrame, met: DataFrame, enough: int, least: int, threshold: float) -> DataFrame:
    """``id``, ``source``, ``first_word`` and ``end_word`` of the similar runs where windows of ``enough`` hash functions met."""
    met = met.withColumn("place", F.col("value").bitwiseAND(7).cast("int"))
    # Overlapping windows of one pair of documents form a group; enough hash functions must be in it.
    before = Window.partitionBy("id", "source").orderBy("first", "last", "place")
    reach = F.max("last").over(before.rowsBetween(Window.unboundedPreceding, -1))
    grouped = met.withColumn("opens", F.when(F.col("first") > reach, 1).otherwise(0))
    grouped = grouped.withColumn("group", F.sum("opens").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    pairs = stored(grouped.groupBy("id", "source", "group").agg(
        F.bit_count(F.bit_or(F.expr("shiftleft(1, place)"))).alias("places"), F.min("first").alias("first"), F.max("last").alias("last"),
        F.min("source_first").alias("source_first"), F.max("source_last").alias("source_last"))
        .where(F.col("places") >= enough).drop("places", "group"), "passage-pairs")
    other = pairs.select(F.col("source").alias("id"), F.col("source_first").alias("first"), F.col("source_last").alias("last"))
    spans = stored(_spans(docs, pairs.select("id", "first", "last").union(other)), "passage-shingles")

    @F.pandas_udf(T.ArrayType(T.ArrayType(T.IntegerType())))
    def compare(first, own, others):
        read = lambda raw: np.frombuffer(raw, np.uint64)
        return type(first)([
            [[a + start, b + start + WIDTH - 1] for a, b in similar_runs(np.isin(read(x), read(y)), least, threshold)]
            for start, x, y in zip(first, own, others)])

    own = spans.withColumnRenamed("shingles", "own")
    others = spans.toDF("source", "source_first", "source_last", "others")
    runs = pairs.join(own, ["id", "first", "last"]).join(others, ["source", "source_first", "source_last"])
    runs = runs.select("id", "source", F.explode(compare("first", "own", "others")).alias("run"))
    return stored(runs.select("id", "source", F.col("run")[0].alias("first_word"), F.col("run")[1].alias("end_word")), "passage-runs")


def find_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS,
                 threshold: float = THRESHOLD) -> DataFrame:
    """Passages of at least ``least_words`` words that a document with a smaller key has too.

    Returns ``key``, ``first_word``, ``end_word`` (exclusive) and ``source``, the key of the other document.
    Of the documents that share a passage, that with the smallest key is only ever a source.  Null keys take
    no part, and repeats within one document, or between rows of one key, do not count.
    """
    least = least_words - WIDTH + 1
    source = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text")).where("id is not null")
    met = stored(_with_first(_windows(source, least)), "passage-windows")
    runs = _runs(source, met, ENOUGH, least, threshold)
    # Windows that several documents still share are read again with that of the first holder, in finer groups.
    same = Window.partitionBy("value")
    open_ = _unexplained(met, runs, least).select("value", "id", "source", F.min("id").over(same).alias("low"), F.max("id").over(same).alias("high"))
    holders = F.array("id", F.when(F.col("id") == F.col("low"), F.col("source")))
    open_ = open_.where("low != high").select("value", F.explode(holders).alias("id")).where("id is not null")
    open_ = stored(open_.select(F.col("value").bitwiseXOR(F.col("id")).alias("window")), "passage-open")
    finer = _with_first(_windows(source, least, id_filter(F.col("window"), open_, filter_size(open_.count()))))
    more = stored(_unexplained(finer, runs, least), "passage-matches")
    again = more.select("id", "source").distinct()
    wider = more.union(met.join(again, ["id", "source"], "left_semi").select(more.columns))
    runs = runs.join(again, ["id", "source"], "left_anti").union(_runs(source, wider, 1, least, threshold))
    return runs.select(F.col("id").alias(key), "first_word", "end_word", "source").distinct()


def cut_words(text: str, spans) -> str:
    """The text without the words of the spans; what lies between the other words stays as it is."""
    _, data, offsets = next(text_blocks(pa.array([text])))
    words = np.append(hash_words(data, offsets)[2], data.size)
    keep = np.ones(data.size, bool)
    for span in spans:
        keep[words[span["first_word"]]:words[span["end_word"]]] = False
    return data[keep].tobytes().decode()


def drop_repeats(docs: DataFrame) -> DataFrame:
    """The documents without passages that another document keeps; those left without text go.

    ``n_chars``, if there is such a column, follows the text.
    """
    spans = find_repeats(docs).groupBy("doc_id").agg(F.collect_set(F.struct("first_word", "end_word")).alias("repeated words"))

    @F.pandas_udf(T.StringType())
    def cut(texts, lists):
        return type(texts)([cut_words(t, s) if s is not None and t else t for t, s in zip(texts, lists)])

    joined = docs.join(spans, "doc_id", "left")
    marked = F.col("repeated words").isNotNull()
    text = F.when(marked, cut("text", "repeated words")).otherwise(F.col("text"))
    left = joined.withColumn("text", text).where(~marked | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(marked, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return left.select(docs.columns)
