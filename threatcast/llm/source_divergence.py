"""How far each source's vocabulary departs from its language's, and from each other source's.

The terms of a language are cut into blocks.  Within a block every source has a column of counts, 0 for terms
that it lacks.  The terms are reordered so that equal counts lie together, and each column is held as runs.
Two columns are compared run by run: where neither changes, one value times the length stands for all terms.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatcast.llm.shared import stored
from threatcast.llm.words import LETTER_CODES, hash_words, text_blocks

LEAST_TEXTS = 10  # a term needs so many texts of its language
TOP_TERMS = 10
SCALE, PRIOR = 1_000_000_000, 2  # shares are counted in billionths; PRIOR occurrences are added to each term
BUCKET_BYTES = 32 << 20  # of text, whose terms one task sums
CELLS = 2_000_000  # counts compared at once: terms times the sources of their language
COUNTED = ("lang", "bucket", "sources", "spelling", "texts", "holders", "places", "times")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def terms_of_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every text's distinct terms: row, hash, occurrences, and first byte and length within the column's data."""
    found, base = [[np.empty(0, np.int64)] * 5], 0
    for first, data, offsets in text_blocks(column):
        hashes, ends, at = hash_words(data, offsets, LETTER_CODES)
        rows = np.repeat(np.arange(offsets.size - 1), np.diff(ends))
        order = np.lexsort((hashes, rows))
        hashes, rows, at = hashes[order], rows[order], at[order]
        new = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1]))[:hashes.size])
        gaps = np.append(np.flatnonzero(LETTER_CODES[data] == 0), data.size)
        stops = np.minimum(gaps[np.searchsorted(gaps, at[new])], offsets[rows[new] + 1])
        found.append([rows[new] + first, hashes[new].view(np.int64), np.diff(new, append=hashes.size), at[new] + base, stops - at[new]])
        base += data.size
    return tuple(map(np.concatenate, zip(*found)))


def spell(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> bytes:
    """Stretches of ``data`` with A to Z as a to z, a space after each."""
    ends = np.cumsum(lengths + 1)
    flat = data[np.minimum(np.repeat(starts - ends + lengths + 1, lengths + 1) + np.arange(ends[-1]), data.size - 1)]
    flat = LOWER[flat]
    flat[ends - 1] = 32
    return flat.tobytes()


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where sorted rows begin to differ from the one before."""
    new = np.ones(columns[0].size, bool)
    if new.size:
        new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def count_terms(docs: DataFrame, buckets: int) -> DataFrame:
    """From ``lang``, ``source`` and ``text`` without nulls: each language's terms and their counts, packed by bucket.

    A row has the terms that some texts hold, for each the number of texts and of sources, and for each of these
    sources its place in ``sources`` and the occurrences.  Bucket 0 names every source, also those without terms.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, sources = (batch.column(i).dictionary_encode() for i in (0, 1))
            lang, source = (x.indices.to_numpy().astype(np.int64) for x in (langs, sources))
            texts = batch.column(2).cast(pa.large_binary())
            start = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset] if batch.num_rows else 0
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[start:]
            rows, hashes, times, at, lengths = terms_of_texts(texts)
            part = lang[rows] * buckets + (hashes >> 20) % buckets
            order = np.lexsort((source[rows], hashes, part))
            part, hashes, owner = part[order], hashes[order], source[rows[order]]
            terms, entries = _starts(part, hashes), _starts(part, hashes, owner)
            sums = np.add.reduceat(times[order], entries) if entries.size else times
            in_texts = np.diff(terms, append=order.size)
            holders = np.diff(np.searchsorted(entries, terms), append=entries.size)
            cuts = _starts(part)
            named = set()
            for first, last in zip(cuts, np.append(cuts[1:], order.size)):
                t, e = (slice(*np.searchsorted(x, (first, last))) for x in (terms, entries))
                code, bucket = divmod(int(part[first]), buckets)
                used, place = np.unique(owner[entries[e]], return_inverse=True)
                if bucket == 0:
                    named.add(code)
                    every = np.unique(source[lang == code])
                    used, place = every, np.searchsorted(every, used)[place]
                one = order[terms[t]]
                yield row(langs.dictionary[code], bucket, sources.dictionary.take(pa.array(used)), spell(data, at[one], lengths[one]),
                          in_texts[t], holders[t], place, sums[e])
            for code in set(np.unique(lang).tolist()) - named:
                every = sources.dictionary.take(pa.array(np.unique(source[lang == code])))
                yield row(langs.dictionary[code], 0, every, b"", *[np.empty(0, np.int64)] * 4)

    def row(lang, bucket, names, spelling, *numbers):
        return pa.RecordBatch.from_arrays(
            [pa.array([lang.as_py()], pa.string()), pa.array([bucket], pa.int64()), pa.array([names.to_pylist()], pa.list_(pa.string())),
             *(pa.array([x], pa.binary()) for x in (spelling, *(n.astype(np.int32).tobytes() for n in numbers)))], names=COUNTED)

    return docs.mapInArrow(run, "lang string, bucket bigint, sources array<string>, " + ", ".join(f"{c} binary" for c in COUNTED[3:]))


def common_terms(counted: DataFrame, least_texts: int) -> DataFrame:
    """One row for each language and bucket: the terms that enough texts hold, and each source's counts of them."""
    def run(table: pa.Table) -> pa.Table:
        lists = table.column("sources").to_pylist()
        names = sorted(set().union(*lists), key=str.encode)
        number = {name: i for i, name in enumerate(names)}
        read = lambda c: np.concatenate([np.frombuffer(v.as_py(), np.int32) for v in table.column(c)])
        owner = np.concatenate([np.array([number[n] for n in known], np.int64)[np.frombuffer(v.as_py(), np.int32)]
                                for known, v in zip(lists, table.column("places"))])
        data = b"".join(v.as_py() for v in table.column("spelling"))
        hashes, _, at = hash_words(np.frombuffer(data, np.uint8), np.array([0, len(data)]), LETTER_CODES)
        kinds, first, term = np.unique(hashes, return_index=True, return_inverse=True)
        enough = np.bincount(term, read("texts"), kinds.size) >= least_texts
        place = np.cumsum(enough) - 1
        term = np.repeat(term, read("holders"))
        held = enough[term]
        cells, place = np.unique(place[term[held]] * max(len(names), 1) + owner[held], return_inverse=True)
        times = np.bincount(place, read("times")[held], cells.size).astype(np.int64)
        terms, owner = np.divmod(cells, max(len(names), 1))
        spelled = [data[i:data.index(b" ", i)].decode() for i in at[first[enough]].tolist()]
        totals = np.bincount(owner, times, len(names)).astype(np.int64)
        return pa.table({
            "lang": table.column("lang").slice(0, 1), "bucket": table.column("bucket").slice(0, 1),
            "sources": pa.array([names], pa.list_(pa.string())), "totals": pa.array([totals], pa.list_(pa.int64())),
            "terms": pa.array([spelled], pa.list_(pa.string())),
            **{n: pa.array([x.tobytes()], pa.binary()) for n, x in (("term", terms), ("owner", owner), ("times", times))}})

    return counted.groupBy("lang", "bucket").applyInArrow(
        run, "lang string, bucket bigint, sources array<string>, totals array<bigint>, terms array<string>, term binary, owner binary, times binary")


def shares(counts: np.ndarray, total, kinds: int) -> np.ndarray:
    """1 + floor(SCALE * (counts + PRIOR) / (total + PRIOR * kinds)), in integers that never overflow."""
    whole, rest = np.divmod(counts.astype(np.int64) + PRIOR, np.int64(total + PRIOR * kinds))
    for _ in range(3):  # long division, three digits at a time
        digits, rest = np.divmod(rest * 1000, np.int64(total + PRIOR * kinds))
        whole = whole * 1000 + digits
    return whole + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def clustered(columns: np.ndarray) -> np.ndarray:
    """An order of the terms that puts equal counts together; columns with few different counts decide first."""
    kinds = [np.unique(column).size for column in columns]
    return np.lexsort(columns[np.argsort(kinds, kind="stable")[::-1]])


def run_starts(column: np.ndarray) -> np.ndarray:
    """Where the runs of equal values begin."""
    return np.flatnonzero(np.append(True, column[1:] != column[:-1])[:column.size])


def compare_columns(columns: list[tuple[np.ndarray, np.ndarray]], size: int) -> Iterator[tuple[int, int, int]]:
    """For each two columns, given as run starts and values: their places and the summed divergence."""
    for (i, (a, p)), (j, (b, q)) in itertools.combinations(enumerate(columns), 2):
        cuts = np.union1d(a, b)
        lengths = np.diff(cuts, append=size)
        values = divergence(p[np.searchsorted(a, cuts, "right") - 1], q[np.searchsorted(b, cuts, "right") - 1])
        yield i, j, int((values * lengths).sum())


def _audit(block: dict) -> Iterator[tuple[str, str, str, int]]:
    """Parts of every pair's sum and the foremost terms of every source, for the terms of one block.

    Yields source, part, item and value.
    """
    sources, totals = ([group[k] for group in block["groups"]] for k in ("source", "total"))
    number = {source: i for i, source in enumerate(sources)}
    term, owner, times = (np.frombuffer(block[c], np.int64) for c in ("term", "owner", "times"))
    owner = np.array([number[s] for s in block["sources"]], np.int64)[owner]
    names = np.array([*(t.encode() for t in block["terms"]), None], object)[:-1]
    sums, best = np.zeros((len(sources), len(sources)), np.int64), [[] for _ in sources]
    step = max(1, CELLS // len(sources))
    for start in range(0, names.size, step):
        a, b = np.searchsorted(term, (start, start + step))
        counts = np.zeros((len(sources), min(step, names.size - start)), np.int64)
        counts[owner[a:b], term[a:b] - start] = times[a:b]
        order = clustered(counts)
        counts, here = counts[:, order], names[start:start + step][order]
        starts = [run_starts(column) for column in counts]
        columns = [(a, shares(column[a], total, block["kinds"])) for a, column, total in zip(starts, counts, totals)]
        for i, j, value in compare_columns(columns, here.size):
            sums[i, j] += value
        common = shares(counts.sum(0), sum(totals), block["kinds"])
        for top, (a, p), column in zip(best, columns, counts):
            p = np.repeat(p, np.diff(a, append=here.size))
            more = np.flatnonzero((column > 0) & (p > common))
            values = divergence(p[more], common[more])
            if more.size > TOP_TERMS:  # all that tie with the last place stay
                held = values >= np.partition(values, more.size - TOP_TERMS)[more.size - TOP_TERMS]
                more, values = more[held], values[held]
            top[:] = sorted([*top, *zip((-values).tolist(), here[more])])[:TOP_TERMS]
    for i, j in itertools.permutations(range(len(sources)), 2):
        yield sources[i], "pair", sources[j], int(sums[min(i, j), max(i, j)])
    for source, top in zip(sources, best):
        for value, name in top:
            yield source, "term", name.decode(), -value


def _audit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            block = batch.slice(i, 1).to_pylist()[0]
            columns = list(zip(*_audit(block))) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array([block["lang"]] * len(columns[0]), pa.string()), *(pa.array(c, t) for c, t in zip(columns, [pa.string()] * 3 + [pa.int64()]))],
                names=["lang", "source", "part", "item", "value"])


def audit_sources(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                  least_texts: int = LEAST_TEXTS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` of what sets each source apart.

    Terms are runs of letters, A to Z as a to z; a language keeps those in at least ``least_texts`` of its texts.
    Part ``pair`` has every other source of the language with its divergence, part ``term`` the ten terms that the
    source uses more than its language.  Null texts, languages and sources count as empty.  A language without
    kept terms has divergences of 0, and one with a single source has no pairs.
    """
    filled = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    size = filled.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = stored(common_terms(count_terms(filled, size // BUCKET_BYTES + 1), least_texts), "source-terms")
    kinds = blocks.groupBy("lang").agg(F.sum(F.size("terms")).alias("kinds"))
    groups = (blocks.select("lang", F.explode(F.arrays_zip("sources", "totals")).alias("group"))
              .groupBy("lang", F.col("group.sources").alias("source")).agg(F.sum("group.totals").alias("total"))
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("groups")))
    parts = blocks.drop("totals").join(kinds, "lang").join(groups, "lang").mapInArrow(
        _audit_blocks, "lang string, source string, part string, item string, value bigint")
    whole = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = whole.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))
