"""Ranks all documents for each of many short texts by the weighted terms that they share.

Both sides form a tree.  A node of documents holds, for each term, the most that any of them gives it; a node of
items holds all their terms.  So two nodes have a bound that no pair below them exceeds.  Where it stays under the
weakest score that every one of these items already has among its best, the whole batch of pairs is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatcast.llm.shared import stored
from threatcast.llm.words import BYTE_CODES, word_blocks

BEST = 10
TERM_CODES = BYTE_CODES.copy()
TERM_CODES[[b for b in range(128) if not chr(b).isalnum()]] = 0  # terms are runs of letters, digits and non-ASCII
ITEM_TERMS = 20_000  # terms of the items that are searched at once, all items together
FAN = 16  # children of a node
SCOUTS = 16  # one document in so many is scored first, to learn what scores an item can count on
DOCUMENTS, LENGTH = -1, -2  # in place of a term: documents with any terms, and all their terms
SPARSE = "id bigint, length bigint, terms binary, times binary, term bigint, held bigint"


class Items(NamedTuple):
    """Terms of every item, one item after another; where each begins; where each node of ``FAN`` items begins."""

    terms: np.ndarray
    starts: np.ndarray
    node_terms: np.ndarray
    node_starts: np.ndarray


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places from each start on, as many as its length says."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def plant(lists: list[np.ndarray]) -> Items:
    """The tree over items, which are given by their terms and have at least one each."""
    nodes = [np.unique(np.concatenate(lists[i:i + FAN])) for i in range(0, len(lists), FAN)]
    begin = lambda parts: np.cumsum([0, *map(len, parts)])[:-1]
    return Items(np.concatenate(lists), begin(lists), np.concatenate(nodes), begin(nodes))


def sparse_documents(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """Of ``id`` and ``text``: the terms among the sorted hashes ``known`` that each document holds, and how often.

    Rows with ``term`` count the documents that hold it instead.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        held, documents, length = np.zeros(known.size, np.int64), 0, 0
        for batch in batches:
            for block in word_blocks(batch.column(1), TERM_CODES):
                sizes = np.diff(block.ends)
                documents, length = documents + int((sizes > 0).sum()), length + int(sizes.sum())
                at = np.minimum(np.searchsorted(known, block.hashes), known.size - 1)
                hit = known[at] == block.hashes
                rows = np.repeat(np.arange(sizes.size), sizes)[hit]
                cells, times = np.unique(rows * known.size + at[hit], return_counts=True)
                rows, terms = np.divmod(cells, known.size)
                held += np.bincount(terms, minlength=known.size)
                found, first = np.unique(rows, return_index=True)
                cut = lambda values: [x.tobytes() for x in np.split(values.astype(np.int32), first[1:])] if found.size else []
                yield output([batch.column(0).take(pa.array(found + block.first)), pa.array(sizes[found]),
                              pa.array(cut(terms), pa.binary()), pa.array(cut(times), pa.binary()), None, None], found.size)
        counts = pa.array(np.append(held, [documents, length]))
        yield output([None] * 4 + [pa.array(np.append(np.arange(known.size), [DOCUMENTS, LENGTH])), counts], len(counts))

    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]

    def output(columns, size):
        return pa.RecordBatch.from_arrays([pa.nulls(size, t) if c is None else c for c, t in zip(columns, types)],
                                          names=[c.split()[0] for c in SPARSE.split(", ")])

    return docs.mapInArrow(run, SPARSE)


def worth(times: np.ndarray, length: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What a term's occurrences count for in documents of this length, at most 1,000,000."""
    scale = 10 + 90 * length * documents // total
    return 1_000_000_000 * times // (1000 * times + 8 * scale)


def search(items: Items, weights: np.ndarray, floors: np.ndarray, ids: np.ndarray, starts: np.ndarray,
           terms: np.ndarray, values: np.ndarray, best: dict[int, list[tuple[int, int]]]) -> None:
    """Put the documents into ``best``: for each item its highest scores, negated, with the document's id.

    ``floors``, the score that a document must reach for each item, rise with what is found.  The terms and values
    of document i begin at ``starts[i]``.
    """
    lengths = np.diff(starts, append=terms.size)
    item_sizes = np.diff(items.starts, append=items.terms.size)
    for first in range(0, ids.size, FAN * FAN):
        part = slice(first, min(first + FAN * FAN, ids.size))
        a, b = starts[part.start], starts[part.stop] if part.stop < ids.size else terms.size
        leaves = np.zeros((FAN * FAN, weights.size), np.int64)
        leaves[np.repeat(np.arange(part.stop - first), lengths[part]), terms[a:b]] = values[a:b] * weights[terms[a:b]]
        nodes = leaves.reshape(FAN, FAN, -1).max(1)
        weakest = np.minimum.reduceat(floors, np.arange(0, floors.size, FAN))
        open_ = np.add.reduceat(nodes.max(0)[items.node_terms], items.node_starts) >= weakest
        open_ = np.flatnonzero(np.repeat(open_, FAN)[:floors.size])
        if not open_.size:
            continue
        flat = items.terms[ragged(items.starts[open_], item_sizes[open_])]
        begins = np.cumsum(item_sizes[open_]) - item_sizes[open_]
        bounds = np.add.reduceat(nodes[:, flat], begins, axis=1)
        for node in np.argsort(-bounds.max(1)):
            chosen = open_[bounds[node] >= floors[open_]]
            if not chosen.size:
                continue
            flat = items.terms[ragged(items.starts[chosen], item_sizes[chosen])]
            begins = np.cumsum(item_sizes[chosen]) - item_sizes[chosen]
            scores = np.add.reduceat(leaves[node * FAN:(node + 1) * FAN, flat], begins, axis=1)
            enough = scores >= floors[chosen]
            for i in np.flatnonzero(enough.any(0)):
                item, rows = int(chosen[i]), np.flatnonzero(enough[:, i])
                found = zip((-scores[rows, i]).tolist(), ids[first + node * FAN + rows].tolist())
                best[item] = sorted([*best.get(item, []), *found])[:BEST]
                if len(best[item]) == BEST:
                    floors[item] = max(floors[item], -best[item][-1][0])


def best_documents(sparse: DataFrame, items: Items, weights: np.ndarray, floors: np.ndarray, documents: int, total: int) -> DataFrame:
    """``item``, ``id``, ``score`` and ``rank`` of every item's best documents with a score of at least its floor."""
    shared = sparse.sparkSession.sparkContext.broadcast((tuple(items), weights, floors))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, weights, floors = shared.value
        floors, best = floors.copy(), {}
        for batch in batches:
            if batch.num_rows:
                ids, length = (batch.column(i).to_numpy() for i in (0, 1))
                raw = [batch.column(i).to_pylist() for i in (2, 3)]
                sizes = np.array([len(x) // 4 for x in raw[0]])
                terms, times = (np.frombuffer(b"".join(x), np.int32).astype(np.int64) for x in raw)
                starts = np.cumsum(sizes) - sizes
                # Neighbours in the tree share their most frequent term, so mostly a language, and have similar lengths.
                peak = np.maximum.reduceat(times * weights.size + terms, starts) % weights.size
                order = np.lexsort((length, peak))
                at = ragged(starts[order], sizes[order])
                values = worth(times, np.repeat(length, sizes), documents, total)[at]
                search(Items(*trees), weights, floors, ids[order], np.cumsum(sizes[order]) - sizes[order], terms[at], values, best)
        rows = [(item, doc, -score) for item, found in best.items() for score, doc in found]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*rows)) or [[]] * 3], names=["item", "id", "score"])

    found = sparse.select("id", "length", "terms", "times").mapInArrow(run, "item bigint, id bigint, score bigint")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST)


def _term_lists(items: DataFrame) -> DataFrame:
    """``item`` and its distinct ``terms``, for every item that has any; rows of one item count together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(1), TERM_CODES):
                lists = [np.unique(block.hashes[a:b]).view(np.int64) for a, b in zip(block.ends, block.ends[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(lists)), pa.array(lists, pa.list_(pa.int64()))], names=["item", "terms"])

    rows = items.mapInArrow(run, f"item {dict(items.dtypes)['item']}, terms array<bigint>")
    return rows.groupBy("item").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).where(F.size("terms") > 0)


def rank_documents(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                   item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Every item's ten best documents: ``item_key``, ``rank`` from 1, ``key`` and ``score``; ties go to the smaller key.

    A term weighs more the fewer documents hold it, and counts for more the more often a document has it for its
    length.  Only scores above 0 count.  Null and empty texts match nothing.  Documents with a null key count
    in the statistics but are not listed, rows that repeat a key are listed one by one, and items that repeat a
    key are one item with the terms of all.  Items are searched in blocks, each in one pass over the documents.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    lists = stored(_term_lists(items.select(F.col(item_key).alias("item"), F.col(item_text).alias("text"))), "item-terms")
    blocks = (lists.agg(F.sum(F.size("terms"))).first()[0] or 0) // ITEM_TERMS + 1
    kind = dict(lists.dtypes)["item"]
    result = spark.createDataFrame([], f"`{item_key}` {kind}, rank int, `{key}` bigint, score bigint")
    for block in range(blocks):
        chosen = lists.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        if not chosen:
            continue
        hashes = [np.array(row["terms"], np.int64).view(np.uint64) for row in chosen]
        known = np.unique(np.concatenate(hashes))
        sparse = stored(sparse_documents(texts, known), "sparse-documents")
        held = {row["term"]: row["held"] for row in sparse.where("term is not null").groupBy("term").agg(F.sum("held").alias("held")).collect()}
        documents, total = held.get(DOCUMENTS, 0), held.get(LENGTH, 0)
        if not documents:
            continue
        in_texts = np.array([held[i] for i in range(known.size)])
        weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * in_texts + 1))).astype(np.int64)
        # Items that share common terms lie together, so that the nodes above them hold few terms.
        terms = [np.searchsorted(known, h) for h in hashes]
        order = sorted(range(len(terms)), key=lambda i: sorted(zip((-in_texts[terms[i]]).tolist(), terms[i].tolist())))
        tree = plant([terms[i] for i in order])
        listed = sparse.where("id is not null")
        scouts = listed.where(F.pmod(F.xxhash64("id"), F.lit(SCOUTS)) == 0)
        floors = np.ones(len(order), np.int64)
        for row in best_documents(scouts, tree, weights, floors, documents, total).where(F.col("rank") == BEST).collect():
            floors[row["item"]] = max(row["score"], 1)
        names = spark.createDataFrame([(i, chosen[at]["item"]) for i, at in enumerate(order)], f"item bigint, name {kind}")
        found = best_documents(listed, tree, weights, floors, documents, total).join(F.broadcast(names), "item")
        result = result.union(found.select("name", F.col("rank").cast("int"), "id", "score"))
    return result
