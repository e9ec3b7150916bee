"""Toxicity scores from a factorization machine over hashed terms.

A text's features are its distinct terms: runs of letters, lower-cased and hashed.  Besides a weight for
each term the model learns a short vector for each, and the products of these vectors weigh every pair of
terms.  So two terms can count as toxic together that are harmless alone.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threatcast.llm.words import LETTER_CODES, word_blocks

SAMPLE = 20_000  # labelled texts to learn from, at most
LEAST_TEXTS = 3  # a term needs so many labelled texts to be a feature
FACTORS, EPOCHS, BATCH, RATE, DECAY = 4, 20, 64, 0.03, 1e-5


class Machine(NamedTuple):
    """Features (sorted term hashes), bias, a weight and a vector for each."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray


def _sums(values: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Column-wise sums of ``values`` by row."""
    return np.stack([np.bincount(rows, v, count) for v in np.atleast_2d(values.T)], axis=1)


def _margins(machine: Machine, features: np.ndarray, rows: np.ndarray, count: int):
    """Log-odds of texts given as (row, feature) pairs, with what their gradients need.

    Each text's features are scaled to unit length, so pairs do not outweigh terms in long texts.
    """
    scale = 1 / np.sqrt(np.maximum(np.bincount(rows, minlength=count), 1))[rows]
    held = machine.vectors[features] * scale[:, None]
    total = _sums(held, rows, count)
    linear = np.bincount(rows, machine.weights[features], count)
    pairs = ((total ** 2).sum(1) - np.bincount(rows, (held ** 2).sum(1), count)) / 2
    return machine.bias + linear + pairs, scale, held, total


def train(terms: list[np.ndarray], labels: np.ndarray, seed: int = 0) -> Machine:
    """Learn from each text's distinct term hashes and its label, 0 or 1.

    All terms move at the pace that their steepest gradient sets, so the many terms without a bearing on
    toxicity stay near 0.  Without any label of one kind the scores are the share of the other; without labels, 0.
    """
    flat = np.concatenate([np.empty(0, np.uint64), *terms])
    every, texts = np.unique(flat, return_counts=True)
    rng = np.random.default_rng(seed)
    share = labels.mean() if labels.size else 0.0
    share = min(max(share, 1e-3), 1 - 1e-3)
    known = every[texts >= LEAST_TEXTS]
    state = [np.array([np.log(share / (1 - share))]), np.zeros(known.size), rng.normal(0, 0.01, (known.size, FACTORS))]
    if not known.size or labels.min() == labels.max():
        return Machine(known, float(state[0][0]), state[1], state[2] * 0)
    features = [at[known[at] == t] for t in terms for at in [np.minimum(np.searchsorted(known, t), known.size - 1)]]
    first, second = [np.zeros_like(s) for s in state], [np.zeros(1) for _ in state]
    step, rare = 0, (1 - share) / share  # both classes weigh alike
    for _ in range(EPOCHS):
        order = rng.permutation(labels.size)
        for chosen in np.split(order, range(BATCH, labels.size, BATCH)):
            picked = [features[i] for i in chosen]
            rows, flat = np.repeat(np.arange(chosen.size), [p.size for p in picked]), np.concatenate(picked)
            machine = Machine(known, state[0][0], state[1], state[2])
            margin, scale, held, total = _margins(machine, flat, rows, chosen.size)
            error = (1 / (1 + np.exp(-margin)) - labels[chosen]) * np.where(labels[chosen] == 1, rare, 1) / chosen.size
            gradients = [
                np.array([error.sum()]),
                np.bincount(flat, error[rows], known.size) + DECAY * state[1],
                _sums((error[rows] * scale)[:, None] * (total[rows] - held), flat, known.size) + DECAY * state[2],
            ]
            step += 1
            for value, gradient, m, v in zip(state, gradients, first, second):
                m += 0.1 * (gradient - m)
                v += 0.001 * ((gradient ** 2).max() - v)
                value -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return Machine(known, float(state[0][0]), state[1], state[2])


def term_sets(column: pa.Array) -> list[np.ndarray]:
    """Distinct term hashes of every text."""
    return [np.unique(b.hashes[b.ends[i]:b.ends[i + 1]]) for b in word_blocks(column, LETTER_CODES) for i in range(b.ends.size - 1)]


def probabilities(machine: Machine, column: pa.Array) -> np.ndarray:
    """Toxicity of every text, from 0 to 1."""
    scores = [np.empty(0)]
    for block in word_blocks(column, LETTER_CODES):
        count = block.ends.size - 1
        at = np.minimum(np.searchsorted(machine.terms, block.hashes), max(machine.terms.size - 1, 0))
        known = machine.terms[at] == block.hashes if machine.terms.size else np.zeros(at.size, bool)
        rows = np.repeat(np.arange(count), np.diff(block.ends))[known]
        rows, features = np.divmod(np.unique(rows * max(machine.terms.size, 1) + at[known]), max(machine.terms.size, 1))
        margin = _margins(machine, features, rows, count)[0]
        scores.append(1 / (1 + np.exp(-np.clip(margin, -50, 50))))
    return np.concatenate(scores)


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
        sample: int = SAMPLE) -> Machine:
    """Learn from the texts of at most ``sample`` labelled keys, chosen by a hash of the key.

    Null keys and labels take no part.  A key with both labels counts as toxic.
    """
    def terms(batches):
        for batch in batches:
            lists = term_sets(batch.column(0))
            ends = pa.array(np.cumsum([0, *map(len, lists)]), pa.int32())
            flat = pa.array(np.concatenate([np.empty(0, np.uint64), *lists]).view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, flat), batch.column(1)], names=["terms", "label"])

    marks = labels.select(F.col(key).alias("marked"), F.col(label).cast("int").alias("label")).dropna()
    marks = marks.groupBy("marked").agg(F.max("label").alias("label")).orderBy(F.xxhash64("marked"), "marked").limit(sample)
    texts = docs.select(F.col(key).alias("marked"), F.col(text).alias("text")).join(F.broadcast(marks), "marked")
    found = texts.select("text", "label").mapInArrow(terms, "terms array<bigint>, label int").toArrow().combine_chunks()
    return train([t.values.to_numpy().view(np.uint64) for t in found.column("terms")], found.column("label").to_numpy().astype(float))


def score_texts(docs: DataFrame, machine: Machine, text: Column, name: str = "score") -> DataFrame:
    """Add each text's toxicity as a last column; null and empty texts score alike."""
    model = docs.sparkSession.sparkContext.broadcast(tuple(machine))  # plain, so that workers need no copy of this package

    @F.pandas_udf(T.DoubleType())
    def score(texts):
        return type(texts)(probabilities(Machine(*model.value), pa.array(texts, pa.string(), from_pandas=True)))

    return docs.withColumn(name, score(text))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document, learning only from labels outside the held-out fifth of the ids.

    Documents without an id are scored and teach nothing.
    """
    out = lambda key: F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 5 == 0
    machine = fit(docs, labels.where(~out(F.col("doc_id"))))
    scored = score_texts(docs.select("doc_id", "text", out(F.col("doc_id")).alias("held_out")), machine, F.col("text"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the model, trained on all their labels, does not find toxic."""
    name = "toxicity of this text"
    return score_texts(docs, fit(docs, labels), F.col("text"), name).where(F.col(name) < 0.5).drop(name)
