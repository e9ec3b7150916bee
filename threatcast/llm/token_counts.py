"""Exact token counts of whole texts under a byte-level BPE vocabulary, without building the tokens.

Texts fall into pre-tokens, and each distinct one is merged once.  A batch of them lies in one ragged numpy
array of symbols.  In every step each pre-token finds the pair with its own lowest rank, and all of these pairs
merge at once; what is left when no pair has a rank are the tokens.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatcast.llm.byte_bpe import SPLIT_PATTERN, byte_characters

DEFINITION = "byte_bpe_50k.json"
NO_RANK = np.iinfo(np.int32).max
CHUNK = 1 << 20  # characters of text whose pre-tokens are held at once, unless a single text is longer
MOST_PIECES = 500_000  # pre-tokens that a task remembers


class Merges(NamedTuple):
    """Symbol of every byte; for each pair, sorted by (left, right), its rank and the symbol it becomes."""

    byte_symbols: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray


def read_definition(path: str) -> tuple[tuple, list[str]]:
    """The merges and the special strings of a ``tokenizers`` definition; other kinds of vocabulary raise ValueError."""
    with open(path, encoding="utf-8") as file:
        whole = json.load(file)
    model, split, added = whole["model"], whole["pre_tokenizer"] or {}, whole["added_tokens"]
    plain = not any(token[k] for token in added for k in ("single_word", "lstrip", "rstrip"))
    if (model["type"] != "BPE" or model.get("ignore_merges") or model.get("dropout") or whole["normalizer"] or not plain
            or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True)):
        raise ValueError(f"{path} is no plain byte-level BPE vocabulary")
    ids = model["vocab"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    left, right, result = (np.array([ids[token] for token in side], np.int64) for side in
                           ([a for a, _ in merges], [b for _, b in merges], [a + b for a, b in merges]))
    pairs = left << 32 | right
    order = np.argsort(pairs, kind="stable")
    found = Merges(np.array([ids[c] for c in byte_characters()], np.int64), pairs[order], order.astype(np.int32), result[order])
    return tuple(found), [token["content"] for token in added]


def _ranks(merges: Merges, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank of each pair of symbols and the symbol that it becomes."""
    wanted = left << 32 | right
    at = np.minimum(np.searchsorted(merges.pairs, wanted), merges.pairs.size - 1)
    return np.where(merges.pairs[at] == wanted, merges.ranks[at], NO_RANK), merges.results[at]


def surviving_symbols(merges: Merges, pieces: list[bytes]) -> np.ndarray:
    """How many symbols every piece has left when its merges are done; pieces are not empty."""
    sizes = np.array([len(p) for p in pieces], np.int64)
    counts = sizes.copy()
    if not merges.pairs.size or not sizes.size:
        return counts
    symbols = merges.byte_symbols[np.frombuffer(b"".join(pieces), np.uint8)]
    owner = np.repeat(np.arange(sizes.size), sizes)
    rank, result = np.full(symbols.size, NO_RANK, np.int32), np.zeros(symbols.size, np.int64)

    def renew(at: np.ndarray) -> None:
        """Look up the pairs that begin at these places; a piece's last symbol begins none."""
        at = at[(at >= 0) & (at + 1 < symbols.size)]
        rank[at], result[at] = _ranks(merges, symbols[at], symbols[at + 1])
        rank[at[owner[at] != owner[at + 1]]] = NO_RANK

    renew(np.arange(symbols.size))
    while symbols.size:
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        lengths = np.diff(starts, append=symbols.size)
        lowest = np.minimum.reduceat(rank, starts)
        counts[owner[starts]] = lengths
        open_ = lowest < NO_RANK
        if not open_.all():  # finished pieces leave
            held = np.repeat(open_, lengths)
            symbols, owner, rank, result = symbols[held], owner[held], rank[held], result[held]
            lengths, lowest = lengths[open_], lowest[open_]
            if not symbols.size:
                break
        at = np.flatnonzero(rank == np.repeat(lowest, lengths))
        # Equal neighbours overlap, as in "aaa": from the left, every second pair of such a run merges.
        opens = np.append(True, np.diff(at) != 1)
        begins = np.flatnonzero(opens)
        place = np.arange(at.size) - np.repeat(begins, np.diff(begins, append=at.size))
        at = at[place % 2 == 0]
        symbols[at] = result[at]
        rank[at] = NO_RANK
        held = np.ones(symbols.size, bool)
        held[at + 1] = False
        symbols, owner, rank, result = symbols[held], owner[held], rank[held], result[held]
        at = at - np.arange(at.size)
        renew(np.concatenate([at - 1, at]))
    return counts


def _unassigned(piece: str) -> bool:
    return not piece.isascii() and any(unicodedata.category(c) == "Cn" for c in piece)


class TokenCounter:
    """Counts the tokens of texts and remembers the pre-tokens that it has met."""

    def __init__(self, merges: tuple, special: list[str]):
        import regex
        from tokenizers import pre_tokenizers

        self.merges = Merges(*merges)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.slow_split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        longest_first = sorted(filter(None, special), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, longest_first))) if longest_first else None
        self.known: dict[str, int] = {}

    def pieces(self, text: str, slow: bool = False) -> tuple[list[str], int]:
        """Pre-tokens, and the number of special strings between them, each of them one token."""
        parts = self.special.split(text) if self.special and self.special.search(text) else [text]
        if slow:
            return [part[a:b] for part in parts for _, (a, b) in self.slow_split(part)], len(parts) - 1
        return self.split(text) if len(parts) == 1 else [p for part in parts for p in self.split(part)], len(parts) - 1

    def __call__(self, texts: list[str]) -> list[int]:
        found = [self.pieces(text) for text in texts]
        new = set().union(*(pieces for pieces, _ in found)).difference(self.known)
        # Characters of the newest Unicode versions can be letters for one library and not for the other.
        doubtful = set(filter(_unassigned, new))
        if doubtful:
            found = [one if doubtful.isdisjoint(one[0]) else self.pieces(text, slow=True) for text, one in zip(texts, found)]
        if doubtful or len(self.known) + len(new) > MOST_PIECES:
            self.known.clear()
            new = set().union(*(pieces for pieces, _ in found))
        new = list(new)
        self.known.update(zip(new, surviving_symbols(self.merges, [piece.encode() for piece in new]).tolist()))
        counts = [sum(map(self.known.__getitem__, pieces)) + special for pieces, special in found]
        if doubtful:
            self.known.clear()
        return counts


def token_count(docs: DataFrame, definition_path: str, text: str = "text") -> Column:
    """The number of tokens of the column ``text`` of ``docs``, as the ``tokenizers`` library gives them by default.

    No begin, end or padding is added.  The vocabulary's special strings count as one token each where a text
    holds them.  A null or empty text has none.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(definition_path))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(*definition.value)
        for batch in batches:
            ends = np.cumsum(batch.str.len().to_numpy(np.int64)) // CHUNK
            chunks = np.split(batch.to_numpy(object), np.flatnonzero(np.diff(ends)) + 1)
            yield pd.Series([n for chunk in chunks for n in counter(list(chunk))], dtype="int64")

    return count(F.coalesce(F.col(text), F.lit("")))


def count_tokens(docs: DataFrame, definition_path: str, limit: int = 512, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every row.

    Null keys and repeated rows each keep their row; a null text counts as empty.
    """
    counted = docs.select(F.col(key).alias(key), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count(docs, definition_path, text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
