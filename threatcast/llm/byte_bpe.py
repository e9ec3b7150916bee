"""Byte-level BPE encoding and decoding of whole documents.

The vocabulary is a rank file: one base64 token and its rank per line.  Texts are encoded by the
``tokenizers`` library over Arrow batches.  That library works on characters, so every byte stands for
one printable character; decoding reverses this table.  A token may end inside a character, so decoding
to bytes is exact for each document, and :func:`decode_pieces` holds split characters back until their
last byte has come.
"""

from __future__ import annotations

import base64
import codecs
import json
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The public split pattern of this family of vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
ROWS = 500  # texts in one batch of results


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next free one from 256 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks; the rank is the token's id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The parts left when ``token`` is built up with lower ranks only; two for every token that merges reach."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= ranks[token]:
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts


def tokenizer_json(ranks: dict[bytes, int]) -> str:
    """The vocabulary as a definition that the ``tokenizers`` library loads, over byte characters."""
    from tokenizers import Tokenizer, models

    shown = byte_characters()
    name = {token: "".join(shown[b] for b in token) for token in ranks}
    built = (_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get) if len(token) > 1)
    merges = [(name[parts[0]], name[parts[1]]) for parts in built if len(parts) == 2]
    return Tokenizer(models.BPE(vocab={name[t]: r for t, r in ranks.items()}, merges=merges, ignore_merges=True)).to_str()


def token_bytes(definition: str) -> list[bytes]:
    """The bytes of every token id, from the reversed character table."""
    value = {c: b for b, c in enumerate(byte_characters())}
    vocabulary = json.loads(definition)["model"]["vocab"]
    table = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        table[i] = bytes(value[c] for c in token)
    return table


def decode_pieces(ids, table: list[bytes]) -> list[str]:
    """One string per token; a character split over tokens comes whole with the token that ends it.

    Bytes that never form a character come as the replacement character.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    pieces = [decoder.decode(table[i]) for i in ids]
    if pieces:
        pieces[-1] += decoder.decode(b"", final=True)
    return pieces


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of the pieces it has met."""

    def __init__(self, definition: str, pattern: str, most_pieces: int = 400_000):
        import regex
        from tokenizers import Tokenizer

        self.split = regex.compile(pattern).findall
        self.merge = Tokenizer.from_str(definition).model.tokenize
        self.shown = dict(enumerate(byte_characters()))
        self.known: dict[str, bytes] = {}
        self.most_pieces = most_pieces

    def __call__(self, text: str) -> np.ndarray:
        pieces = self.split(text)
        try:
            found = b"".join(map(self.known.__getitem__, pieces))
        except KeyError:
            if len(self.known) > self.most_pieces:
                self.known.clear()
            for piece in {*pieces}.difference(self.known):
                shown = piece.encode().decode("latin-1").translate(self.shown)
                self.known[piece] = array("i", [token.id for token in self.merge(shown)]).tobytes()
            found = b"".join(map(self.known.__getitem__, pieces))
        return np.frombuffer(found, np.int32)


def token_spans(text: str, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character and end of every token; tokens inside one character share its span."""
    raw = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((raw & 0xC0) != 0x80, dtype=np.int32)  # 1 at the first character's bytes
    ends = np.cumsum(lengths[ids])
    return character[ends - lengths[ids]] - 1, character[ends - 1]


def encode(docs: DataFrame, rank_path: str, text: str = "text", pattern: str = SPLIT_PATTERN,
           offsets: bool = False) -> DataFrame:
    """Add ``token_ids`` (array of int) to every row; a null or empty text gives an empty array.

    With ``offsets`` also add ``token_starts`` and ``token_ends``, the character span that each token
    covers; tokens that share a split character share its span.  Strings that look like special tokens
    are ordinary text.  Existing columns of these names are replaced.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json(read_ranks(rank_path)))
    added = ["token_ids", *(["token_starts", "token_ends"] if offsets else [])]
    source = docs.select(*(c for c in docs.columns if c not in added), F.coalesce(F.col(text), F.lit("")).alias("text to encode"))
    lists = [T.StructField(c, T.ArrayType(T.IntegerType(), False), False) for c in added]
    schema = T.StructType([*source.schema.fields[:-1], *lists])

    def run(batches):
        coder = PieceEncoder(definition.value, pattern)
        lengths = np.array([len(t) for t in token_bytes(definition.value)])
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for start in range(0, batch.num_rows, ROWS):  # small batches bound the memory of long texts
                sizes, parts = [0], [[np.empty(0, np.int32)] for _ in added]
                for one in texts.slice(start, ROWS):
                    value = one.as_py()
                    ids = coder(value)
                    sizes.append(ids.size)
                    for part, values in zip(parts, [ids, *(token_spans(value, ids, lengths) if offsets and ids.size else [])]):
                        part.append(values)
                ends = pa.array(np.cumsum(sizes), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(start, ROWS) for c in batch.columns[:-1]),
                     *(pa.ListArray.from_arrays(ends, pa.array(np.concatenate(part))) for part in parts)],
                    names=schema.names)

    return source.mapInArrow(run, schema)


def decode(encoded: DataFrame, rank_path: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the exact bytes that the ids in ``ids`` stand for; a null list gives null."""
    spark = encoded.sparkSession
    ranks = read_ranks(rank_path)
    table = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        table[i] = token
    words = spark.sparkContext.broadcast(table)

    @F.pandas_udf(T.BinaryType())
    def joined(lists):
        known = words.value
        return lists.map(lambda one: None if one is None else b"".join([known[i] for i in one.tolist()]))

    return encoded.withColumn("decoded", joined(F.col(ids)))
