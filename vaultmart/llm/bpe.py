"""Byte-pair encoding and decoding with a byte-level vocabulary.

A piece of text starts as one symbol per byte, in a doubly linked list. A
priority queue holds the possible merges by rank, then position. Entries whose
symbols have changed since are skipped when they come up. Decoding
concatenates the vocabulary's byte strings.

Ids equal those of the ``tokenizers`` library for the same file. The
vocabulary is read on Spark's driver and travels with the tasks, so workers
need no tokenizer file. A null text reads as an empty one and has no ids;
repeated rows are encoded each for itself; columns other than the id and the
text are not read.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultmart.llm.pretokens import PieceEncoder, ids_column, worker_encoder

_POSITION_BITS = 32
#: Rows that are decoded at once.
DECODED_ROWS = 500


def byte_characters() -> dict[int, str]:
    """Map each byte to the printable character that stands for it in vocabulary files."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


@dataclass
class Vocabulary:
    """Merge rules by rank and the byte string of every id."""

    byte_ids: list[int]
    merges: list[tuple[int, int, int]]
    strings: dict[int, bytes]
    special: dict[str, int]
    digest: str

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a byte-level BPE file of the ``tokenizers`` library."""
        with open(path, "rb") as file:
            raw = file.read()
        content = json.loads(raw)
        ids = content["model"]["vocab"]
        characters = byte_characters()
        to_byte = {c: b for b, c in characters.items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        strings = {i: bytes(to_byte[c] for c in token) for token, i in ids.items() if token not in special}
        return cls(
            [ids[characters[b]] for b in range(256)],
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs],
            strings | {i: token.encode() for token, i in special.items()},
            special,
            hashlib.sha256(raw).hexdigest(),
        )


class Encoder:
    """Merges the bytes of single pieces."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._ranks = {(a, b): rank for rank, (a, b, _) in enumerate(vocabulary.merges)}

    def merge(self, piece: bytes) -> list[int]:
        """Return the ids of one piece."""
        symbols = [self._vocabulary.byte_ids[b] for b in piece]
        n = len(symbols)
        rank_of, merges = self._ranks.get, self._vocabulary.merges
        queue = []
        for i in range(n - 1):
            rank = rank_of((symbols[i], symbols[i + 1]))
            if rank is not None:
                queue.append(rank << _POSITION_BITS | i)
        if not queue:
            return symbols
        heapq.heapify(queue)
        following, previous = list(range(1, n + 1)), list(range(-1, n - 1))
        while queue:
            top = heapq.heappop(queue)
            i = top & (1 << _POSITION_BITS) - 1
            left, right, merged = merges[top >> _POSITION_BITS]
            j = following[i]
            if symbols[i] != left or j == n or symbols[j] != right:
                continue
            symbols[i], symbols[j] = merged, -1
            following[i] = k = following[j]
            if k < n:
                previous[k] = i
                rank = rank_of((merged, symbols[k]))
                if rank is not None:
                    heapq.heappush(queue, rank << _POSITION_BITS | i)
            h = previous[i]
            if h >= 0:
                rank = rank_of((symbols[h], merged))
                if rank is not None:
                    heapq.heappush(queue, rank << _POSITION_BITS | h)
        return [s for s in symbols if s >= 0]

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        special = self._vocabulary.special
        return [[special[p]] if p in special else self.merge(p.encode()) for p in pieces]


def _encoded(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast[Vocabulary], name: str
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield the row ids and token ids of (id, text) batches, block by block."""
    encoder = worker_encoder(name, lambda: PieceEncoder(Encoder(vocabulary.value).encode_pieces, list(vocabulary.value.special)))
    for batch in batches:
        for start, end, ids, offsets in encoder.encode_texts(batch.column(1)):
            yield batch.column(0).slice(start, end - start), ids_column(ids, offsets)


def _decoded(column: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    string = vocabulary.strings.__getitem__
    return pa.array([
        b"".join(map(string, np.frombuffer(ids.as_buffer() or b"", "<u4").tolist())).decode("utf-8", "replace") for ids in column
    ], pa.string())


def encode(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, ids): each text's token ids as little-endian unsigned 32-bit integers in one binary value."""
    shared, name = docs.sparkSession.sparkContext.broadcast(vocabulary), f"merges {vocabulary.digest}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids in _encoded(batches, shared, name):
            yield pa.RecordBatch.from_arrays([keys, ids], [id_col, "ids"])

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("ids", T.BinaryType())])
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids") -> DataFrame:
    """Add column ``decoded``: the text of each row's ids, with U+FFFD for bytes that are no UTF-8."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    at = encoded.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), DECODED_ROWS):
                part = batch.slice(row, DECODED_ROWS)
                texts = _decoded(part.column(at), shared.value)
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())]))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, ids, decoded) as ``decode(encode(docs))`` does, with one Python worker a task instead of two."""
    shared, name = docs.sparkSession.sparkContext.broadcast(vocabulary), f"merges {vocabulary.digest}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids in _encoded(batches, shared, name):
            yield pa.RecordBatch.from_arrays([keys, ids, _decoded(ids, shared.value)], [id_col, "ids", "decoded"])

    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType()),
    ])
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode every document: (doc_id, n_tokens, ids_sha256, decoded_sha256)."""
    return encode_and_decode(docs, vocabulary).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
