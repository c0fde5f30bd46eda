"""Pack documents into training sequences without padding: power-of-two decomposition.

A document's tokens are cut into as many pieces of the longest length as fit,
and the rest into pieces whose lengths are the powers of two that add up to
it, longest first. Each piece is a sequence of its own, so no sequence holds
tokens of two documents, and none needs padding. Sequences of equal length
form a bucket; a training step takes a batch from one bucket.

A null or empty text has the end id alone, which is one sequence of length 1.
Repeated rows are packed each for itself. A very long text yields many
sequences. Columns other than the id and the text are not read; an empty
table yields no sequences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultmart.llm.pretokens import WordEncoder, ids_column, library_encoder, worker_encoder

#: Tokens of a sequence at most; a power of two.
LONGEST = 4096
#: Bits of a sequence id for the number within a partition's bucket, and for the partition. The bucket comes before them.
NUMBER_BITS, PARTITION_BITS = 34, 24
#: Sequences that are handed to Spark at once.
BATCH = 1000


def binary_pieces(tokens: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the document and the binary logarithm of the length of every piece, in the order of the tokens."""
    top = longest.bit_length() - 1
    levels = np.arange(top, -1, -1)
    counts = np.empty((len(tokens), top + 1), np.int64)
    counts[:, 0] = tokens >> top
    counts[:, 1:] = tokens[:, None] >> levels[1:] & 1
    return np.repeat(np.arange(len(tokens)), counts.sum(axis=1)), np.repeat(np.tile(levels, len(tokens)), counts.ravel())


def pack(
    docs: DataFrame, tokenizer_file: str, end_id: int, longest: int = LONGEST, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return (id, start, length, ids, doc_tokens, sequence_id): one row per sequence.

    ``ids`` holds little-endian unsigned 32-bit integers, ``start`` counts the
    document's tokens before them, and ``doc_tokens`` all of them with
    ``end_id``. Sequence ids are unique, and those of a bucket lie in one
    range. They depend on how the documents are partitioned, so a result that
    is read more than once should be written first. The tokenizer must treat
    words between white space each for itself and drop the white space.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"{longest} is not a power of two")
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(content := file.read())
    name = f"words {hashlib.sha256(content.encode()).hexdigest()}"
    columns = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = worker_encoder(name, lambda: WordEncoder(library_encoder(shared.value)[0])).encode_texts
        partition, used = TaskContext.get().partitionId(), np.zeros(longest.bit_length(), np.int64)
        for batch in batches:
            for first, end, ids, offsets in encode(batch.column(1)):
                ids, offsets = np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
                tokens = np.diff(offsets)
                owner, level = binary_pieces(tokens, longest)
                ends = np.cumsum(np.int64(1) << level)
                begins = np.concatenate([[0], ends])
                number = np.empty(len(level), np.int64)
                for bucket in np.unique(level):
                    own = np.flatnonzero(level == bucket)
                    number[own] = used[bucket] + np.arange(len(own))
                    used[bucket] += len(own)
                number += (level << PARTITION_BITS | partition) << NUMBER_BITS
                keys = batch.column(0).slice(first, end - first)
                for at in range(0, len(level), BATCH):
                    part = slice(at, at + BATCH)
                    own, cuts = owner[part], begins[at : at + BATCH + 1]
                    yield pa.RecordBatch.from_arrays([
                        keys.take(pa.array(own)), pa.array(cuts[:-1] - offsets[own]), pa.array(np.diff(cuts)),
                        ids_column(ids[cuts[0] : cuts[-1]], cuts - cuts[0]), pa.array(tokens[own]), pa.array(number[part]),
                    ], columns)

    kinds = [docs.schema[id_col].dataType, T.LongType(), T.LongType(), T.BinaryType(), T.LongType(), T.LongType()]
    schema = T.StructType([T.StructField(*field) for field in zip(columns, kinds)])
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences as Parquet, each bucket in its folder ``length=<tokens>``."""
    sequences.write.partitionBy("length").parquet(path)


def packing_report(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """List every piece: (doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset)."""
    return pack(docs, tokenizer_file, end_id).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"),
    )
