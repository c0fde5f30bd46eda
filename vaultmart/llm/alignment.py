"""Align the tokens of two tokenizers over the same texts, and count which ids go together.

The first tokenizer is a byte-level BPE file, the second a SentencePiece
model whose pieces stand for blanks and bytes. Both encode a text with one
blank before it. The byte offsets at which tokens end form two rising lists.
A galloping intersection finds the offsets in both: each end of the shorter
list is looked up in the longer one, with steps that double from the last
place found and then a binary search. Common ends cut the tokens into groups.
The ranks found also say which tokens of the longer list overlap each token of
the shorter one: these pairs are the links.

How often two ids are linked is counted in documents over the whole corpus.
Counts travel between blocks of documents, not documents, so the most common
pairs cost one row a block.

A null or empty text, and one that either tokenizer does not reproduce, has no
tokens. Strings of special tokens are plain text. Repeated rows are aligned
and counted each for itself. A very long text forms a block of its own. Columns
other than the id and the text are not read; an empty table has an empty
result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from vaultmart.llm.bpe import Vocabulary
from vaultmart.llm.pretokens import PieceEncoder, SpacedWordEncoder, library_encoder, packed_column, spread, worker_encoder
from vaultmart.session import stored

#: Text that one block of documents holds, about.
BLOCK_BYTES = 4_000_000
#: Neighbouring values that one stretch of a galloping search holds.
STRETCH = 128
_BLANK = "▁"


def gallop(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Return how many values of ``longer`` are smaller than each value of ``shorter``; both rise.

    Stretches of the shorter list are worked off side by side, each from the
    last place that it found.
    """
    n, ranks = len(longer), np.zeros(len(shorter), np.int64)
    bounded = np.append(longer, np.iinfo(np.int64).max)
    low = np.zeros(-(-len(shorter) // STRETCH), np.int64)
    for at in range(min(STRETCH, len(shorter))):
        value = shorter[at::STRETCH]
        low = low[: len(value)]
        high, step = low, 1
        while (before := bounded[high] < value).any():
            low = np.where(before, high + 1, low)
            high = np.where(before, np.minimum(high + step, n), high)
            step *= 2
        while (low < high).any():
            middle = (low + high) >> 1
            before = bounded[middle] < value
            low, high = np.where(before, middle + 1, low), np.where(before, high, middle)
        ranks[at::STRETCH] = low
    return ranks


def intersect(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions of common ends in both lists, and the positions of each overlapping pair of tokens.

    The last ends must be equal.
    """
    swapped = len(ends_a) > len(ends_b)
    shorter, longer = (ends_b, ends_a) if swapped else (ends_a, ends_b)
    ranks = gallop(shorter, longer)
    common = longer[ranks] == shorter if len(longer) else np.zeros(0, bool)
    # A token overlaps those from the first one that ends after it begins to the first one that reaches its end.
    begins = np.concatenate([[0], ranks + common])[:-1]
    counts = ranks - begins + 1
    cuts = np.flatnonzero(common), ranks[common]
    links = np.repeat(np.arange(len(shorter)), counts), spread(begins, counts)
    return (*cuts[::-1], *links[::-1]) if swapped else (*cuts, *links)


class Aligner:
    """Both tokenizers, with the bytes of each of their tokens."""

    def __init__(self, content: str, strings: dict[int, bytes], model: bytes) -> None:
        pieces = SentencePieceProcessor(model_proto=model)
        names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
        if any(_BLANK in name.lstrip(_BLANK) for name in names):
            raise ValueError("the model has pieces with blanks after other characters")
        blank = [pieces.piece_to_id(_BLANK)]
        # The library puts a blank before each string it is given.
        encode = lambda texts: [
            ids if text != " " else blank
            for text, ids in zip(texts, pieces.encode([text[1:] for text in texts], num_threads=1))
        ]
        self.encode_a = PieceEncoder(*library_encoder(content, special_as_text=True)).encode_texts
        self.encode_b = SpacedWordEncoder(encode).encode_block
        self.bytes_a = [strings.get(i, b"") for i in range(max(strings) + 1)]
        self.bytes_b = [
            bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace(_BLANK, " ").encode() for i, name in enumerate(names)
        ]
        self.sizes_a = np.array(list(map(len, self.bytes_a)))
        self.sizes_b = np.array(list(map(len, self.bytes_b)))
        # Each id as it is written within a group, and as the last one of its side of a group.
        self.written = [
            *(f"{i}," for i in range(len(self.bytes_a))), *(f"{i}|" for i in range(len(self.bytes_a))),
            *(f"{i}," for i in range(len(names))), *(f"{i};" for i in range(len(names))),
        ]

    def align(self, texts: list[bytes], a: np.ndarray, at_a: np.ndarray, b: np.ndarray, at_b: np.ndarray) -> list[pa.Array]:
        """Align a block of texts, given the ids of both tokenizers and where each text's begin.

        Returns the columns n_a, n_b, n_groups, groups, pairs and links.
        """
        right = np.array([len(text) > 0 for text in texts])
        for ids, at, table, sizes in ((a, at_a, self.bytes_a, self.sizes_a), (b, at_b, self.bytes_b, self.sizes_b)):
            joined = b"".join(map(table.__getitem__, ids.tolist()))
            cuts = np.concatenate([[0], np.cumsum(sizes[ids])])[at].tolist()
            right &= [joined[start:end] == text for text, start, end in zip(texts, cuts, cuts[1:])]
        n_a, n_b = np.diff(at_a) * right, np.diff(at_b) * right
        if not right.all():
            a, b = a[np.repeat(right, np.diff(at_a))], b[np.repeat(right, np.diff(at_b))]
        cuts_a, cuts_b, linked_a, linked_b = intersect(np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b]))

        # In writing, a group's first ids stand after both sides of all groups before it, its second ids after the first ones.
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[cuts_a], last_b[cuts_b] = 1, 1
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.concatenate([[0], cuts_b + 1])[np.cumsum(last_a) - last_a]] = a + last_a * len(self.bytes_a)
        written[np.arange(len(b)) + (cuts_a + 1)[np.cumsum(last_b) - last_b]] = b + 2 * len(self.bytes_a) + last_b * len(self.bytes_b)
        parts = list(map(self.written.__getitem__, written.tolist()))
        ends = np.cumsum(n_a + n_b).tolist()
        groups = ["".join(parts[start:end])[:-1] for start, end in zip([0, *ends], ends)]

        first_a = np.concatenate([[0], np.cumsum(n_a)])
        owner = np.repeat(np.arange(len(texts)), n_a)[linked_a]
        size_b, all_pairs = len(self.bytes_b), len(self.bytes_a) * len(self.bytes_b)
        pairs, links = np.unique(owner * all_pairs + a[linked_a].astype(np.int64) * size_b + b[linked_b], return_counts=True)
        at = np.searchsorted(pairs, np.arange(len(texts) + 1) * all_pairs)
        pairs %= all_pairs
        return [
            pa.array(n_a), pa.array(n_b), pa.array(np.diff(np.searchsorted(cuts_a, first_a))), pa.array(groups, pa.string()),
            packed_column(pairs // size_b << 32 | pairs % size_b, at), packed_column(links.astype("<u4"), at),
        ]


_FIELDS = [
    ("block", T.LongType()), ("n_a", T.LongType()), ("n_b", T.LongType()), ("n_groups", T.LongType()), ("groups", T.StringType()),
    ("pairs", T.BinaryType()), ("links", T.BinaryType()),
]


def align(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, block, n_a, n_b, n_groups, groups, pairs, links), one row per document.

    ``groups`` lists the ids of both tokenizers as ``a1,a2|b1;a3|b2,b3``.
    ``pairs`` holds the distinct linked ids as 64-bit integers, the first id in
    the upper half, and ``links`` the number of links of each as 32-bit ones.
    Consecutive documents share a ``block`` number.
    """
    with open(byte_file, encoding="utf-8") as file:
        content = file.read()
    with open(piece_file, "rb") as file:
        model = file.read()
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((content, Vocabulary.read(byte_file).strings, model))
    name = f"aligner {hashlib.sha256(content.encode() + model).hexdigest()}"
    columns = [id_col, *(field for field, _ in _FIELDS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_encoder(name, lambda: Aligner(*shared.value))
        empty, blank = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        block, held = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "").cast(pa.large_string())
            texts = pc.if_else(pc.equal(texts, empty), empty, pc.binary_join_element_wise(blank, texts, empty))
            for first, end, ids, offsets in aligner.encode_a(texts):
                own = texts.slice(first, end - first)
                raw = [text.as_buffer().to_pybytes() for text in own.cast(pa.large_binary())]
                ends = np.concatenate([[0], np.cumsum(list(map(len, raw)))])
                ids_b, offsets_b = aligner.encode_b(np.frombuffer(b"".join(raw), np.uint8), ends)
                numbers = []
                for text in raw:
                    if held and held + len(text) > BLOCK_BYTES:
                        block, held = block + 1, 0
                    held += len(text)
                    numbers.append(block)
                found = aligner.align(raw, ids, offsets, ids_b, offsets_b)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(numbers, pa.int64()), *found], columns)

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), *(T.StructField(*field) for field in _FIELDS)])
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def _block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn (block, pairs) rows into (block, a, b, documents), one row per pair and run of a block."""
    def summed(block: int, parts: list[bytes]) -> pa.RecordBatch:
        pairs, documents = np.unique(np.frombuffer(b"".join(parts), np.int64), return_counts=True)
        return pa.RecordBatch.from_pydict({
            "block": np.full(len(pairs), block), "a": (pairs >> 32).astype(np.int32), "b": (pairs & 0xFFFFFFFF).astype(np.int32),
            "documents": documents,
        })

    block, parts = None, []
    for batch in batches:
        for own, pairs in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if own != block and parts:
                yield summed(block, parts)
                parts = []
            block = own
            parts.append(pairs)
    if parts:
        yield summed(block, parts)


def link_counts(aligned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (block, a, b) of a stored result of ``align``, and (a, b, documents, best) of the corpus.

    A pair may repeat within a block that two tasks read.
    ``best`` tells whether no other pair with the same first id is linked in more documents.
    """
    pairs = stored(aligned.select("block", "pairs").mapInArrow(_block_pairs, "block long, a int, b int, documents long"), "linked-ids")
    counts = pairs.groupBy("a", "b").agg(F.sum("documents").alias("documents"))
    # One row per pair, so at most the second vocabulary's size for each first id.
    most = F.max("documents").over(Window.partitionBy("a"))
    return pairs.select("block", "a", "b"), counts.withColumn("best", F.col("documents") == most)


def alignment_report(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Count each document's tokens, groups and links, and how common its links are.

    Returns (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256).
    """
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2(F.col("groups").cast("binary"), 256)).alias("groups_sha256")
    aligned = stored(align(docs, byte_file, piece_file).select(
        "block", "doc_id", "n_a", "n_b", "n_groups", digest, "pairs", "links"
    ), "aligned")
    used, counts = link_counts(aligned)
    schema = T.StructType([
        aligned.schema["doc_id"], *(T.StructField(c, T.LongType()) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")),
        aligned.schema["groups_sha256"],
    ])

    def score(documents: pa.Table, weights: pa.Table) -> pa.Table:
        known = weights["a"].to_numpy().astype(np.int64) << 32 | weights["b"].to_numpy()
        order = np.argsort(known)
        known, best, count = known[order], weights["best"].to_numpy()[order], weights["documents"].to_numpy()[order]
        pairs, links = documents["pairs"].to_pylist(), documents["links"].to_pylist()
        ends = np.concatenate([[0], np.cumsum(list(map(len, links))) // 4])
        at, own = np.searchsorted(known, np.frombuffer(b"".join(pairs), np.int64)), np.frombuffer(b"".join(links), "<u4").astype(np.int64)
        if len(own):
            sums = [np.diff(np.concatenate([[0], np.cumsum(column)])[ends]) for column in (own, own * best[at], own * count[at])]
        else:
            sums = [np.zeros(len(documents), np.int64)] * 3
        for name, column in zip(("n_links", "n_best", "count_sum"), sums):
            documents = documents.append_column(name, pa.array(column))
        return documents.select(schema.names)

    weights = used.join(counts, ["a", "b"])
    return aligned.groupBy("block").cogroup(weights.groupBy("block")).applyInArrow(score, schema)
