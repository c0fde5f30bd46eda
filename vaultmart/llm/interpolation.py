"""Score texts with a bigram language model smoothed by deleted interpolation.

The probability of a token mixes three estimates: its relative frequency after
the token before it, its relative frequency anywhere, and a uniform one. The
weights depend on how often the context was seen. Expectation-maximisation
learns them on held-out counts: each bigram of the training texts is judged by
counts from which it has been deleted.

Counts cover the whole corpus and never pass through one task. Texts are cut
into parcels of about ``PARCEL_TOKENS`` tokens. A parcel sends each distinct
n-gram once to the task that owns its range of hashes; that task adds up the
counts of all parcels and answers each with the totals. The answers join the
parcel's texts, which are then scored on their own.

Tokens are words between ASCII white space, with A-Z read as a-z, and one end
token per text; a null or empty text has just that. N-grams are compared by
hashes, of which ``KEY_BYTES`` bytes remain within a range; about one n-gram
in a million shares its count with another. Without training texts all counts
are 0 and the estimate is uniform. Ids must be unique. Other columns are not
read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultmart.llm.language import fold
from vaultmart.session import stored
from vaultmart.llm.words import WHITE_SPACE, blocks, find_words, gram_hashes, mix, word_hashes

PARCEL_TOKENS = 1_000_000
KEY_BYTES = 5
#: EM rounds; the likelihood settles long before.
ROUNDS = 60
#: Context frequencies share a bucket within a factor of two, estimates within an eighth of that.
STEPS_PER_OCTAVE = 8

_END = mix(np.array([1], np.uint64))[0]
_NEVER = 10_000


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes of all texts, each text's followed by the end token, and where each text's begin."""
    parts, sizes = [], []
    for _, _, data, offsets in blocks(texts):
        starts, _, first = find_words(data, offsets, WHITE_SPACE)
        parts.append(np.insert(word_hashes(data, starts, WHITE_SPACE), first[1:], _END))
        sizes.append(np.diff(first) + 1)
    offsets = np.concatenate([[0], *sizes]).cumsum()
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64), offsets


class Grams:
    """The distinct words and bigrams of a parcel. The end token of the text before stands for a text's start."""

    def __init__(self, texts: pa.Array) -> None:
        tokens, self.offsets = tokens_of(texts)
        self.words, self.word = np.unique(tokens, return_inverse=True)
        self.context = np.concatenate([[np.searchsorted(self.words, _END)], self.word[:-1]])
        pairs = gram_hashes(np.concatenate([[_END], tokens]).astype(np.uint64), 2)
        self.pairs, self.pair = np.unique(pairs, return_inverse=True)


def parcels(docs: DataFrame) -> DataFrame:
    """Gather texts into (parcel, doc_ids, training, sizes, texts), the texts compressed in a row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3).compress
        held, size = [], 0

        def parcel() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            texts = pc.fill_null(table[1], "").cast(pa.large_binary())
            raw = b"".join(texts.to_pylist())
            lengths = pc.binary_length(texts).to_pylist()
            return pa.RecordBatch.from_pydict({
                "doc_ids": [table[0].to_pylist()], "training": [table[2].to_pylist()], "sizes": [lengths], "texts": [press(raw)],
            })

        for batch in batches:
            lengths = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy()
            ends = np.cumsum(lengths // 6 + 1)
            at = 0
            while at < len(batch):
                # About six bytes to a token; a text stays whole.
                reach = PARCEL_TOKENS - size + (ends[at - 1] if at else 0)
                end = min(int(np.searchsorted(ends, reach)) + 1, len(batch))
                held.append(batch.slice(at, end - at))
                size += int(ends[end - 1] - (ends[at - 1] if at else 0))
                at = end
                if size >= PARCEL_TOKENS:
                    yield parcel()
                    held, size = [], 0
        if held:
            yield parcel()

    rows = docs.select("doc_id", "text", "training").mapInArrow(
        run, "doc_ids array<long>, training array<boolean>, sizes array<long>, texts binary"
    )
    return rows.withColumn("parcel", F.expr("uuid()"))


def open_parcel(row: dict) -> tuple[Grams, np.ndarray]:
    """Return a parcel's n-grams and which of its tokens are for training."""
    raw = zstandard.ZstdDecompressor().decompress(row["texts"], max_output_size=sum(row["sizes"]) or 1) if sum(row["sizes"]) else b""
    offsets = np.concatenate([[0], np.cumsum(row["sizes"])]).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(raw)]
    grams = Grams(pa.Array.from_buffers(pa.large_string(), len(row["sizes"]), buffers))
    return grams, np.repeat(np.array(row["training"], bool), np.diff(grams.offsets))


def count_requests(parcel_table: DataFrame, bits: int) -> DataFrame:
    """Send each parcel's distinct n-grams to their ranges: (kind, range, parcel, keys, counts)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                grams, training = open_parcel(row)
                for kind, keys, inverse in ((1, grams.words, grams.word), (2, grams.pairs, grams.pair)):
                    counts = np.bincount(inverse, training, len(keys)).astype("<u4")
                    bounds = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64)) if bits else [0, len(keys)]
                    short = ((keys << np.uint64(bits)) >> np.uint64(64 - 8 * KEY_BYTES)).astype("<u8")
                    short = short.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
                    full = [(i, a, b) for i, (a, b) in enumerate(pairwise(np.asarray(bounds).tolist())) if a < b]
                    yield pa.RecordBatch.from_pydict({
                        "kind": pa.array([kind] * len(full), pa.int32()), "range": pa.array([i for i, _, _ in full], pa.int32()),
                        "parcel": [row["parcel"]] * len(full), "keys": [short[a:b].tobytes() for _, a, b in full],
                        "counts": [pack_counts(counts[a:b]) for _, a, b in full],
                    })

    return parcel_table.mapInArrow(run, "kind int, range int, parcel string, keys binary, counts binary")


def pack_counts(counts: np.ndarray) -> bytes:
    """Write counts in byte planes, which compress well because most counts are small."""
    return np.ascontiguousarray(counts.astype("<u8").view(np.uint8).reshape(-1, 8).T[: max(1, (int(counts.max(initial=0)).bit_length() + 7) // 8)]).tobytes()


def unpack_counts(raw: bytes, n: int) -> np.ndarray:
    """Undo pack_counts for n counts."""
    planes = np.zeros((n, 8), np.uint8)
    own = np.frombuffer(raw, np.uint8).reshape(-1, n)
    planes[:, : len(own)] = own.T
    return planes.reshape(-1).view("<u8").astype(np.int64)


def add_up(group: pa.Table) -> pa.Table:
    """Add up the counts of one range over all parcels, and answer each parcel in the order of its keys."""
    keys, counts, sizes = [], [], []
    for key, count in zip(group["keys"].to_pylist(), group["counts"].to_pylist()):
        n = len(key) // KEY_BYTES
        wide = np.zeros((n, 8), np.uint8)
        wide[:, :KEY_BYTES] = np.frombuffer(key, np.uint8).reshape(n, KEY_BYTES)
        keys.append(wide.reshape(-1).view("<u8"))
        counts.append(unpack_counts(count, n))
        sizes.append(n)
    known, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(inverse, np.concatenate(counts), len(known)).astype(np.int64)
    answers = np.split(totals[inverse], np.cumsum(sizes)[:-1])
    n = len(sizes)
    return pa.table({
        "kind": group["kind"], "range": group["range"], "parcel": group["parcel"],
        "n": pa.array(sizes, pa.int64()), "totals": pa.array([pack_counts(a) for a in answers], pa.binary()),
        # Once per range: the tokens counted and how many are distinct.
        "tokens": pa.array([int(totals.sum())] + [0] * (n - 1), pa.int64()),
        "distinct": pa.array([int((totals > 0).sum())] + [0] * (n - 1), pa.int64()),
    })


@dataclass
class Model:
    """Training tokens, distinct ones among them, and the weights (bigram, unigram, uniform) by context bucket."""

    tokens: int
    distinct: int
    weights: np.ndarray


def parcel_counts(row: dict) -> tuple[Grams, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a parcel's n-grams, its training tokens and each token's count, context count and bigram count."""
    grams, training = open_parcel(row)
    totals = {1: [], 2: []}
    for answer in sorted(row["answers"], key=lambda a: (a["kind"], a["range"])):
        totals[answer["kind"]].append(unpack_counts(answer["totals"], answer["n"]))
    words, pairs = np.concatenate(totals[1]), np.concatenate(totals[2])
    return grams, training, words[grams.word], words[grams.context], pairs[grams.pair]


def context_bucket(counts: np.ndarray) -> np.ndarray:
    """Buckets 0 for unseen contexts, then one per power of two."""
    return np.frexp(counts.astype(float))[1]


def deleted_counts(answered: DataFrame, tokens: int) -> list:
    """Tabulate the training tokens by context bucket and by both estimates without the token itself."""

    def steps(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        share = part / np.maximum(whole, 1)
        return np.where(part > 0, np.round(-np.log2(np.where(part > 0, share, 1)) * STEPS_PER_OCTAVE), _NEVER).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                _, training, word, context, pair = parcel_counts(row)
                word, context, pair = (x[training] - 1 for x in (word, context, pair))
                cells = np.stack([context_bucket(context), steps(pair, context), steps(word, np.full(len(word), tokens - 1))])
                code, count = np.unique((cells[0] << 40) + (cells[1] << 20) + cells[2], return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "bucket": code >> 40, "pair": code >> 20 & (1 << 20) - 1, "word": code & (1 << 20) - 1, "count": count,
                })

    cells = answered.mapInArrow(run, "bucket long, pair long, word long, count long")
    # Bounded by the buckets and steps, whatever the size of the corpus.
    return cells.groupBy("bucket", "pair", "word").agg(F.sum("count").alias("count")).collect()


def learn_weights(cells: list, distinct: int) -> np.ndarray:
    """Fit the mixture weights of every context bucket by expectation-maximisation."""
    weights = np.tile([0.4, 0.5, 0.1], (64, 1))
    weights[0] = [0.0, 0.9, 0.1]
    if not cells:
        return weights
    bucket, pair, word, count = np.array([tuple(row) for row in cells]).T
    estimate = lambda steps: np.where(steps == _NEVER, 0.0, np.exp2(-steps / STEPS_PER_OCTAVE))
    estimates = np.stack([estimate(pair), estimate(word), np.full(len(pair), 1 / (distinct + 1))], axis=1)
    for own in np.unique(bucket):
        rows, n = estimates[bucket == own], count[bucket == own]
        for _ in range(ROUNDS):
            shares = rows * weights[own]
            shares /= shares.sum(axis=1, keepdims=True)
            # One more token for each estimate keeps all weights above 0.
            weights[own] = (n @ shares + (weights[own] > 0)) / (n.sum() + (weights[own] > 0).sum())
    # Contexts more frequent than any seen take the weights of the nearest bucket below.
    seen = set(np.unique(bucket).tolist())
    for own in range(1, 64):
        if own not in seen and own - 1 in seen:
            weights[own] = weights[own - 1]
            seen.add(own)
    return weights


def score_parcels(answered: DataFrame, model: Model) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, base_score, score) for every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                grams, _, word, context, pair = parcel_counts(row)
                weights = model.weights[context_bucket(context)]
                mixed = (
                    weights[:, 0] * pair / np.maximum(context, 1)
                    + weights[:, 1] * word / max(model.tokens, 1)
                    + weights[:, 2] / (model.distinct + 1)
                )
                base = np.log10((word + 1) / (model.tokens + model.distinct + 1))
                starts = grams.offsets[:-1]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": row["doc_ids"], "n_tokens": np.diff(grams.offsets),
                    "n_known": np.add.reduceat((word > 0).astype(np.int64), starts),
                    "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(np.log10(mixed), starts),
                })

    return answered.mapInArrow(run, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def train_and_score(docs: DataFrame) -> tuple[DataFrame, Model]:
    """Learn from the rows of ``docs`` (doc_id, text, training) that are for training, and score all."""
    every = stored(parcels(docs), "parcels")
    bits = max(every.count() - 1, 0).bit_length()
    requests = count_requests(every, bits)
    totals = stored(
        requests.groupBy("kind", "range").applyInArrow(
            add_up, "kind int, range int, parcel string, n long, totals binary, tokens long, distinct long"
        ),
        "counts",
    )
    size = totals.where("kind = 1").agg(F.sum("tokens"), F.sum("distinct")).first()
    answers = totals.groupBy("parcel").agg(F.collect_list(F.struct("kind", "range", "n", "totals")).alias("answers"))
    answered = stored(every.join(answers, "parcel"), "answered")
    tokens, distinct = size[0] or 0, size[1] or 0
    model = Model(tokens, distinct, learn_weights(deleted_counts(answered, tokens), distinct))
    return score_parcels(answered, model), model


def score_documents(docs: DataFrame) -> DataFrame:
    """Learn from six sevenths of ``docs`` (doc_id, text) and score all.

    Returns (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score).
    """
    held_out = fold("doc_id", 7) == 2
    scores, model = train_and_score(docs.select("doc_id", "text", (~held_out).alias("training")))
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score",
    )
