"""Find benchmark passages in documents by winnowing.

Of every sliding window of k-gram hashes only the smallest is kept as a
fingerprint. Two texts that share a span as long as the window then share a
fingerprint of it, so joining the fingerprints of documents and benchmark
finds every document that holds such a span. In those documents the hits are
extended to the words around them and compared word for word.

Words are runs of letters and digits, with all characters outside ASCII taken
as letters, and A-Z read as a-z. An item's passages are its runs of
``span`` words; a shorter item is one passage, looked up by fingerprints of a
shorter guarantee. Items without words match nothing; a null text has no
words. Item ids that repeat count once. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultmart.session import stored
from vaultmart.llm.words import NOT_ALPHANUMERIC, blocks, find_words, gram_hashes, word_hashes

#: Consecutive words that count as a shared passage.
SPAN_WORDS = 13
#: A document is contaminated if passages cover at least one word in this many.
WORDS_PER_HIT = 20


def winnow(hashes: np.ndarray, first: np.ndarray, guarantee: int) -> tuple[np.ndarray, np.ndarray]:
    """Return fingerprints and the word each begins at, such that every shared span of ``guarantee`` words shares one."""
    k = (guarantee + 1) // 2
    width = guarantee - k + 1
    grams = gram_hashes(hashes, k)
    windows = len(grams) - width + 1
    if windows <= 0:
        return grams[:0], np.zeros(0, np.int64)
    # The smallest of each window and its leftmost place, found by comparing one gram of all windows at a time.
    smallest, place = grams[:windows].copy(), np.arange(windows)
    for shift in range(1, width):
        other = grams[shift : shift + windows]
        lower = other < smallest
        smallest[lower] = other[lower]
        place[lower] = np.flatnonzero(lower) + shift
    # Windows that cross the end of a text don't count.
    inside = np.ones(windows, bool)
    for end in first[1:-1].tolist():
        inside[max(end - guarantee + 1, 0) : end] = False
    place = place[inside]
    keep = np.ones(len(place), bool)
    np.not_equal(place[1:], place[:-1], out=keep[1:])
    place = place[keep]
    return grams[place], place


def fingerprints(texts: DataFrame, id_col: str, guarantees: list[int]) -> DataFrame:
    """Return the distinct fingerprints of each text: (id, fingerprint)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, _, data, offsets in blocks(batch.column(1)):
                starts, _, first = find_words(data, offsets, NOT_ALPHANUMERIC)
                hashes = word_hashes(data, starts, NOT_ALPHANUMERIC)
                for guarantee in guarantees:
                    found, place = winnow(hashes, first, guarantee)
                    rows = np.searchsorted(first, place, "right") - 1 + start
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), pa.array(found.view(np.int64))], [id_col, "fingerprint"]
                    )

    kind = texts.schema[id_col].dataType.simpleString()
    return texts.select(id_col, "text").mapInArrow(run, f"{id_col} {kind}, fingerprint long")


def passages(items: DataFrame, span: int) -> DataFrame:
    """Return every passage of the benchmark once: (passage, n, item_ids)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in blocks(batch.column(1)):
                for row, words in enumerate(split_words(data, offsets), start):
                    n = min(span, len(words))
                    found = sorted({b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)} if n else ())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array([row] * len(found), pa.int64())), pa.array(found, pa.binary()),
                         pa.array([n] * len(found), pa.int32())],
                        ["item_id", "passage", "n"],
                    )

    kind = items.schema["item_id"].dataType.simpleString()
    rows = items.select("item_id", "text").mapInArrow(run, f"item_id {kind}, passage binary, n int")
    return rows.groupBy("passage", "n").agg(F.collect_set("item_id").alias("item_ids"))


def split_words(data: np.ndarray, offsets: np.ndarray) -> Iterator[list[bytes]]:
    """The lower-case words of each text of a block."""
    raw = data.tobytes().lower()
    starts, ends, first = find_words(data, offsets, NOT_ALPHANUMERIC)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        yield [raw[i:j] for i, j in zip(starts[a:b].tolist(), ends[a:b].tolist())]


def extend_hits(candidates: DataFrame, id_col: str, spans: list[int]) -> DataFrame:
    """Return (id, n_words, start, passage): the runs of words around each hit, or one row without passage.

    ``candidates`` has the id, the text and the fingerprints found in it, or null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in blocks(batch.column(1)):
                starts, ends, first = find_words(data, offsets, NOT_ALPHANUMERIC)
                counts = np.diff(first)
                hits = batch.column(2).slice(start, end - start)
                rows, places, found = [], [], []
                with_hits = np.flatnonzero(hits.is_valid().to_numpy(zero_copy_only=False))
                if len(with_hits):
                    raw = data.tobytes().lower()
                    hashes = word_hashes(data, starts, NOT_ALPHANUMERIC)
                for row in with_hits.tolist():
                    a, b = int(first[row]), int(first[row + 1])
                    words = [raw[i:j] for i, j in zip(starts[a:b].tolist(), ends[a:b].tolist())]
                    known = np.array(hits[row].as_py(), np.int64).view(np.uint64)
                    for n in spans:
                        k = (n + 1) // 2
                        near = np.flatnonzero(np.isin(gram_hashes(hashes[a:b], k), known))
                        begins = np.unique((near[:, None] - np.arange(n - k + 1)).ravel())
                        for i in begins[(begins >= 0) & (begins <= b - a - n)].tolist():
                            rows.append(row)
                            places.append(i)
                            found.append(b" ".join(words[i : i + n]))
                    rows.append(row)
                    places.append(None)
                    found.append(None)
                plain = np.setdiff1d(np.arange(end - start), with_hits)
                rows = np.concatenate([np.array(rows, np.int64), plain])
                none = [None] * len(plain)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows + start)), pa.array(counts[rows]),
                     pa.array(places + none, pa.int32()), pa.array(found + none, pa.binary())],
                    [id_col, "n_words", "start", "passage"],
                )

    kind = candidates.schema[id_col].dataType.simpleString()
    return candidates.mapInArrow(run, f"{id_col} {kind}, n_words long, start int, passage binary")


def find_contamination(docs: DataFrame, items: DataFrame, span: int = SPAN_WORDS, id_col: str = "doc_id") -> DataFrame:
    """Return (id, n_words, hits, item_ids) for every row of ``docs`` (id, text) against ``items`` (item_id, text).

    ``hits`` lists the passages found as (start word, number of words). Document ids must be unique.
    """
    known = stored(passages(items, span), "passages")
    spans = sorted(row.n for row in known.select("n").distinct().collect())
    marks = fingerprints(items, "item_id", spans or [span]).select("fingerprint").distinct()
    marks = stored(marks, "fingerprints")
    hits = fingerprints(docs, id_col, spans or [span]).join(marks, "fingerprint", "left_semi")
    hits = hits.groupBy(id_col).agg(F.collect_set("fingerprint").alias("fingerprints"))
    around = extend_hits(docs.select(id_col, "text").join(hits, id_col, "left"), id_col, spans)
    return (
        around.join(known, "passage", "left")
        .groupBy(id_col)
        .agg(
            F.first("n_words").alias("n_words"),
            F.collect_list(F.when(F.col("n").isNotNull(), F.struct("start", "n"))).alias("hits"),
            F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"),
        )
    )


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Return (doc_id, n_words, n_hit, n_items, items_sha256, contaminated) for every document."""
    found = find_contamination(docs, items)
    # Words that passages cover: each passage adds what lies beyond the furthest end so far.
    covered = F.aggregate(
        F.array_sort("hits"),
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words")),
        lambda seen, hit: F.struct(
            F.greatest(seen["end"], hit["start"] + hit["n"]).alias("end"),
            (seen["words"] + F.greatest(hit["start"] + hit["n"] - F.greatest(seen["end"], hit["start"]), F.lit(0))).alias("words"),
        ),
        lambda seen: seen["words"],
    )
    ids = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.withColumn("n_hit", covered).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * WORDS_PER_HIT >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Remove contaminated documents; the others keep all their columns."""
    bad = contamination_report(docs, items).where("contaminated").select("doc_id")
    return docs.join(bad, "doc_id", "left_anti")
