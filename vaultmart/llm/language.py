"""Language identification by rank-order profiles.

A language's profile lists its most frequent character n-grams of one to three
characters by rank. A document's own ranking is compared with each profile:
every n-gram adds how far its rank is out of place, or the most there is if
the profile lacks it. The nearest profile wins.

Only letters count; anything between them reads as one blank. Ties go to the
n-gram with the lower code points and to the language that sorts first. A text
that is null or has no letter is ``und`` with score 0, as are all texts if
there are no profiles. Rows without language teach nothing. Other columns are
not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultmart.llm.words import blocks

#: N-grams that a profile ranks.
PROFILE_SIZE = 400
UNKNOWN = "und"
_BLANK = 0x20


@cache
def letter_table() -> np.ndarray:
    """The lower-case letter of every code point, or a blank."""
    table = np.full(0x110000, _BLANK, np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            lower = char.lower()
            table[point] = ord(lower) if len(lower) == 1 else point
    return table


def text_grams(text: bytes) -> np.ndarray:
    """Return the n-grams of a text, sorted, each as a number; none if it has no letter."""
    letters = letter_table()[np.frombuffer(text.decode("utf-8").encode("utf-32-le"), np.uint32)]
    letters = np.concatenate([[_BLANK], letters, [_BLANK]]).astype(np.uint64)
    blank = letters == _BLANK
    letters = letters[~(blank & np.concatenate([[False], blank[:-1]]))]
    if len(letters) < 3:
        return letters[:0]
    pairs = letters[:-1] << np.uint64(21) | letters[1:]
    triples = pairs[:-1] << np.uint64(21) | letters[2:]
    return np.sort(np.concatenate([letters[letters != _BLANK], pairs, triples]))


def count_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and how often each occurs."""
    at = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, int)
    return values[at], np.diff(np.append(at, len(values)))


def rank(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the most frequent n-grams, best first."""
    if len(grams) > PROFILE_SIZE:
        least = np.partition(counts, len(counts) - PROFILE_SIZE)[len(counts) - PROFILE_SIZE]
        often = counts >= least
        grams, counts = grams[often], counts[often]
    return grams[np.argsort(-counts, kind="stable")][:PROFILE_SIZE]


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Rank the n-grams of each language over all its documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def merge(lang: str, parts: list[tuple[np.ndarray, np.ndarray]]) -> None:
            grams, counts = (np.concatenate(x) for x in zip(*parts, totals.get(lang, (np.zeros(0, np.uint64), np.zeros(0, int)))))
            grams, inverse = np.unique(grams, return_inverse=True)
            totals[lang] = grams, np.bincount(inverse, counts, len(grams)).astype(np.int64)

        for batch in batches:
            langs = batch.column(1).to_pylist()
            for start, end, data, offsets in blocks(batch.column(0)):
                parts: dict[str, list] = {}
                for row in range(start, end):
                    text = data[offsets[row - start] : offsets[row - start + 1]].tobytes()
                    parts.setdefault(langs[row], []).append(count_runs(text_grams(text)))
                for lang, own in parts.items():
                    merge(lang, own)
        for lang, (grams, counts) in totals.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(grams), "gram": grams.view(np.int64), "count": counts})

    rows = docs.select(text_col, F.col(lang_col).alias("lang")).where("lang IS NOT NULL")
    totals = rows.mapInArrow(run, "lang string, gram long, count long").groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "gram"))
    best = totals.withColumn("place", place).where(F.col("place") <= PROFILE_SIZE)
    profiles: dict[str, list[int]] = {}
    for row in best.orderBy("lang", "place").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return {lang: np.array(grams, np.uint64) for lang, grams in profiles.items()}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, lang_pred, score); the score is how much nearer the best profile is than the second."""
    langs = sorted(profiles)
    # Ranks by n-gram, one row per language; the last place stands for n-grams that no profile has.
    known = np.unique(np.concatenate([np.zeros(0, np.uint64), *profiles.values()]))
    ranks = np.full((len(langs), len(known) + 1), -1)
    for row, lang in enumerate(langs):
        ranks[row, np.searchsorted(known, profiles[lang])] = np.arange(len(profiles[lang]))

    def judge(text: bytes) -> tuple[str, float]:
        own = rank(*count_runs(text_grams(text)))
        if not len(own) or not langs:
            return UNKNOWN, 0.0
        at = np.searchsorted(known, own)
        at[known[np.minimum(at, len(known) - 1)] != own] = len(known)
        places = ranks[:, at]
        apart = np.where(places < 0, PROFILE_SIZE, np.abs(places - np.arange(len(own)))).sum(axis=1)
        best = int(np.argmin(apart))
        others = np.delete(apart, best)
        second = int(others.min()) if len(others) else PROFILE_SIZE * len(own)
        return langs[best], 1 - int(apart[best]) / second if second else 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for start, end, data, offsets in blocks(batch.column(1)):
                found += [judge(data[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:])]
            names, scores = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], [id_col, "lang_pred", "score"]
            )

    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())
    ])
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def fold(id_col: str, folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from two thirds of ``docs`` (doc_id, text, lang) and predict all: (doc_id, held_out, lang_pred, score)."""
    profiles = learn_profiles(docs.where(fold("doc_id", 3) != 1))
    return identify(docs, profiles).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """Remove documents whose language can't be told; the others keep all their columns."""
    unknown = identify_languages(docs).where(F.col("lang_pred") == UNKNOWN).select("doc_id")
    return docs.join(unknown, "doc_id", "left_anti")
