"""Rank documents for many queries at once: a pipeline over owners of terms.

An index pass cuts the documents into blocks and writes, for every block, the
postings of the terms that the queries use. Terms are then dealt to a few
owners by document frequency, rare terms first. A block's bundle visits one
owner after another by cogroup. It carries the accumulators of all queries: the
documents of the block that score so far, with their sums. Each owner adds the
contributions of its terms. After the last one, every block hands on the best
documents of each query, and the best of those are the result.

An owner leaves out accumulators that can't reach the best documents of the
block even if all later terms were to count in full, and admits no new ones
once these can't either. That changes no result.

Scores are whole numbers. With N the number of documents that have terms, L
the number of their terms, n that of one document, df the number of documents
that hold a term and tf its occurrences in one, a term weighs
``w = floor(1000 ln((2N + 2) / (2df + 1)))``, a document's length counts as
``m = 75 + 25 n N div L``, and the term adds ``w (10^9 tf div (1000 tf + 12 m))``,
once for each time that it stands in the query.

Terms are runs of ASCII letters, digits and characters beyond ASCII, with A-Z
read as a-z, and are compared by 64-bit hashes. A null or empty text has no terms: such a
document is never found, such a query finds nothing. Equal scores rank by
ascending document id. Repeated documents, and repeated queries, rank each for
itself; of queries with equal ids, each has its own ranks. Very long texts take
part in full. A document without an id has no name to be found by and is left
out. Columns other than id and text are not read; without documents or queries
the result is empty.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultmart.llm.words import NOT_ALPHANUMERIC, blocks, find_words, word_hashes
from vaultmart.session import stored

#: Owners of terms, each a stage of the pipeline.
OWNERS = 4
#: Documents that a block has at most.
BLOCK_DOCUMENTS = 4096
#: Terms of the queries that are searched in one pass; more queries take more passes. This bounds what travels to the tasks.
PASS_TERMS = 50_000
#: No term adds more than this for each unit of its weight.
MOST = 1_000_000
_HEADER = -1


@dataclass
class Queries:
    """The terms of a group of queries: their hashes, rising, and for each query which of them it has, and how often."""

    ids: list
    hashes: np.ndarray
    terms: list[np.ndarray]
    counts: list[np.ndarray]


@dataclass
class Weighted:
    """Queries with the weight of each term, and the stage that owns it."""

    queries: Queries
    weights: np.ndarray
    owners: np.ndarray


def text_terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, term hashes, where each text's begin) for each block of a text column."""
    for start, end, data, offsets in blocks(texts):
        words, _, first = find_words(data, offsets, NOT_ALPHANUMERIC)
        yield start, end, word_hashes(data, words, NOT_ALPHANUMERIC), first


def query_groups(items: DataFrame, id_col: str, text_col: str) -> Iterator[Queries]:
    """Read the queries in groups of at most PASS_TERMS terms, unless a single one has more."""
    def grouped(ids: list, found: list[Counter]) -> Queries:
        hashes = np.array(sorted(set().union(*found)), np.uint64)
        terms = [np.searchsorted(hashes, np.array(list(own), np.uint64)) for own in found]
        return Queries(ids, hashes, terms, [np.array(list(own.values()), np.int64) for own in found])

    ids, found, held = [], [], 0
    for row in items.select(id_col, text_col).toLocalIterator():
        own = Counter(h for *_, hashes, _ in text_terms(pa.array([row[1]], pa.string())) for h in hashes.tolist())
        if not own:
            continue
        if ids and held + own.total() > PASS_TERMS:
            yield grouped(ids, found)
            ids, found, held = [], [], 0
        ids.append(row[0])
        found.append(own)
        held += own.total()
    if ids:
        yield grouped(ids, found)


def index(docs: DataFrame, shared: Broadcast[Queries], id_col: str, text_col: str) -> DataFrame:
    """Return (block, term, size, total, documents, numbers): postings of the queries' terms.

    ``documents`` are positions within the block, ``numbers`` the occurrences
    there. One header row a block has the ids of its documents that have terms, and their
    numbers of terms, which add up to ``total``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, block = shared.value.hashes, TaskContext.get().partitionId() << 32
        ids, lengths, keys = [], [], []

        def postings() -> pa.RecordBatch:
            found, numbers = np.unique(np.concatenate(keys), return_counts=True)
            terms, documents = np.divmod(found, BLOCK_DOCUMENTS)
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(terms)) + 1]) if len(terms) else np.zeros(0, np.int64)
            parts = list(zip(cuts.tolist(), [*cuts[1:].tolist(), len(terms)]))
            return pa.RecordBatch.from_pydict({
                "block": pa.array([block] * (len(parts) + 1), pa.int64()),
                "term": pa.array([_HEADER, *terms[cuts].tolist()], pa.int64()),
                "size": pa.array([len(ids), *(end - start for start, end in parts)], pa.int64()),
                "total": pa.array([sum(lengths)] + [0] * len(parts), pa.int64()),
                "documents": pa.array([np.array(ids, "<i8").tobytes(), *(documents[a:b].astype("<i4").tobytes() for a, b in parts)]),
                "numbers": pa.array([np.array(lengths, "<i8").tobytes(), *(numbers[a:b].astype("<i4").tobytes() for a, b in parts)]),
            })

        for batch in batches:
            for start, end, hashes, first in text_terms(batch.column(1)):
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                used = known[at] == hashes
                sizes, own = np.diff(first), batch.column(0).slice(start, end - start).to_pylist()
                for i in np.flatnonzero(sizes).tolist():
                    part = slice(first[i], first[i + 1])
                    keys.append(at[part][used[part]] * BLOCK_DOCUMENTS + len(ids))
                    ids.append(own[i])
                    lengths.append(int(sizes[i]))
                    if len(ids) == BLOCK_DOCUMENTS:
                        yield postings()
                        block += 1
                        ids, lengths, keys = [], [], []
        if ids:
            yield postings()

    schema = "block long, term long, size long, total long, documents binary, numbers binary"
    return docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), text_col).mapInArrow(run, schema)


def weigh(queries: Queries, postings: DataFrame) -> tuple[Weighted, int, int]:
    """Weigh the queries' terms and deal them to owners, each with about as many postings; also return N and L."""
    found = postings.groupBy("term").agg(F.sum("size").alias("size"), F.sum("total").alias("total")).collect()
    documents, total = next(((row["size"], row["total"]) for row in found if row["term"] == _HEADER), (0, 0))
    frequency = np.zeros(len(queries.hashes), np.int64)
    for row in found:
        if row["term"] != _HEADER:
            frequency[row["term"]] = row["size"]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64)
    order = np.argsort(frequency, kind="stable")
    before = np.cumsum(frequency[order]) - frequency[order]
    owners = np.zeros(len(frequency), np.int64)
    owners[order] = np.minimum(before * OWNERS // max(int(frequency.sum()), 1), OWNERS - 1)
    return Weighted(queries, weights, owners), documents, total


class Bundle:
    """A block's documents and its accumulators: for each query the documents that score, and their sums."""

    SCHEMA = "block long, ids binary, lengths binary, query binary, document binary, score binary, closed binary"

    def __init__(self, row: dict) -> None:
        read = lambda name, kind: np.frombuffer(row[name], kind)
        self.block, self.ids, self.lengths = row["block"], read("ids", "<i8"), read("lengths", "<i8")
        self.query, self.document, self.score = read("query", "<i4"), read("document", "<i4"), read("score", "<i8")
        #: Queries that admit no further documents.
        self.closed = read("closed", "?")

    def visit(self, terms: pa.Table, stage: int, best: int, weighted: Weighted, documents: int, total: int) -> None:
        """Add the contributions of one owner's terms."""
        lengths = 75 + 25 * self.lengths * documents // total
        added = {}
        for term, where, numbers in zip(*(terms[name].to_pylist() for name in ("term", "documents", "numbers"))):
            where, numbers = np.frombuffer(where, "<i4"), np.frombuffer(numbers, "<i4").astype(np.int64)
            added[term] = where, weighted.weights[term] * (1_000_000_000 * numbers // (1000 * numbers + 12 * lengths[where]))
        queries = weighted.queries
        cuts = np.searchsorted(self.query, np.arange(len(queries.ids) + 1)).tolist()
        closed = np.zeros(len(queries.ids), bool) if not len(self.closed) else self.closed.copy()
        sums, kept = np.zeros(len(self.ids), np.int64), []
        for i, (own, counts) in enumerate(zip(queries.terms, queries.counts)):
            held = self.document[cuts[i] : cuts[i + 1]]
            sums[:] = 0
            for term, count in zip(own.tolist(), counts.tolist()):
                if term in added:
                    where, scores = added[term]
                    sums[where] += count * scores
            if closed[i]:
                reached, scores = held, self.score[cuts[i] : cuts[i + 1]] + sums[held]
            else:
                sums[held] += self.score[cuts[i] : cuts[i + 1]]
                reached = np.flatnonzero(sums)
                scores = sums[reached]
            if len(reached) > best:
                later = weighted.owners[own] > stage
                rest = int((weighted.weights[own] * counts)[later].sum()) * MOST
                least = np.partition(scores, len(scores) - best)[len(scores) - best]
                closed[i] |= rest < least
                stay = scores + rest >= least
                reached, scores = reached[stay], scores[stay]
            kept.append((np.full(len(reached), i, "<i4"), reached.astype("<i4"), scores))
        self.closed = closed
        self.query, self.document, self.score = map(np.concatenate, zip(*kept))

    def row(self) -> pa.Table:
        content = {name: [getattr(self, name).tobytes()] for name in ("ids", "lengths", "query", "document", "score", "closed")}
        return pa.table({"block": pa.array([self.block], pa.int64()), **content})


def search(
    docs: DataFrame, items: DataFrame, best: int = 20, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """Return (item id, rank, doc_id, score): for each query the ``best`` documents with a score above 0."""
    spark = docs.sparkSession
    schema = T.StructType([
        T.StructField(item_col, items.schema[item_col].dataType), T.StructField("rank", T.IntegerType()),
        T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType()),
    ])
    result = spark.createDataFrame([], schema)
    for queries in query_groups(items, item_col, text_col):
        result = result.unionByName(_search_group(docs, queries, best, id_col, text_col, schema))
    return result


def _search_group(docs: DataFrame, queries: Queries, best: int, id_col: str, text_col: str, schema: T.StructType) -> DataFrame:
    context = docs.sparkSession.sparkContext
    postings = stored(index(docs, context.broadcast(queries), id_col, text_col), "postings")
    weighted, documents, total = weigh(queries, postings)
    shared = context.broadcast(weighted)

    def owned(stage: int) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            owners = shared.value.owners
            for batch in batches:
                yield batch.filter(pa.array(owners[batch.column(1).to_numpy()] == stage))

        rows = postings.where(F.col("term") != _HEADER).select("block", "term", "documents", "numbers")
        return rows.mapInArrow(run, rows.schema)

    def visit(stage: int):
        def run(bundles: pa.Table, terms: pa.Table) -> pa.Table:
            bundle = Bundle(bundles.to_pylist()[0])
            bundle.visit(terms, stage, best, shared.value, documents, total)
            return bundle.row()

        return run

    none = F.lit(b"")
    bundles = postings.where(F.col("term") == _HEADER).select(
        "block", F.col("documents").alias("ids"), F.col("numbers").alias("lengths"),
        none.alias("query"), none.alias("document"), none.alias("score"), none.alias("closed"),
    )
    for stage in range(OWNERS):
        bundles = bundles.groupBy("block").cogroup(owned(stage).groupBy("block")).applyInArrow(visit(stage), Bundle.SCHEMA)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                bundle = Bundle(row)
                yield pa.RecordBatch.from_pydict({
                    "query": bundle.query, "doc_id": bundle.ids[bundle.document], "score": bundle.score,
                })

    found = bundles.mapInArrow(scores, "query int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)

    names = docs.sparkSession.createDataFrame(
        list(enumerate(queries.ids)), T.StructType([T.StructField("query", T.IntegerType()), schema.fields[0]])
    )
    return ranked.join(F.broadcast(names), "query").select(schema.names[0], F.col("rank").cast("int"), "doc_id", "score")
