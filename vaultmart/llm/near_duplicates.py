"""Near-duplicate documents by an LSH forest of MinHash signatures.

Documents are compared by their sets of word shingles. Equal sets form a class
at once. Each class then gets a MinHash signature, and several sorted orders
of the signatures, each starting at other hashes, play the part of trees:
documents whose signatures share a prefix lie side by side.

How deep a tree is searched depends on how crowded it is there. In a region of
at most ``REGION`` documents with a common prefix, all neighbours become
candidates. A crowded region is parted by longer prefixes until its parts are
small; its documents keep the likeliest of their neighbours in the order, and
are compared at a few depths with the region's centre, the document that
shares the most prefixes. That finds the original among thousands of edited copies, which
resemble it more than each other.

Candidates whose signatures differ too much are left out; links are confirmed
on the full sets, first each document's likeliest one, then all those between
documents that are not connected yet. Classes are joined by the links.

The orders can miss a document of a crowded region that is close to very few of
the others. So these documents go through an exact search too: with all shingles
in one order, rare ones first, two linked sets have a common shingle near the
start of both. Only documents that are not connected yet are compared.

A document without words is linked with nothing; one with fewer words than a
shingle has all of them as its only shingle. Ids must be unique longs. Other
columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultmart.session import stored
from vaultmart.llm.words import WHITE_SPACE, blocks, find_words, mix, shingle_sets, word_hashes
from vaultmart.operators.components import connected_components
from vaultmart.operators.relational import growing

SHINGLE_WORDS = 5
#: Links need at least this share of common shingles, in percent.
LINK_PERCENT = 75
#: Hashes of a signature, of 16 bits each, and sorted orders of them.
HASHES = 64
TREES = 16
#: Lengths of the prefixes by which crowded regions are parted. Neighbours share the shortest at least.
DEPTHS = (2, 4, 8)
#: Neighbours in an order that a document is compared with; larger regions count as crowded.
REGION = 16
#: Partners that a document of a crowded region keeps from among its neighbours in an order.
CROWDED_PARTNERS = 4
#: Equal hashes that a candidate needs. A pair at the threshold has fewer about three times in a million.
LEAST_EQUAL = HASHES // 2
#: Size of the bit map that picks the documents whose full sets are needed, 2 MB. A fuller one picks more than needed.
BITS = 1 << 24
#: Counters of the histogram by which shingles are ordered, 16 MB. With fewer, more pairs are compared, but none is lost.
COUNTERS = 1 << 22
#: Numbers of an array that come to the driver as one row.
PIECE = 1 << 16

FOUND = ["a", "b", "equal", "tree", "key"]

_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash a set of shingle hashes."""
    lowest = np.full(HASHES, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        part = shingles[at : at + 4096]
        np.minimum(lowest, (part[None, :] * _FACTORS[:, None]).min(axis=1), out=lowest)
    return (mix(lowest) >> np.uint64(48)).astype(">u2")


def text_shingles(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row number with the text's set of shingle hashes, sorted."""
    for start, end, data, offsets in blocks(texts):
        starts, _, first = find_words(data, offsets, WHITE_SPACE)
        sets, ends = shingle_sets(word_hashes(data, starts, WHITE_SPACE), first, SHINGLE_WORDS)
        for row, (a, b) in enumerate(pairwise(ends.tolist()), start):
            yield row, sets[a:b]


def sketches(docs: DataFrame) -> DataFrame:
    """Return (doc_id, n_shingles, set_high, set_low, signature); the two middle ones identify the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, high, low, signatures = [], [], [], []
            for _, shingles in text_shingles(batch.column(1)):
                sizes.append(len(shingles))
                high.append(mix(shingles).sum(dtype=np.uint64))
                low.append(mix(shingles ^ np.uint64(0x5555555555555555)).sum(dtype=np.uint64))
                signatures.append(signature(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(high, np.uint64).view(np.int64)),
                 pa.array(np.array(low, np.uint64).view(np.int64)), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "set_high", "set_low", "signature"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_high long, set_low long, signature binary"
    )


def sorted_orders(classes: DataFrame) -> DataFrame:
    """Return every signature once per tree, rotated to start at the tree's own hashes: (tree, doc_id, n_shingles, key)."""
    step = 2 * HASHES // TREES
    rows = classes.select("doc_id", "n_shingles", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    cut = F.col("tree") * step
    key = F.concat(
        F.substring("signature", cut + 1, F.lit(2 * HASHES)), F.substring("signature", F.lit(1), cut)
    )
    return rows.select("tree", "doc_id", "n_shingles", key.alias("key"))


def likeliest_of_each(a: np.ndarray, b: np.ndarray, equal: np.ndarray) -> np.ndarray:
    """Flag the pairs that are among the ``CROWDED_PARTNERS`` likeliest of either end."""
    ends, both = np.concatenate([a, b]), np.concatenate([equal, equal])
    order = np.lexsort((-both, ends))
    ends = ends[order]
    first = np.searchsorted(ends, ends)
    chosen = order[np.arange(len(ends)) - first < CROWDED_PARTNERS]
    keep = np.zeros(len(a), bool)
    keep[chosen % max(len(a), 1)] = True
    return keep


def neighbours(orders: DataFrame) -> DataFrame:
    """Compare documents that stand close in an order and share its first hashes.

    Returns rows (a, b, equal) for pairs that may be links, and rows
    (a, tree, key) for the documents of crowded regions. A pair at the border
    of two partitions is left to the other trees.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if held is not None:
                table = pa.concat_tables([held, table])
            old = len(table) - len(batch)
            held = table.slice(max(0, len(table) - REGION))
            keys = np.frombuffer(b"".join(table["key"].to_pylist()), np.uint16).reshape(-1, HASHES)
            tree, ids, sizes = (table[c].to_numpy() for c in ("tree", "doc_id", "n_shingles"))
            apart = (keys[1:, : DEPTHS[0]] != keys[:-1, : DEPTHS[0]]).any(axis=1) | (tree[1:] != tree[:-1])
            starts = np.flatnonzero(np.concatenate([[True], apart]))
            lengths = np.diff(np.append(starts, len(table)))
            region, crowded = np.repeat(np.arange(len(starts)), lengths), np.repeat(lengths > REGION, lengths)
            found = []
            for k in range(1, REGION + 1):
                a = np.arange(max(old - k, 0), len(table) - k)
                a = a[region[a] == region[a + k]]
                if not len(a):
                    break
                b = a + k
                small, large = np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
                equal = (keys[a] == keys[b]).sum(axis=1)
                good = (equal >= LEAST_EQUAL) & (100 * small >= LINK_PERCENT * large)
                found.append(np.stack([a[good], b[good], equal[good]]))
            a, b, equal = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
            keep = ~crowded[a]
            keep[~keep] = likeliest_of_each(a[~keep], b[~keep], equal[~keep])
            a, b, equal = a[keep], b[keep], equal[keep]
            none = pa.nulls
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.minimum(ids[a], ids[b])), pa.array(np.maximum(ids[a], ids[b])), pa.array(equal.astype(np.int32)),
                 none(len(a), pa.int32()), none(len(a), pa.binary())], FOUND,
            )
            rows = np.flatnonzero(crowded[old:]) + old
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[rows]), none(len(rows), pa.int64()), none(len(rows), pa.int32()), pa.array(tree[rows]),
                 pa.array([keys[row, : DEPTHS[-1]].tobytes() for row in rows], pa.binary())], FOUND,
            )

    partitions = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = orders.repartitionByRange(partitions, "tree", "key", "doc_id").sortWithinPartitions("tree", "key", "doc_id")
    return dealt.mapInArrow(run, "a long, b long, equal int, tree int, key binary")


def centres(classes: DataFrame, crowded: DataFrame) -> DataFrame:
    """Pair the documents of every crowded region, at each of ``DEPTHS``, with the region's centre: (a, b, equal).

    ``crowded`` has (doc_id, tree, key) for the documents of such regions.
    """
    depths = F.explode(F.array(*map(F.lit, DEPTHS))).alias("depth")
    rows = crowded.select("tree", "doc_id", "key", depths)
    rows = rows.select("tree", "depth", "doc_id", F.xxhash64(F.substring("key", F.lit(1), 2 * F.col("depth"))).alias("prefix"))
    region = ["tree", "depth", "prefix"]
    sizes = rows.groupBy(*region).agg(F.count("*").alias("size")).where(F.col("size") > REGION)
    scores = rows.join(sizes, region).groupBy("doc_id").agg(F.sum("size").alias("score"))
    # Scores within a few percent count as equal, and each region draws among the best, so a document meets several.
    band = F.round(F.log2("score") * 16).alias("band")
    ranked = rows.join(growing(scores), "doc_id").groupBy(*region).agg(
        F.max(F.struct(band, F.xxhash64(*region, "doc_id").alias("draw"), F.col("doc_id").alias("centre"))).alias("best"),
        F.count("*").alias("size"),
    )
    chosen = ranked.where(F.col("size") > REGION).select(*region, F.col("best.centre").alias("centre"))
    pairs = rows.join(chosen, region).where("doc_id != centre").select(
        F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")
    ).distinct()
    signatures = classes.join(growing(crowded.select("doc_id").distinct()), "doc_id", "left_semi")
    side = lambda name: signatures.select(
        F.col("doc_id").alias(name), F.col("signature").alias(f"signature_{name}"), F.col("n_shingles").alias(f"n_{name}")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (
                np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint16).reshape(-1, HASHES) for i in (2, 3)
            )
            equal = (one == other).sum(axis=1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(equal)], ["a", "b", "equal"])

    close = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * LINK_PERCENT
    compared = pairs.join(side("a"), "a").join(side("b"), "b").where(close).select("a", "b", "signature_a", "signature_b")
    return compared.mapInArrow(run, "a long, b long, equal int").where(F.col("equal") >= LEAST_EQUAL)


def gathered(values: DataFrame, size: int, kind: type) -> np.ndarray:
    """Return the values (place, value) as an array of ``size`` numbers, 0 where none is given.

    They are packed into pieces first, as single rows would take the driver many times their size.
    """

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        piece = np.zeros(PIECE, kind)
        piece[table["place"].to_numpy() % PIECE] = table["value"].to_numpy()
        return pa.table({"piece": pa.array([key[0].as_py()], pa.int64()), "packed": pa.array([piece.tobytes()], pa.binary())})

    pieces = values.select((F.col("place") / PIECE).cast("long").alias("piece"), F.col("place").cast("long"), F.col("value").cast("long"))
    found = np.zeros(size, kind)
    for piece, packed in pieces.groupBy("piece").applyInArrow(pack, "piece long, packed binary").collect():
        found[piece * PIECE : (piece + 1) * PIECE] = np.frombuffer(packed, kind)
    return found


def id_bits(ids: DataFrame) -> np.ndarray:
    """Mark the hashes of ``ids`` (doc_id) in a bit map of fixed size, which lets most other documents be passed over."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(BITS))
    words = ids.select((place / 64).cast("int").alias("word"), F.expr("shiftleft(1L, cast(pmod(xxhash64(doc_id), 64) as int))").alias("bit"))
    return gathered(words.groupBy(F.col("word").alias("place")).agg(F.bit_or("bit").alias("value")), BITS // 64, np.int64)


def shingles_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return (doc_id, shingles), full sets as sorted 64-bit hashes, of the documents in ``ids`` and maybe a few others."""
    bits = docs.sparkSession.sparkContext.broadcast(id_bits(ids))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(BITS)).alias("place")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(2).to_numpy()
            marked = bits.value[place >> 6] >> (place & 63) & 1
            batch = batch.filter(pa.array(marked.astype(bool)))
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                sets = [shingles.tobytes() for _, shingles in text_shingles(part.column(1))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    return docs.select("doc_id", "text", place).mapInArrow(run, "doc_id long, shingles binary")


def confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Keep the pairs whose full sets are alike enough: (src, dst)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column(2), batch.column(3)):
                one, other = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
                both = np.sort(np.concatenate([one, other]))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= LINK_PERCENT * (len(both) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    a = sets.select(F.col("doc_id").alias("src"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("doc_id").alias("dst"), F.col("shingles").alias("set_b"))
    both = growing(pairs).join(a, "src").join(b, "dst").select("src", "dst", "set_a", "set_b")
    return both.mapInArrow(run, "src long, dst long")


def shingle_counts(sets: DataFrame) -> np.ndarray:
    """Count the shingles of ``sets`` (shingles) in a histogram of fixed size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for shingles in batch.column(0):
                np.add.at(counts, np.frombuffer(shingles.as_buffer(), np.uint64) % np.uint64(COUNTERS), 1)
        used = np.flatnonzero(counts)
        for at in range(0, len(used), 100_000):
            part = used[at : at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(counts[part])], ["counter", "n"])

    # Shingles that occur once stay at zero.
    rows = sets.select("shingles").mapInArrow(run, "counter long, n long").groupBy(F.col("counter").alias("place")).agg(F.sum("n").alias("n"))
    return gathered(rows.where("n > 1").select("place", F.least("n", F.lit(2**31 - 1)).alias("value")), COUNTERS, np.int32)


def unconnected_candidates(sets: DataFrame, parts: DataFrame) -> DataFrame:
    """Pair all documents of different parts whose sets may be alike enough: (src, dst).

    ``sets`` has (doc_id, shingles), ``parts`` the (id, component) of each of these documents.
    Linked sets have 3/7 of the sum of their sizes in common. So their first common shingle, in
    any order of all shingles, has at least as many places from it to the end of either set.
    """
    counts = sets.sparkSession.sparkContext.broadcast(shingle_counts(sets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, part, shingles in zip(*batch.columns):
                shingles = np.frombuffer(shingles.as_buffer(), np.uint64)
                size = len(shingles)
                often = counts.value[shingles % np.uint64(COUNTERS)]
                first = np.lexsort((shingles, often))[: size - -(-LINK_PERCENT * size // 100) + 1]
                places = np.flatnonzero(often[first])
                same = lambda x: pa.array(np.full(len(places), x.as_py() if isinstance(x, pa.Scalar) else x, np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shingles[first[places]].view(np.int64)), same(doc_id), same(part), same(size), pa.array(size - places)],
                    ["shingle", "doc_id", "part", "size", "left"],
                )

    known = sets.join(growing(parts.withColumnRenamed("id", "doc_id")), "doc_id").select("doc_id", "component", "shingles")
    rows = stored(known.mapInArrow(run, "shingle long, doc_id long, part long, size long, left long"), "rare-shingles")
    # Most documents with a common shingle are connected already, so only those outside the largest part look for partners.
    shared = rows.groupBy("shingle", "part").agg(F.count("*").alias("n")).groupBy("shingle").agg(
        F.max(F.struct("n", "part")).alias("largest"), F.count("*").alias("n_parts")
    ).where("n_parts > 1").select("shingle", F.col("largest.part").alias("largest"))
    rows = rows.join(shared, "shingle")
    one, other = rows.where("part != largest").alias("one"), rows.alias("other")
    enough = F.least("one.left", "other.left") * (100 + LINK_PERCENT) >= (F.col("one.size") + F.col("other.size")) * LINK_PERCENT
    pairs = one.join(other, (F.col("one.shingle") == F.col("other.shingle")) & (F.col("one.part") != F.col("other.part")) & enough)
    return pairs.select(
        F.least("one.doc_id", "other.doc_id").alias("src"), F.greatest("one.doc_id", "other.doc_id").alias("dst")
    ).distinct()


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id long, text)."""
    every = stored(sketches(docs), "signatures")
    identity = ["set_high", "set_low", "n_shingles"]
    filled = every.where("n_shingles > 0")
    firsts = stored(filled.groupBy(*identity).agg(F.min("doc_id").alias("class_id")), "classes")
    classes = filled.join(growing(firsts.select(F.col("class_id").alias("doc_id"))), "doc_id", "left_semi")
    near = stored(neighbours(sorted_orders(classes)), "neighbours")
    crowded = near.where("key IS NOT NULL").select(F.col("a").alias("doc_id"), "tree", "key")
    found = near.where("key IS NULL").select("a", "b", "equal").unionByName(centres(classes, crowded))
    found = stored(found.groupBy("a", "b").agg(F.max("equal").alias("equal")), "candidates")

    in_crowds = crowded.select("doc_id").distinct()
    ends = stored(found.select(F.explode(F.array("a", "b")).alias("doc_id")).unionByName(in_crowds).distinct(), "compared")
    sets = stored(shingles_of(docs, ends), "shingles")
    both = found.select(F.col("a").alias("of"), "b", "equal").unionByName(found.select(F.col("b").alias("of"), F.col("a").alias("b"), "equal"))
    likeliest = both.groupBy("of").agg(F.max(F.struct("equal", (-F.col("b")).alias("b"))).alias("best"))
    likeliest = likeliest.select("of", (-F.col("best.b")).alias("b")).select(
        F.least("of", "b").alias("src"), F.greatest("of", "b").alias("dst")
    ).distinct()
    links = stored(confirm(likeliest, sets), "links")
    parts = stored(connected_components(ends.withColumnRenamed("doc_id", "id"), links), "components")

    part = lambda name: growing(parts.select(F.col("id").alias(name), F.col("component").alias(f"part_{name}")))
    apart = found.join(part("a"), "a").join(part("b"), "b").where("part_a != part_b")
    more = stored(confirm(apart.select(F.col("a").alias("src"), F.col("b").alias("dst")), sets), "links")
    links = links.unionByName(more)
    joined = stored(connected_components(ends.withColumnRenamed("doc_id", "id"), links), "components")

    rest = unconnected_candidates(sets.join(growing(in_crowds), "doc_id", "left_semi"), joined)
    missed = stored(confirm(rest, sets), "links")
    if not missed.isEmpty():
        joined = connected_components(ends.withColumnRenamed("doc_id", "id"), links.unionByName(missed))

    groups = firsts.join(growing(joined.withColumnRenamed("id", "class_id")), "class_id", "left")
    groups = groups.select(*identity, F.coalesce("component", "class_id").alias("component_id"))
    return every.join(growing(groups), identity, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept): the smallest id of each group of near-duplicates is kept."""
    return find_near_duplicates(docs).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of every group of near-duplicates, with all its columns."""
    return docs.join(near_duplicate_report(docs).where("kept").select("doc_id"), "doc_id", "left_semi")
