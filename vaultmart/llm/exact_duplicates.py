"""Exact duplicates by Grace hashing.

Every input partition first merges its own equal texts in an open-addressing
table, so that a text which makes up a third of all rows leaves one record per
partition. The remaining records go to buckets by hash, and each bucket is
merged in such a table as well. Where a bucket outgrows its memory, the table
gives up its largest sub-buckets, whose records are spilled to shared files
and dealt out again by the next hash bits, as often as needed.

The table compares complete texts; hashes only say where to look. Texts are
equal when identical after A-Z became a-z. A null text equals an empty one.
The row with the largest id stays. Ids must be unique. Other columns are not
read; an empty table yields an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultmart.operators.relational import growing
from vaultmart.session import stored

#: Text that the table of one task holds before it gives up sub-buckets.
TABLE_BYTES = 128_000_000
#: Hash bits that tell the sub-buckets of a table apart, and that each level of partitioning uses up.
LEVEL_BITS = 4

RECORDS = "rep long, size long, digest binary, text binary, keep long, total long"


def content_digest(text: bytes) -> bytes:
    """Address of a text."""
    return hashlib.sha256(text).digest()


class TextTable:
    """Open addressing with linear probing over complete texts; the values are the entries' numbers."""

    def __init__(self) -> None:
        self.texts: list[bytes] = []
        self._hashes: list[int] = []
        self._slots = [-1] * 1024

    def add(self, digest: bytes, text: bytes) -> int:
        """Return the number of the entry with this text, which is new if it equals the count before."""
        code = int.from_bytes(digest[-8:], "little")
        mask = len(self._slots) - 1
        at = code & mask
        while (entry := self._slots[at]) >= 0:
            if self._hashes[entry] == code and self.texts[entry] == text:
                return entry
            at = at + 1 & mask
        self._slots[at] = len(self.texts)
        self.texts.append(text)
        self._hashes.append(code)
        if 2 * len(self.texts) > len(self._slots):
            self._grow()
        return len(self.texts) - 1

    def _grow(self) -> None:
        self._slots = [-1] * (2 * len(self._slots))
        mask = len(self._slots) - 1
        for entry, code in enumerate(self._hashes):
            at = code & mask
            while self._slots[at] >= 0:
                at = at + 1 & mask
            self._slots[at] = entry


def level_of(digest: bytes, level: int) -> int:
    """The hash bits that part a bucket at this level."""
    return int.from_bytes(digest, "big") >> len(digest) * 8 - (level + 1) * LEVEL_BITS & (1 << LEVEL_BITS) - 1


def merge_partition(docs: DataFrame, digest: Callable[[bytes], bytes], table_bytes: int) -> DataFrame:
    """Return (doc_id, rep, size, digest, text): the text and its local count only where doc_id is the representative."""

    def emit(table: TextTable, digests: list[bytes], members: list[list[int]]) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(members), 500):
            doc_ids, reps, sizes, hashes, texts = [], [], [], [], []
            for text, code, own in zip(table.texts[at : at + 500], digests[at : at + 500], members[at : at + 500]):
                rep = max(own)
                doc_ids += own
                reps += [rep] * len(own)
                hashes += [code] * len(own)
                sizes += [len(own) if i == rep else None for i in own]
                texts += [text if i == rep else None for i in own]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(reps, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(hashes, pa.binary()), pa.array(texts, pa.binary())],
                ["doc_id", "rep", "size", "digest", "text"],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, digests, members, held = TextTable(), [], [], 0
        for batch in batches:
            texts = pc.ascii_lower(pc.fill_null(batch.column(1), "")).cast(pa.binary())
            for doc_id, text in zip(batch.column(0).to_pylist(), texts):
                text = text.as_py()
                code = digest(text)
                entry = table.add(code, text)
                if entry == len(members):
                    members.append([])
                    digests.append(code)
                    held += len(text)
                members[entry].append(doc_id)
                if held > table_bytes:
                    yield from emit(table, digests, members)
                    table, digests, members, held = TextTable(), [], [], 0
        yield from emit(table, digests, members)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, rep long, size long, digest binary, text binary")


def merge_buckets(records: DataFrame, level: int, table_bytes: int) -> DataFrame:
    """Merge the records of each partition: resolved ones have keep and total, spilled ones keep their text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, entries, spilled = TextTable(), [], set()
        held: dict[int, int] = {}

        def row(kind: int, own: list) -> dict:
            return {"rep": own[0], "size": own[1], "digest": own[2], "text": own[3] if kind else None}

        def spill() -> Iterator[pa.RecordBatch]:
            nonlocal table, entries
            spilled.add(largest := max(held, key=held.get))
            del held[largest]
            before, table, kept = entries, TextTable(), []
            for code, text, own in before:
                if level_of(code, level) == largest:
                    yield pa.RecordBatch.from_pylist([row(1, [rep, size, code, text]) for rep, size in own], records_schema)
                else:
                    table.add(code, text)
                    kept.append((code, text, own))
            entries = kept

        for batch in batches:
            for rep, size, code, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
                part = level_of(code, level)
                if part in spilled:
                    yield pa.RecordBatch.from_pylist([row(1, [rep, size, code, text])], records_schema)
                    continue
                entry = table.add(code, text)
                if entry == len(entries):
                    entries.append((code, text, []))
                    held[part] = held.get(part, 0) + len(text)
                entries[entry][2].append((rep, size))
                if sum(held.values()) > table_bytes and len(entries) > 1:
                    yield from spill()
        for at in range(0, len(entries), 1000):
            rows = []
            for _, _, own in entries[at : at + 1000]:
                keep, total = max(rep for rep, _ in own), sum(size for _, size in own)
                rows += [{"rep": rep, "keep": keep, "total": total} for rep, _ in own]
            yield pa.RecordBatch.from_pylist(rows, records_schema)

    records_schema = pa.schema([
        ("rep", pa.int64()), ("size", pa.int64()), ("digest", pa.binary()),
        ("text", pa.binary()), ("keep", pa.int64()), ("total", pa.int64()),
    ])
    return records.select("rep", "size", "digest", "text").mapInArrow(run, RECORDS)


def find_exact_duplicates(
    docs: DataFrame, digest: Callable[[bytes], bytes] = content_digest, table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, digest) for every row of ``docs`` (doc_id long, text)."""
    spark = docs.sparkSession
    members = stored(merge_partition(docs, digest, table_bytes), "texts")
    records = members.where("text IS NOT NULL").select("rep", "size", "digest", "text")
    size = records.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    done, level = [], 0
    while True:
        partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * size // table_bytes + 1)
        merged = stored(merge_buckets(records.repartition(partitions, "digest"), level, table_bytes), f"merged-{level}")
        done.append(merged.where("keep IS NOT NULL").select("rep", "keep", "total"))
        records = merged.where("keep IS NULL").select("rep", "size", "digest", "text")
        left = records.agg(F.sum(F.octet_length("text"))).first()[0]
        if left is None:
            break
        size, level = left * (1 << LEVEL_BITS), level + 1
    resolved = done[0]
    for more in done[1:]:
        resolved = resolved.unionByName(more)
    return members.select("doc_id", "rep", "digest").join(growing(resolved), "rep").select(
        "doc_id",
        F.col("keep").alias("keep_id"),
        F.col("total").alias("group_size"),
        (F.col("doc_id") == F.col("keep")).alias("kept"),
        "digest",
    )


def exact_duplicate_report(docs: DataFrame) -> DataFrame:
    """The groups of equal texts with the normalised text's SHA-256: (doc_id, keep_id, group_size, kept, text_sha256)."""
    return find_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the row with the largest doc_id of every group of equal texts, with all its columns."""
    return docs.join(find_exact_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")
