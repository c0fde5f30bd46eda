"""Token-id files: byte planes of fixed-size id blocks, compressed one by one, with a chunk index.

Layout of a file (integers are little-endian):

- the chunks: for each block of up to BLOCK_IDS ids, its four byte planes
  (all lowest bytes, then all second bytes, ...), each a zstandard frame;
  then one frame with the document table: ids, then token counts, as int64;
- the index, JSON: token and document counts, the file's place in the order,
  and the byte length of every chunk;
- the index's length in eight bytes, the eight bytes of MAGIC, a line feed.

The planes of high bytes are nearly constant, which makes them almost free.
Spark's own text writer stores one file per record, so files appear only when
their task commits, on any file system that Spark can write. A document lies
in one file; a file holds FILE_IDS ids or a little more.

Documents are written in ascending id order, equal ids in any order. A null
text reads as empty and yields the end id alone. An empty table yields no
documents. Other columns are not read.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultmart.llm.pretokens import PieceEncoder, ids_column, library_encoder, worker_encoder
from vaultmart.session import run_dir, stored

MAGIC = b"IDPLANES"
BLOCK_IDS = 1 << 17
FILE_IDS = 4_000_000
#: Text that one sorted partition holds on average, before compression.
PARTITION_BYTES = 128_000_000


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Transpose a block of ids into four byte planes."""
    return [plane.tobytes() for plane in np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4).T]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """Undo to_planes."""
    return np.stack([np.frombuffer(p, np.uint8) for p in planes], axis=1).reshape(-1).view("<u4")


def pack(ids: np.ndarray, doc_ids: list[int], counts: list[int], order: tuple[int, int]) -> bytes:
    """Build one file; ``order`` is its partition and its number there."""
    press = zstandard.ZstdCompressor(level=1).compress
    chunks = [press(plane) for at in range(0, len(ids), BLOCK_IDS) for plane in to_planes(ids[at : at + BLOCK_IDS])]
    chunks.append(press(np.array([doc_ids, counts], "<i8").tobytes()))
    index = {"tokens": len(ids), "documents": len(doc_ids), "order": order, "chunks": [len(c) for c in chunks]}
    footer = json.dumps(index).encode()
    return b"".join([*chunks, footer, len(footer).to_bytes(8, "little"), MAGIC])


def read_index(content: memoryview) -> dict:
    """Read a file's chunk index."""
    if bytes(content[-9:-1]) != MAGIC:
        raise ValueError("not a token-id file")
    end = len(content) - 17
    return json.loads(bytes(content[end - int.from_bytes(content[end : end + 8], "little") : end]))


def unpack(content: memoryview) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a file's ids, document ids and token counts."""
    chunks, at, expand = [], 0, zstandard.ZstdDecompressor().decompress
    for size in read_index(content)["chunks"]:
        chunks.append(expand(content[at : at + size]))
        at += size
    table = np.frombuffer(chunks[-1], "<i8").reshape(2, -1)
    ids = [from_planes(chunks[i : i + 4]) for i in range(0, len(chunks) - 1, 4)]
    return np.concatenate(ids) if ids else np.zeros(0, "<u4"), table[0], table[1]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id long, text) and write their ids, each document's followed by ``end_id``."""
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(content := file.read())
    name = f"library {hashlib.sha256(content.encode()).hexdigest()}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, partition, number = worker_encoder(name, lambda: PieceEncoder(*library_encoder(shared.value))).encode_texts, TaskContext.get().partitionId(), 0
        parts, doc_ids, counts, held = [], [], [], 0
        for batch in batches:
            for start, end, ids, offsets in encode(batch.column(1)):
                parts.append(np.insert(ids, offsets[1:], end_id))
                doc_ids += batch.column(0).slice(start, end - start).to_pylist()
                counts += (np.diff(offsets) + 1).tolist()
                held += len(parts[-1])
                if held >= FILE_IDS:
                    yield pa.RecordBatch.from_pydict({"file": [pack(np.concatenate(parts), doc_ids, counts, (partition, number))]})
                    parts, doc_ids, counts, held, number = [], [], [], 0, number + 1
        if doc_ids:
            yield pa.RecordBatch.from_pydict({"file": [pack(np.concatenate(parts), doc_ids, counts, (partition, number))]})

    rows = docs.select("doc_id", "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // PARTITION_BYTES + 1)
    (
        rows.repartitionByRange(partitions, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(run, "file binary")
        .select(F.col("file").cast("string"))
        .write.option("maxRecordsPerFile", 1)
        .text(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return (doc_id, start, ids): each document's ids, end id included, and how many ids all documents before it have."""
    files = spark.read.format("binaryFile").load(path).select("content")

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                index = read_index(memoryview(content.as_buffer()))
                (partition, number), tokens = index["order"], index["tokens"]
                yield pa.RecordBatch.from_pydict({"partition": [partition], "number": [number], "tokens": [tokens]})

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                view = memoryview(content.as_buffer())
                partition, number = read_index(view)["order"]
                ids, doc_ids, counts = unpack(view)
                offsets = np.concatenate([[0], np.cumsum(counts)])
                for at in range(0, len(doc_ids), 1000):
                    own = offsets[at : at + 1001]
                    yield pa.RecordBatch.from_pydict({
                        "partition": np.full(len(own) - 1, partition), "number": np.full(len(own) - 1, number),
                        "doc_id": doc_ids[at : at + 1000], "within": own[:-1],
                        "ids": ids_column(ids[own[0] : own[-1]], own - own[0]),
                    })

    sizes = files.mapInArrow(totals, "partition long, number long, tokens long")
    before = lambda window: F.coalesce(F.sum("tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per sorted partition, however many files and documents there are.
    partitions = sizes.groupBy("partition").agg(F.sum("tokens").alias("tokens"))
    partitions = partitions.select("partition", before(Window.orderBy("partition")).alias("base"))
    starts = sizes.select("partition", "number", before(Window.partitionBy("partition").orderBy("number")).alias("offset"))
    starts = starts.join(partitions, "partition").select("partition", "number", (F.col("base") + F.col("offset")).alias("start"))
    # One small row per file; once stored, Spark knows its size and sends it to the ids, not the ids to it.
    starts = stored(starts, "file-starts")
    rows = files.mapInArrow(documents, "partition long, number long, doc_id long, within long, ids binary")
    return rows.join(starts, ["partition", "number"]).select("doc_id", (F.col("start") + F.col("within")).alias("start"), "ids")


def written_and_read(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write token-id files to a new shared folder and list what they hold: (doc_id, start, n_tokens, ids_crc32)."""
    path = run_dir(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer_file, end_id)
    return read_token_files(docs.sparkSession, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
