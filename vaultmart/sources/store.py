"""Versioned Parquet tables under one root folder, on any Hadoop file system.

Each write of a table goes to a new folder ``<root>/<table>/<version>-<id>``;
Spark writes ``_SUCCESS`` only when the job commits, so a reader that takes
the newest committed version never sees a half-written table, and a crashed
attempt leaves only an uncommitted folder that readers ignore. Versions are
zero-padded load numbers, so "has this table been written for load n" is a
listing, which is what lets an interrupted refresh resume table by table.

A version either replaces the table or, when its name ends in ``.part``, adds
rows to it. Reading a table takes its newest replacement and all parts added
since, so tables that only ever grow are never copied.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        #: Folders that this object wrote, the only ones that it may remove.
        self._own: set[str] = set()
        #: Columns of the folders read before. A folder never changes, so its files need not be asked again.
        self._schemas: dict[str, StructType] = {}
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _committed(self, table: str) -> list[str]:
        folder = self._Path(f"{self.root}/{table}")
        if not self._fs.exists(folder):
            return []
        names = []
        for status in self._fs.listStatus(folder):
            if status.isDirectory():
                path = status.getPath()
                if self._fs.exists(self._Path(path, "_SUCCESS")):
                    names.append(path.getName())
        return sorted(names)

    @staticmethod
    def version_name(load_no: int) -> str:
        return f"{load_no:06d}"

    def has_version(self, table: str, load_no: int) -> bool:
        return bool(self._of_load(table, load_no))

    def _of_load(self, table: str, load_no: int) -> list[str]:
        starts = (self.version_name(load_no) + "-", self.version_name(load_no) + ".")
        return [n for n in self._committed(table) if n.startswith(starts)]

    def read_load(self, table: str, load_no: int) -> DataFrame:
        """The rows that load ``load_no`` wrote to ``table``."""
        return self._rows_of([f"{self.root}/{table}/{n}" for n in self._of_load(table, load_no)])

    def remove_superseded(self, table: str) -> list[str]:
        """Remove the folders that readers of the table no longer use, if this object wrote them; return the others."""
        current, left = self.current_paths(table), []
        for name in self._committed(table):
            path = f"{self.root}/{table}/{name}"
            if path in current:
                continue
            if path in self._own:
                self._fs.delete(self._Path(path), True)
            else:
                left.append(path)
        return left

    def current_paths(self, table: str, before: int | None = None) -> list[str]:
        """The folders that make up the table, as of the loads before ``before`` if given."""
        names = self._committed(table)
        if before is not None:
            names = [n for n in names if n < self.version_name(before)]
        whole = [i for i, n in enumerate(names) if not n.endswith(".part")]
        return [f"{self.root}/{table}/{n}" for n in names[whole[-1] if whole else 0:]]

    def read(self, table: str, before: int | None = None) -> DataFrame | None:
        paths = self.current_paths(table, before)
        return self._rows_of(paths) if paths else None

    def _rows_of(self, paths: list[str]) -> DataFrame:
        schema = self._schemas.get(paths[0])
        if schema is None:
            schema = self._schemas[paths[0]] = self.spark.read.parquet(*paths).schema
        return self.spark.read.schema(schema).parquet(*paths)

    def read_all(self, table: str) -> DataFrame | None:
        """The union of every committed version (for append-only landing tables)."""
        names = self._committed(table)
        if not names:
            return None
        return self._rows_of([f"{self.root}/{table}/{n}" for n in names])

    def next_version(self, table: str) -> int:
        names = self._committed(table)
        return int(names[-1].split("-")[0].split(".")[0]) + 1 if names else 1

    def write(self, df: DataFrame, table: str, load_no: int, partition_by: list[str] | None = None) -> str:
        path = f"{self.root}/{table}/{self.version_name(load_no)}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._own.add(path)
        return path

    def append(self, df: DataFrame, table: str, load_no: int) -> str:
        """Commit ``df`` as rows added to ``table`` by load ``load_no``."""
        path = f"{self.root}/{table}/{self.version_name(load_no)}-{uuid.uuid4().hex[:8]}.part"
        df.write.mode("errorifexists").parquet(path)
        self._own.add(path)
        return path

    def rewrite(self, df: DataFrame, table: str) -> str:
        """Commit ``df`` as a revision of the latest version of ``table``, within the same load.

        Revisions are named ``<load>.<nnn>-<id>``; they sort after the load's
        first version and before the next load's, so readers switch to the
        revision in one step and later loads still see which load wrote it.
        """
        names = self._committed(table)
        if not names:
            raise ValueError(f"table {table} has no committed version to revise")
        load, _, revision = names[-1].split("-")[0].partition(".")
        path = f"{self.root}/{table}/{load}.{int(revision or 0) + 1:03d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        self._own.add(path)
        return path

    def point_to_current(self, table: str) -> str:
        """Name the table's current folder in the file ``<root>/<table>/CURRENT``, for readers without this library.

        The file is written beside its place and renamed over the old one,
        so that a reader finds one folder or the other.
        """
        jvm = self.spark.sparkContext._jvm
        folder = self.current_paths(table)[-1]
        pointer, draft = f"{self.root}/{table}/CURRENT", f"{self.root}/{table}/CURRENT-{uuid.uuid4().hex[:8]}"
        stream = self._fs.create(self._Path(draft))
        stream.write(bytearray(folder.rsplit("/", 1)[1].encode()))
        stream.close()
        options = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._fs.getUri(), self._fs.getConf())
        files.rename(self._Path(draft), self._Path(pointer), options)
        return pointer

    def tables(self) -> list[str]:
        root = self._Path(self.root)
        if not self._fs.exists(root):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(root) if s.isDirectory())
