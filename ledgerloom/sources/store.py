"""A folder of versioned Parquet tables published through an append-only commit log.

Parquet has no atomic replace, and Spark cannot overwrite a table it is reading.  Each
new state of a table is therefore written to a fresh version folder, and only then
recorded in the commit log.  Readers see the latest committed version, so the old
state stays readable until the new one is complete, and a write interrupted midway
leaves an unregistered folder that the next attempt overwrites.  An append adds a
segment to the current version.  Stored files never change, so a table may share those of
another.  Commits may carry a tag (for example a stream's
batch id) so that a replayed step can tell it already ran.

A commit is one small JSON file created (never overwritten) in ``_commits`` through
the cluster's file system, so publishing costs no Spark job.  One writer per store is
assumed.
"""

from __future__ import annotations

import datetime as _dt
import json
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession


class FileSystem:
    """Small-file access to the cluster file system (HDFS, object stores, local)."""

    def __init__(self, spark: SparkSession, root: str):
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path(path)))

    def create(self, path: str, text: str) -> None:
        """Write a new file that readers see only when it is complete."""
        unfinished = self._path(f"{path}.{uuid.uuid4().hex}.tmp")
        out = self._fs.create(unfinished, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if self.exists(path) or not self._fs.rename(unfinished, self._path(path)):
            raise FileExistsError(path)

    def is_folder(self, path: str) -> bool:
        p = self._path(path)
        return bool(self._fs.exists(p)) and bool(self._fs.getFileStatus(p).isDirectory())

    def list_folders(self, folder: str) -> list[str]:
        p = self._path(folder)
        if not self._fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs.listStatus(p) if s.isDirectory())

    def list_files(self, folder: str) -> list[str]:
        p = self._path(folder)
        if not self._fs.exists(p):
            return []
        return sorted(str(s.getPath().toString()) for s in self._fs.listStatus(p) if s.isFile())

    def read(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return str(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()


class TableStore:
    """Versioned tables under ``root``; table names may contain ``/`` as a layer prefix.

    An append only adds a segment.  ``compact`` rewrites a table with many segments as
    a new single-segment version, which is cheaper to list and plan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = FileSystem(spark, self.root)
        self._commits: list[dict] | None = None
        # Independent tables may be published from several threads at once.
        self._lock = threading.RLock()

    # -- commit log ------------------------------------------------------------
    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def _load_commits(self) -> list[dict]:
        with self._lock:
            if self._commits is None:
                self._commits = [json.loads(self._fs.read(f)) for f in self._fs.list_files(self.log_path)
                                 if f.endswith(".json")]
            return self._commits

    def _commit(self, table: str, version: int, segment: int, path: str, kind: str, tag: str | None) -> None:
        entry = {"table": table, "version": version, "segment": segment, "path": path, "kind": kind, "tag": tag,
                 "committed_at": _dt.datetime.now().isoformat(timespec="seconds")}
        name = f"{table.replace('/', '~')}-v{version:06d}-s{segment:06d}.json"
        with self._lock:
            self._fs.create(f"{self.log_path}/{name}", json.dumps(entry))
            self._load_commits().append(entry)

    # -- reading ---------------------------------------------------------------
    def version(self, table: str) -> int:
        """The latest committed version of ``table``, 0 if none."""
        return max((c["version"] for c in self._load_commits() if c["table"] == table), default=0)

    def position(self, table: str) -> tuple[int, int]:
        """The newest commit of ``table`` as (version, segment); (0, 0) if it has none."""
        return max(((c["version"], c["segment"]) for c in self._load_commits() if c["table"] == table), default=(0, 0))

    def segments(self, table: str, at: tuple[int, int] | None = None) -> list[str]:
        version, last = at or self.position(table)
        return [c["path"] for c in sorted(self._load_commits(), key=lambda c: c["segment"])
                if c["table"] == table and c["version"] == version and c["segment"] <= last]

    def exists(self, table: str) -> bool:
        return self.version(table) > 0

    def has_tag(self, table: str, tag: str) -> bool:
        """Whether a commit of the current version of ``table`` carries ``tag``.

        A replace without that tag starts a new version and so clears it.
        """
        v = self.version(table)
        return any(c["table"] == table and c["version"] == v and c["tag"] == tag for c in self._load_commits())

    def read(self, table: str, at: tuple[int, int] | None = None) -> DataFrame:
        """The stored rows of ``table``, by default the current ones, else those as of the position ``at``."""
        segs = self.segments(table, at)
        if not segs:
            raise KeyError(f"table {table!r} has no committed version in {self.root}")
        return self.spark.read.parquet(*segs)

    def read_or_none(self, table: str) -> DataFrame | None:
        return self.read(table) if self.exists(table) else None

    # -- writing ---------------------------------------------------------------
    def _folder(self, table: str, version: int, segment: int) -> str:
        return f"{self.root}/{table}/v{version:06d}/s{segment:06d}"

    @staticmethod
    def _numbers(names: list[str], prefix: str) -> list[int]:
        return [int(n[1:]) for n in names if n.startswith(prefix) and n[1:].isdigit()]

    def _next_version(self, table: str) -> int:
        """One above every committed version and every version folder on disk, so a
        folder left by an interrupted write is never reused (nor removed)."""
        on_disk = self._numbers(self._fs.list_folders(f"{self.root}/{table}"), "v")
        return max([self.version(table), *on_disk]) + 1

    def _next_segment(self, table: str, version: int) -> int:
        committed = [c["segment"] for c in self._load_commits() if c["table"] == table and c["version"] == version]
        on_disk = self._numbers(self._fs.list_folders(f"{self.root}/{table}/v{version:06d}"), "s")
        return max([-1, *committed, *on_disk]) + 1

    @staticmethod
    def _write(df: DataFrame, path: str) -> None:
        # Every version is kept, so tables are packed tighter than by default.
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)

    def replace(self, df: DataFrame, table: str, tag: str | None = None) -> DataFrame:
        """Publish ``df`` as a new version of ``table`` and return the stored rows.

        Nothing is overwritten or removed: earlier versions stay in place.
        """
        version = self._next_version(table)
        path = self._folder(table, version, 0)
        self._write(df, path)
        self._commit(table, version, 0, path, "replace", tag)
        return self.read(table)

    def append(self, df: DataFrame, table: str, tag: str | None = None) -> DataFrame:
        """Add ``df`` as a new segment of the current version of ``table``."""
        if not self.exists(table):
            return self.replace(df, table, tag)
        version = self.version(table)
        segment = self._next_segment(table, version)
        path = self._folder(table, version, segment)
        self._write(df, path)
        self._commit(table, version, segment, path, "append", tag)
        return self.read(table)

    def share(self, source: str, table: str, tag: str | None = None) -> DataFrame:
        """Publish the rows last written by ``replace`` to ``source`` as a new version of ``table``, without a copy."""
        (path,) = self.segments(source)
        self._commit(table, self._next_version(table), 0, path, "replace", tag)
        return self.read(table)

    def compact(self, table: str) -> DataFrame:
        """Rewrite the rows of ``table`` as a new version with one segment.

        The version keeps the newest commit's tag, so a stream still knows the batch it
        applied last.
        """
        newest = max((c for c in self._load_commits() if c["table"] == table),
                     key=lambda c: (c["version"], c["segment"]))
        return self.replace(self.read(table), table, newest["tag"])


def materialize(store: TableStore, df: DataFrame, layer: str, name: str, kind: str = "table") -> DataFrame:
    """Publish ``df`` in ``layer`` (``silver``, ``gold``, ``snapshots``...) as ``name``.

    ``kind="table"`` writes a fully replaced table version to the store;
    ``kind="view"`` registers a session view ``<layer>_<name>`` that is recomputed on
    every read, for cheap staged tables that need no storage.
    """
    if kind == "view":
        df.createOrReplaceTempView(f"{layer}_{name}")
        return df.sparkSession.table(f"{layer}_{name}")
    if kind == "table":
        return store.replace(df, f"{layer}/{name}")
    raise ValueError(f"unknown kind {kind!r}")
