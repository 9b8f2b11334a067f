"""Table storage for the mart: base tables, published models, history runs.

Everything lives under one warehouse root as Parquet. Nothing is overwritten
in place; each write goes to a new folder and a small append-only log records
which folder is current:

* ``base/<generation>/<table>/batch-*``: the six base tables. Each appended
  batch is one folder. A fresh reload starts a new generation, so readers
  never see a half-emptied table and a stopped reload can simply run again.
* ``models/<name>/<version>``: published views and tables (dimensions,
  facts, reports). The latest version of a name is the current one.
* ``history/<name>/<run>``: every run of a type-2 history writes the whole
  history to a new folder; the last completed run is the current history.

The log is a folder of one small JSON file per entry, written and read with
the Hadoop file-system API of the session (local disk, HDFS or an object
store), so recording a version costs no Spark job. One process writes a
warehouse at a time; its threads may write different names concurrently.

Keyed appends write the batch once, to a hidden staging folder inside the
table (names starting with ``_`` are invisible to readers), check its keys
against the stored ones from those files, and commit by renaming the folder
into view; a rejected batch's staging folder is removed again.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockmart.session import fresh_workdir


class KeyViolation(RuntimeError):
    """A batch with a NULL, repeated or already stored key; the batch was not written."""


class FileSystem:
    """The few file operations the warehouse needs, through Hadoop's API."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def mkdirs(self, path: str) -> None:
        fs, p = self._fs(path)
        fs.mkdirs(p)

    def write_text(self, path: str, text: str) -> None:
        fs, p = self._fs(path)
        out = fs.create(p, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        fs, p = self._fs(path)
        stream = fs.open(p)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def list_names(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]

    def rename(self, src: str, dst: str) -> None:
        fs, s = self._fs(src)
        _, d = self._fs(dst)
        if not fs.rename(s, d):
            raise OSError(f"could not rename {src} to {dst}")

    def list_files(self, path: str) -> list[str]:
        """Every file below a folder, with its full path."""
        fs, p = self._fs(path)
        found, files = [], fs.listFiles(p, True)
        while files.hasNext():
            found.append(files.next().getPath().toString())
        return found

    def remove_file(self, path: str) -> None:
        """Remove one file that this process wrote."""
        fs, p = self._fs(path)
        fs.delete(p, False)

    def remove_if_empty(self, path: str) -> bool:
        fs, p = self._fs(path)
        return not fs.exists(p) or (len(fs.listStatus(p)) == 0 and bool(fs.delete(p, False)))

    def remove_own(self, path: str) -> None:
        """Remove a folder this process created moments ago (a rejected staging folder)."""
        fs, p = self._fs(path)
        fs.delete(p, True)


def key_problems(batch: DataFrame, keys: list[str], stored: DataFrame | None) -> DataFrame:
    """Keys of ``batch`` that are NULL, repeated within it, or already in ``stored``.

    Only key columns are read; the union is grouped once, combining map-side.
    """
    tagged = batch.select(*keys, F.lit(1).alias("_in_batch"))
    if stored is not None:
        tagged = tagged.unionByName(stored.select(*keys, F.lit(0).alias("_in_batch")))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (
        tagged.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("occurrences"), F.sum("_in_batch").alias("in_batch"))
        .where((F.col("in_batch") > 0) & (any_null | (F.col("occurrences") > 1)))
    )


def _stamp() -> str:
    return uuid.uuid4().hex[:8]


def stored_copy(df: DataFrame) -> DataFrame:
    """``df`` written under the session's shared checkpoint folder and read back.

    A stored table is computed once and has a known size, so Spark sends it to the
    tasks that join with it where it is small, and shuffles large tables only where it is not.
    """
    folder = fresh_workdir(df.sparkSession, "stored")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class Warehouse:
    """The folders and the log of one mart."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)
        self._log_dir = f"{self.root}/_log"
        self._cached: list[dict] | None = None
        # Steps of one mart may run in parallel threads (each writing its own
        # names); the lock keeps the in-memory log consistent.
        self._lock = threading.RLock()
        # Folder of each copy written by this object -> the files it wrote there.
        self._written: dict[str, list[str]] = {}

    # ------------------------------------------------------------------ log

    def _log(self) -> list[dict]:
        with self._lock:
            return self._load_log()

    def _load_log(self) -> list[dict]:
        if self._cached is None:
            entries = []
            for name in sorted(self.fs.list_names(self._log_dir)):
                if name.endswith(".json"):
                    entry = json.loads(self.fs.read_text(f"{self._log_dir}/{name}"))
                    if entry.get("run_time"):
                        entry["run_time"] = dt.datetime.fromisoformat(entry["run_time"])
                    entries.append(entry)
            self._cached = entries
        return self._cached

    def _append_log(self, kind: str, name: str, seq: int, path: str, run_time=None) -> None:
        entry = {
            "kind": kind,
            "name": name,
            "seq": seq,
            "path": path,
            "run_time": run_time.isoformat() if run_time else None,
            "logged_at": dt.datetime.now(dt.timezone.utc).isoformat(),
        }
        with self._lock:
            log = self._log()
            self.fs.write_text(
                f"{self._log_dir}/{kind}.{name}.{seq:09d}.{_stamp()}.json", json.dumps(entry)
            )
            entry["run_time"] = run_time
            log.append(entry)

    def _latest(self, kind: str, name: str):
        rows = self.entries(kind, name)
        return rows[-1] if rows else None

    def entries(self, kind: str, name: str) -> list[dict]:
        with self._lock:
            found = [r for r in self._log() if r["kind"] == kind and r["name"] == name]
        return sorted(found, key=lambda r: (r["seq"], r["logged_at"]))

    def entries_with_prefix(self, kind: str, prefix: str) -> list[dict]:
        with self._lock:
            return [r for r in self._log() if r["kind"] == kind and r["name"].startswith(prefix)]

    def record(self, kind: str, name: str, seq: int, run_time=None) -> None:
        """Record a completed step (such as a refresh) with its run time."""
        self._append_log(kind, name, seq, "", run_time)

    # ------------------------------------------------------------------ base tables

    def generation(self) -> str:
        """The current base-table generation; created on first use."""
        latest = self._latest("generation", "base")
        if latest is None:
            return self.new_generation()
        return latest["path"]

    def new_generation(self) -> str:
        """Start an empty generation of base tables (a fresh reload)."""
        latest = self._latest("generation", "base")
        seq = 1 if latest is None else latest["seq"] + 1
        path = f"{self.root}/base/gen-{seq:06d}-{_stamp()}"
        self._append_log("generation", "base", seq, path)
        return path

    def base_path(self, table: str) -> str:
        return f"{self.generation()}/{table}"

    def base_exists(self, table: str) -> bool:
        return self.fs.exists(self.base_path(table))

    def create_base(self, table: str, schema: T.StructType) -> None:
        """Create an empty base table unless it exists."""
        if not self.base_exists(table):
            self.fs.mkdirs(self.base_path(table))

    def _has_batches(self, table: str) -> bool:
        return any(n.startswith("batch-") for n in self.fs.list_names(self.base_path(table)))

    def read_base(self, table: str, schema: T.StructType) -> DataFrame:
        path = self.base_path(table)
        if not self._has_batches(table):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)

    def stage(self, table: str, batch: DataFrame, keys: list[str], schema: T.StructType) -> str:
        """Write ``batch`` to a hidden staging folder of ``table`` and check its keys.

        Returns the staging folder. A batch with a NULL, repeated or already
        stored key is removed again and raises :class:`KeyViolation`.
        """
        base = self.base_path(table)
        staging = f"{base}/_staging-{_stamp()}"
        batch.select(*schema.fieldNames()).write.parquet(staging)
        staged = self.spark.read.schema(schema).parquet(staging)
        stored = self.read_base(table, schema) if self._has_batches(table) else None
        if stored is not None and len(keys) == 1:
            # Only stored keys inside the batch's key range can collide; the range
            # filter reaches the Parquet scan, which skips row groups outside it.
            lo, hi = staged.agg(F.min(keys[0]), F.max(keys[0])).first()
            if lo is None:
                stored = None
            else:
                stored = stored.where(F.col(keys[0]).between(lo, hi))
        bad = key_problems(staged, keys, stored).limit(5).collect()
        if bad:
            self.fs.remove_own(staging)
            raise KeyViolation(
                f"{table}: rejected batch, bad keys {[tuple(r)[:len(keys)] for r in bad]}"
            )
        return staging

    @contextmanager
    def scratch(self, table: str) -> Iterator[str]:
        """A new hidden folder of ``table`` for intermediate rows, removed again at the end."""
        folder = f"{self.base_path(table)}/_scratch-{_stamp()}"
        try:
            yield folder
        finally:
            self.fs.remove_own(folder)

    def commit(self, table: str, staging: str) -> None:
        """Make a staged batch part of ``table`` (one rename)."""
        base = self.base_path(table)
        seq = sum(1 for n in self.fs.list_names(base) if n.startswith("batch-")) + 1
        batch = f"{base}/batch-{seq:06d}-{staging.rsplit('-', 1)[1]}"
        self.fs.rename(staging, batch)
        self._remember(batch)

    def discard(self, staging: str) -> None:
        """Drop a staged batch this process wrote and will not commit."""
        self.fs.remove_own(staging)

    def validated_append(
        self, table: str, batch: DataFrame, keys: list[str], schema: T.StructType
    ) -> None:
        """Append ``batch`` only if no key is NULL, repeated, or already stored."""
        self.commit(table, self.stage(table, batch, keys, schema))

    # ------------------------------------------------------------------ published models

    def write_version(self, name: str, df: DataFrame, seq: int) -> str:
        """Write a version of model ``name`` to a new folder without making it current."""
        path = f"{self.root}/models/{name}/v-{seq:06d}-{_stamp()}"
        df.write.parquet(path)
        self._remember(path)
        return path

    def record_version(self, name: str, seq: int, path: str, run_time=None) -> None:
        """Make a written version the current one (optionally stamped with a time)."""
        self._append_log("model", name, seq, path, run_time)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new current version of model ``name`` and return it read back."""
        latest = self._latest("model", name)
        seq = 1 if latest is None else latest["seq"] + 1
        path = self.write_version(name, df, seq)
        self.record_version(name, seq, path)
        return self.spark.read.parquet(path)

    def publish_alias(self, name: str, source: str) -> DataFrame:
        """Make ``name`` point at the current data of ``source`` without copying it."""
        latest = self._latest("model", source)
        if latest is None:
            raise KeyError(source)
        mine = self._latest("model", name)
        self._append_log("model", name, 1 if mine is None else mine["seq"] + 1, latest["path"])
        return self.spark.read.parquet(latest["path"])

    def model(self, name: str) -> DataFrame:
        latest = self._latest("model", name)
        if latest is None:
            raise KeyError(name)
        return self.spark.read.parquet(latest["path"])

    def current_path(self, name: str) -> str:
        """The folder of the current copy of a model or history."""
        latest = self._latest("model", name) or self._latest("history", name)
        if latest is None:
            raise KeyError(name)
        return latest["path"]

    def has_model(self, name: str) -> bool:
        return self._latest("model", name) is not None

    # ------------------------------------------------------------------ history runs

    def history_runs(self, name: str) -> list[dict]:
        return self.entries("history", name)

    def history(self, name: str, schema: T.StructType) -> DataFrame | None:
        """The last completed run of history ``name``, or None before the first run."""
        latest = self._latest("history", name)
        if latest is None:
            return None
        return self.spark.read.schema(schema).parquet(latest["path"])

    def commit_history(self, name: str, df: DataFrame, run_time: dt.datetime) -> DataFrame:
        """Write a run's whole history to a new folder, then record it as the current one."""
        latest = self._latest("history", name)
        seq = 1 if latest is None else latest["seq"] + 1
        path = f"{self.root}/history/{name}/run-{seq:06d}-{_stamp()}"
        df.write.parquet(path)
        self._remember(path)
        self._append_log("history", name, seq, path, run_time)
        return self.spark.read.parquet(path)

    # ------------------------------------------------------------------ replaced copies

    def _remember(self, folder: str) -> None:
        with self._lock:
            self._written[folder] = self.fs.list_files(folder)

    def _current(self) -> set[str]:
        """The folders that the log names as current: the base generation, each model, each history."""
        latest: dict[tuple, dict] = {}
        for entry in self._log():
            key = (entry["kind"], entry["name"])
            order = lambda e: (e["seq"], e["logged_at"])
            if entry["path"] and (key not in latest or order(entry) >= order(latest[key])):
                latest[key] = entry
        return {entry["path"] for entry in latest.values()}

    def remove_replaced(self) -> list[str]:
        """Remove the copies written through this object that newer ones have replaced.

        Only files that it wrote are deleted, one by one, and a folder only once it is empty, so
        files of others stay wherever they lie. Current copies aren't touched. Returns the folders
        of the removed copies. Copies of earlier processes are left to :meth:`replaced_copies`.
        """
        current = self._current()
        with self._lock:
            old = [f for f in self._written if not any(f == c or f.startswith(f"{c}/") for c in current)]
            for folder in old:
                for file in self._written.pop(folder):
                    self.fs.remove_file(file)
                while folder != self.root and self.fs.remove_if_empty(folder):
                    folder = folder.rsplit("/", 1)[0]
        return old

    def replaced_copies(self) -> list[str]:
        """Logged folders that newer ones have replaced and that still hold data, whoever wrote them."""
        with self._lock:
            logged = {e["path"] for e in self._log() if e["path"]}
        return sorted(p for p in logged - self._current() if self._has_rows(p))

    def _has_rows(self, folder: str) -> bool:
        return self.fs.exists(folder) and any(f.rsplit("/", 1)[1].startswith("part-") for f in self.fs.list_files(folder))

    def copies(self, name: str) -> int:
        """How many copies of a base table, model or history storage holds."""
        if latest := self._latest("model", name) or self._latest("history", name):
            parent = latest["path"].rsplit("/", 1)[0]
            folders = [f"{parent}/{n}" for n in self.fs.list_names(parent)]
        else:
            folders = [f"{self.root}/base/{n}/{name}" for n in self.fs.list_names(f"{self.root}/base")]
        return sum(self._has_rows(f) for f in folders)

    # ------------------------------------------------------------------ side tables

    def write_side(self, name: str, df: DataFrame) -> DataFrame:
        """Write a quarantine or report table to a new folder and return it read back."""
        return self.publish(name, df)
