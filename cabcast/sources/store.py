"""A table store on shared storage with atomic, versioned replacement.

Each write of one or more tables goes to a fresh run folder
``<root>/<table>/run=<run_id>``; the run becomes visible only when a commit
row naming its tables is appended to ``<root>/_commits``.  Readers take, per
table, the latest committed run.  So a reader sees either the earlier version
of a group of tables or the new one, never a mix, and a failure before the
commit leaves the earlier version in place.  Replacing a table publishes a new
version.  By default all versions stay; a store with ``keep`` removes those that
it has written itself once enough newer ones are committed.

A replaced table keeps its definition: once a table has been committed, later
writes are cast to its stored column names, order and types.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"
COMMIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("tables", T.ArrayType(T.StringType(), False), False),
    T.StructField("committed_ns", T.LongType(), False),
    T.StructField("note", T.StringType(), True),
])


def literal_rows(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A small frame of known rows built from literals, in one partition.

    Built with JVM-side expressions, so writing a commit row never needs a
    Python worker.
    """
    def value(v, dtype):
        if isinstance(dtype, T.ArrayType):
            return F.array(*[F.lit(x) for x in v]).cast(dtype) if v is not None else F.lit(None).cast(dtype)
        return F.lit(v).cast(dtype)

    structs = [
        F.struct(*[value(v, f.dataType).alias(f.name) for v, f in zip(row, schema.fields)]) for row in rows
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def new_run_id(seq: int | None = None) -> str:
    """A run id that sorts after earlier ones; ``seq`` (e.g. a batch id) leads when given."""
    stamp = f"{time.time_ns():020d}"
    lead = f"{seq:012d}-" if seq is not None else ""
    return f"{lead}{stamp}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, keep: int | None = None):
        """``keep``: how many of the versions that this object writes stay, for each table.

        At least two, so that whoever reads a version can finish while the next
        one is published.  Versions of other writers and earlier runs are never
        removed.
        """
        if keep is not None and keep < 2:
            raise ValueError("keep at least two versions, or readers lose the one they read")
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep = keep
        self._made: dict[str, list[str]] = {}

    def _run_path(self, table: str, run_id: str) -> str:
        return f"{self.root}/{table}/run={run_id}"

    def _folder(self, path: str):
        """The file system of a path, and the path as it knows it."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(self.spark._jsc.hadoopConfiguration()), folder

    def _is_new(self, path: str) -> bool:
        files, folder = self._folder(path)
        return not files.exists(folder)

    def _retire(self, made: Mapping[str, str]) -> None:
        """Remember the folders just committed, and remove this object's oldest beyond ``keep``."""
        for table, path in made.items():
            versions = self._made.setdefault(table, [])
            versions.append(path)
            while len(versions) > self.keep:
                files, folder = self._folder(versions.pop(0))
                files.delete(folder, True)

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/{COMMITS}")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def latest_commits(self, tables: list[str]) -> dict[str, dict]:
        """Per table: its newest commit (run_id, committed_ns, note); absent tables are left out.

        One small job over the commit log, whose rows are one per commit.
        """
        commits = self._commits()
        if commits is None:
            return {}
        newest = (
            commits.select(F.explode("tables").alias("table"), "run_id", "committed_ns", "note")
            .where(F.col("table").isin(list(tables)))
            .groupBy("table")
            .agg(F.max(F.struct("committed_ns", "run_id", "note")).alias("c"))
            .collect()
        )
        return {
            r["table"]: {"run_id": r["c"]["run_id"], "committed_ns": r["c"]["committed_ns"],
                         "note": json.loads(r["c"]["note"] or "null")}
            for r in newest
        }

    def latest_commit(self, table: str) -> dict | None:
        """The newest commit that includes ``table``, or None."""
        return self.latest_commits([table]).get(table)

    def exists(self, table: str) -> bool:
        return self.latest_commit(table) is not None

    def _read_run(self, table: str, commit: dict) -> DataFrame:
        return self.spark.read.parquet(self._run_path(table, commit["run_id"]))

    def definition(self, table: str) -> T.StructType | None:
        """Stored schema of ``table``, or None if it was never committed."""
        commit = self.latest_commit(table)
        return None if commit is None else self._read_run(table, commit).schema

    def read(self, table: str) -> DataFrame:
        """The latest committed version of ``table``, with its stored names and types."""
        commit = self.latest_commit(table)
        if commit is None:
            raise KeyError(f"table {table!r} has no committed version under {self.root}")
        return self._read_run(table, commit)

    def read_many(self, tables: list[str]) -> dict[str, DataFrame]:
        """The latest committed versions of several tables, from one read of the commit log."""
        commits = self.latest_commits(tables)
        missing = [t for t in tables if t not in commits]
        if missing:
            raise KeyError(f"tables {missing} have no committed version under {self.root}")
        return {t: self._read_run(t, commits[t]) for t in tables}

    @staticmethod
    def _aligned(table: str, df: DataFrame, stored: T.StructType | None) -> DataFrame:
        if stored is None:
            return df
        missing = [f.name for f in stored.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"rows for {table!r} lack stored columns {missing}")
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in stored.fields])

    def write_run(self, tables: Mapping[str, DataFrame], run_id: str) -> None:
        """Write each table's rows into its folder for ``run_id`` (not yet visible)."""
        current = self.latest_commits(list(tables))
        for name, df in tables.items():
            stored = self._read_run(name, current[name]).schema if name in current else None
            self._aligned(name, df, stored).write.mode("overwrite").parquet(self._run_path(name, run_id))

    def commit(self, tables: list[str], run_id: str, note: dict | None = None) -> None:
        """Make ``run_id`` the current version of ``tables`` in one appended commit row."""
        note_text = json.dumps(note) if note is not None else None
        last = max((c["committed_ns"] for c in self.latest_commits(list(tables)).values()), default=0)
        after = max(time.time_ns(), last + 1)  # the newest commit wins even if the clock has stepped back
        row = literal_rows(self.spark, [(run_id, list(tables), after, note_text)], COMMIT_SCHEMA)
        row.write.mode("append").parquet(f"{self.root}/{COMMITS}")

    def replace(self, tables: Mapping[str, DataFrame], run_id: str | None = None, note: dict | None = None) -> str:
        """Replace all rows of every table in ``tables`` together; returns the run id."""
        run_id = run_id or new_run_id()
        paths = {t: self._run_path(t, run_id) for t in tables} if self.keep else {}
        made = {t: path for t, path in paths.items() if self._is_new(path)}
        self.write_run(tables, run_id)
        self.commit(list(tables), run_id, note)
        self._retire(made)
        return run_id


def default_store_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job run's tables on storage that every executor shares.

    The folder lies under the session's ``spark.checkpoint.dir``.  Where that
    is unset, a local session uses the SQL warehouse folder; a session on a
    cluster raises, because the warehouse folder may then be machine-local.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not is_local(spark):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/cabcast/{name}/{new_run_id()}"


def is_local(spark: SparkSession) -> bool:
    """Whether the driver and the executors are one process."""
    master = spark.conf.get("spark.master", "")
    return master == "local" or master.startswith("local[")
