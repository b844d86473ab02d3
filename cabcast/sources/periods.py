"""Raw trip records stored split by period (the object they came from).

A refresh replaces whole periods: the fresh rows of a period become its new
version and every other period keeps the version it had.  Each load writes a
new run folder partitioned by a hash of the period key and then appends one
commit row per period it holds; a reader takes, per period, the folder of its
latest commit and scans all of them in one read.  No folder is ever deleted,
and a load that fails before its commit changes nothing.
"""

from __future__ import annotations

import time
from hashlib import sha1

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabcast.sources.store import literal_rows, new_run_id

COMMITS = "_period_commits"
PERIOD_DIR = "_period"
#: Stands for the run of a period that was replaced by no rows.
NO_ROWS = "none"
COMMIT_SCHEMA = T.StructType([
    T.StructField("period_hash", T.StringType(), False),
    T.StructField("run_id", T.StringType(), False),
    T.StructField("committed_ns", T.LongType(), False),
    T.StructField("tag", T.StringType(), True),
])


def _key(period: str) -> str:
    return sha1(period.encode()).hexdigest()


class PeriodStore:
    """Raw rows under ``root``, replaceable one period at a time."""

    def __init__(self, spark: SparkSession, root: str, period_col: str = "src_key"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.period_col = period_col

    def _hash(self) -> F.Column:
        return F.sha1(F.coalesce(F.col(self.period_col), F.lit("")))

    def replace(self, rows: DataFrame, period: str) -> str:
        """Replace one period by exactly ``rows``, which may be none; rows of another period raise."""
        own = F.when(F.col(self.period_col) == period, F.col(self.period_col)).otherwise(
            F.raise_error(F.concat(F.lit(f"expected rows of {period}, found "), F.coalesce(F.col(self.period_col), F.lit("null")))))
        return self.write(rows.withColumn(self.period_col, own), periods=[period])

    def write(self, rows: DataFrame, tag: str | None = None, periods: list[str] | None = None) -> str:
        """Store ``rows``; every period present in them is replaced by exactly these rows.

        ``periods`` names periods to replace even if ``rows`` has none of them.
        ``tag`` is recorded with the commit (see ``has_tag``).
        """
        run_id = new_run_id()
        run_path = f"{self.root}/run={run_id}"
        rows.withColumn(PERIOD_DIR, self._hash()).write.mode("overwrite").partitionBy(PERIOD_DIR).parquet(run_path)
        # The names of the written folders tell the periods; no row is read again.
        files = self.spark.read.schema(rows.schema).parquet(run_path).inputFiles()
        found = {part.split("=")[1] for file in files for part in file.split("/") if part.startswith(f"{PERIOD_DIR}=")}
        emptied = {_key(p) for p in periods or []}
        log = self._log()
        last = (log.agg(F.max("committed_ns")).first()[0] or 0) if log is not None else 0
        now = max(time.time_ns(), last + 1)  # the newest commit wins even if the clock has stepped back
        commits = [(key, run_id if key in found else NO_ROWS, now, tag) for key in sorted(emptied | found)]
        if commits:
            literal_rows(self.spark, commits, COMMIT_SCHEMA).write.mode("append").parquet(f"{self.root}/{COMMITS}")
        return run_id

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/{COMMITS}")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def has_tag(self, tag: str) -> bool:
        """Whether a commit carried ``tag`` (a write that already happened)."""
        log = self._log()
        return log is not None and not log.where(F.col("tag") == tag).limit(1).isEmpty()

    def read(self, schema: T.StructType, periods: list[str] | None = None) -> DataFrame:
        """The current rows of every period (or of the listed ones), read with ``schema``."""
        log = self._log()
        if log is None:
            return self.spark.createDataFrame([], schema)
        if periods is not None:
            log = log.where(F.col("period_hash").isin([_key(p) for p in periods]))
        latest = log.groupBy("period_hash").agg(
            F.max(F.struct("committed_ns", "run_id")).alias("c")
        ).select("period_hash", F.col("c.run_id").alias("run_id"))
        # One folder per period: the file list of the scan.
        folders = [f"{self.root}/run={r['run_id']}/{PERIOD_DIR}={r['period_hash']}" for r in latest.where(F.col("run_id") != NO_ROWS).collect()]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)
