"""Intermediate tables written to the cluster's shared folder."""

from __future__ import annotations

from threading import local

from pyspark.sql import DataFrame, SparkSession

from cabcast.sources.store import default_store_root


class _Made(local):
    """Folders that this thread has written and not removed, oldest first."""

    def __init__(self):
        self.folders: list[str] = []


_made = _Made()


def mark() -> int:
    """A point in time for ``written``'s ``since``."""
    return len(_made.folders)


def written(df: DataFrame, name: str, compression: str = "snappy", since: int | None = None) -> DataFrame:
    """``df`` written as Parquet under ``spark.checkpoint.dir`` and read again.

    Cuts the lineage: a lost executor costs the tasks it ran, not the steps
    before the table.  With ``since``, a value of ``mark()``, the tables that
    were written after that mark are removed once this one is complete; nothing
    else may still read them.
    """
    path = default_store_root(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    if since is not None:
        for folder in _made.folders[since:]:
            _remove(df.sparkSession, folder)
        del _made.folders[since:]
    _made.folders.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
