"""Stored tables in a relational database through Spark's JDBC source.

``overwrite_table`` replaces every row of an existing table and keeps its
definition (Spark truncates instead of dropping and recreating it).
``read_table`` reads a table with its stored names and types; for large
tables it splits the scan into parallel range queries on a numeric column,
and Catalyst pushes filters and projections into the database query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def overwrite_table(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    df.write.option("truncate", "true").jdbc(url, table, mode="overwrite", properties=properties)


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
        numPartitions=num_partitions, properties=properties,
    )
