"""Reading the raw inputs: Parquet tables, positional CSV objects, JSON documents.

Every reader passes a declared schema; nothing is inferred from the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabcast.functions.forecast import EPOCH_NTZ
from cabcast.schemas import FORECAST_DOCS, GEOJSON

# Type names a sidecar schema file may use.  Times are wall-clock with no zone.
SIDECAR_TYPES = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "int": T.IntegerType(),
    "integer": T.IntegerType(),
    "bigint": T.LongType(),
    "long": T.LongType(),
    "timestamp": T.TimestampNTZType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
}
UNNAMED = "_unnamed_"
# Only an unquoted empty field is a missing value; a quoted empty field ("") is
# an empty string.  Spark's CSV parser already yields null for unquoted empty
# fields, so the textual null marker is set to a character that never occurs.
NO_NULL_TEXT = "\u0000"
# A line that holds whole fields only: unquoted ones without a quote, and closed quoted ones.
WHOLE_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
WHOLE_LINE = rf"\A{WHOLE_FIELD}(?:,{WHOLE_FIELD})*+\z"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """A Parquet table ``<root>/<name>.parquet``, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def sidecar_schema(spark: SparkSession, path: str) -> T.StructType:
    """Schema from a two-line sidecar CSV file: field names, then type names.

    Every field is nullable.  A field with an empty name (a trailing comma in
    the data files) is kept under a placeholder name so that positions still
    line up, and dropped by the scan.  The file is two short lines, so it is
    read with Spark and its two rows brought to the driver as metadata.
    """
    rows = spark.read.option("header", False).csv(path).collect()
    if len(rows) != 2:
        raise ValueError(f"sidecar {path} must have exactly two lines, found {len(rows)}")
    names, types = list(rows[0]), list(rows[1])
    if len(names) != len(types):
        raise ValueError(f"sidecar {path}: {len(names)} names but {len(types)} types")
    fields = []
    for i, (name, tname) in enumerate(zip(names, types)):
        key = (tname or "string").strip().lower()
        if key not in SIDECAR_TYPES:
            raise ValueError(f"sidecar {path}: unknown type {tname!r} for field {name!r}")
        fields.append(T.StructField(name if name else f"{UNNAMED}{i}", SIDECAR_TYPES[key], True))
    return T.StructType(fields)


def scan_csv_by_position(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """Headered CSV objects bound to ``schema`` by position; the header line is skipped.

    Parsing is permissive: text that does not parse as a field's type becomes
    null in that field only and the row stays.  Unnamed fields are dropped.
    """
    if isinstance(paths, str):
        paths = [paths]
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .option("nullValue", NO_NULL_TEXT)
        .option("escape", '"')
        .csv(list(paths))
    )
    return df.select(*[F.col(f"`{f.name}`") for f in schema.fields if not f.name.startswith(UNNAMED)])


def scan_prefix(
    spark: SparkSession, root: str, prefix: str, schema: T.StructType, suffix: str = ".csv", line_breaks: bool = False,
    in_parts: bool = False,
) -> DataFrame:
    """Every object under ``root`` whose key starts with ``prefix`` and ends with ``suffix``.

    Keys are matched case-sensitively at any depth, so sibling folders such as
    ``taxi_old/`` are included and ``preview.CSV`` is not.  Adds ``src_key``,
    the object key relative to ``root``, and drops unnamed fields.  Listing and
    filtering happen in the file index; each file is split and read in parallel.

    ``line_breaks`` allows them inside quoted fields.  The lines are then looked
    through once beforehand, and only a file that has such a field is read
    unsplit.  ``in_parts``: each object is a folder of files, as Spark writes
    it, and the folder's path is its key.
    """
    base = root.rstrip("/")
    found = {"recursiveFileLookup": True, "pathGlobFilter": "*" if in_parts else f"*{suffix}"}

    def rows(unsplit: bool) -> DataFrame:
        return (
            spark.read.schema(schema)
            .options(**found)
            .option("header", True)
            .option("mode", "PERMISSIVE")
            .option("nullValue", NO_NULL_TEXT)
            .option("escape", '"')
            .option("multiLine", unsplit)
            .csv(f"{base}/{prefix}*")
            .withColumn("src_key", F.col("_metadata.file_path"))
        )

    df = rows(False)
    broken = files_with_line_breaks(spark.read.options(**found).text(f"{base}/{prefix}*")) if line_breaks else []
    if broken:
        split = ~F.col("src_key").isin(broken)
        df = df.where(split).unionByName(rows(True).where(~split))
    src_key = relative_key(spark, F.col("src_key"), base)
    if in_parts:
        src_key = F.regexp_replace(src_key, "/[^/]*$", "")
    named = df.drop(*[f.name for f in schema.fields if f.name.startswith(UNNAMED)])
    return named.withColumn("src_key", src_key).where(F.col("src_key").startswith(prefix) & F.col("src_key").endswith(suffix))


def files_with_line_breaks(lines: DataFrame) -> list[str]:
    """Paths of the CSV files among ``lines``, a text scan, in which a line may end inside a quoted field.

    If every line of a file holds whole fields only, each is a record of its own.
    """
    cut = F.contains("value", F.lit('"')) & ~F.col("value").rlike(WHOLE_LINE)
    return [r["path"] for r in lines.where(cut).select(F.col("_metadata.file_path").alias("path")).distinct().collect()]


def scan_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """One row per feature of a GeoJSON FeatureCollection file.

    ``area_numbe`` comes from the feature's properties; ``properties`` stays a
    string map and ``geometry`` is kept as its JSON text.
    """
    fc = spark.read.schema(GEOJSON).option("multiLine", True).option("mode", "PERMISSIVE").json(path)
    features = fc.select(F.explode("features").alias("f"))
    return features.select(
        F.col("f.properties")["area_numbe"].alias("area_numbe"),
        F.col("f.properties").alias("properties"),
        F.col("f.geometry").alias("geometry"),
    )


def relative_key(spark: SparkSession, file_path: Column, root: str) -> Column:
    """The object key of a file: its path below ``root``, scheme and authority ignored.

    ``file_path`` is a ``_metadata.file_path``, which is URL-encoded.  ``root``
    may be relative.  A file that doesn't lie under it raises, so no row gets
    lost for want of a key.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    full = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath().rstrip("/") + "/"
    plain = F.url_decode(F.replace(F.regexp_replace(file_path, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")))
    return F.when(plain.startswith(full), F.substring(plain, len(full) + 1, 1 << 30)).otherwise(
        F.raise_error(F.concat(plain, F.lit(f" doesn't lie under {full}"))))


def scan_landed_documents(spark: SparkSession, path: str) -> DataFrame:
    """Raw landed forecast files, one JSON document per file, in the document-table layout.

    ``body`` is the file's text; ``src_key`` its path below ``path``;
    ``landed_at`` the file's modification time (UTC wall clock); ``doc_id``
    a stable 64-bit hash of the key.  The body is parsed later with the
    declared document schema, so a truncated file is kept and quarantined
    rather than lost.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.json").load(path)
    key = relative_key(spark, F.col("_metadata.file_path"), path)
    out = files.select(
        F.xxhash64(key).alias("doc_id"),
        F.timestamp_add("MICROSECOND", F.unix_micros("modificationTime"), F.expr(EPOCH_NTZ)).alias("landed_at"),
        key.alias("src_key"),
        F.col("content").cast("string").alias("body"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in FORECAST_DOCS.fields])
