"""Re-run the forecast whenever forecast documents land.

Landed documents are read as a file stream with the declared document
schema.  Each micro-batch validates its documents, sets the invalid ones
aside in a quarantine folder and picks its newest valid document.  If that
document was fetched after the one currently published, its predictions are
computed against the stored history and both prediction tables are published
together; a late-landing older document never replaces a newer one.

Exactly-once effect: the stream checkpoint records which files each batch
read, and a replayed batch recomputes the same document's predictions and
publishes them again in the same folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabcast.functions.forecast import EPOCH_NTZ
from cabcast.operators import forecast as FC
from cabcast.plans import forecast as FP
from cabcast.plans import history as HP
from cabcast.schemas import FORECAST_DOCS
from cabcast.sources.files import relative_key
from cabcast.sources.store import TableStore
from cabcast.streaming.trips import stream_name

QUARANTINE = "quarantine"


def is_newer(candidate: dict, published: dict | None) -> bool:
    """Whether ``candidate`` (fetch_dt, doc_id) was fetched after the published document."""
    if published is None:
        return True
    return (candidate["fetch_dt"], candidate["doc_id"]) > (published["fetch_dt"], published["doc_id"])


def publish_batch(
    batch: DataFrame, batch_id: int, history_store: TableStore, out_store: TableStore, stream: str = "loaded",
) -> None:
    """Handle one micro-batch of landed documents; the same batch of the same stream writes the same folders."""
    verdicts = FC.document_verdicts(FC.parse_documents(batch))
    invalid = verdicts.where(~F.col("valid")).select(
        "doc_id", "landed_at", "src_key", "body", "reason", F.lit(batch_id).alias("batch_id")
    )
    invalid.write.mode("overwrite").parquet(f"{out_store.root}/{QUARANTINE}/batch={stream}-{batch_id}")

    valid = verdicts.where(F.col("valid")).withColumn("fetch_dt", F.col("doc.current.dt").cast("bigint"))
    # The batch's newest valid document: a single row.
    newest = FC.latest_document(valid).select("doc_id", "fetch_dt").collect()
    if not newest:
        return
    candidate = newest[0].asDict()
    current = out_store.latest_commit(FP.CITY_FORECAST_TABLE)
    if not is_newer(candidate, current["note"] if current else None):
        return
    hours = FC.forecast_hours(valid).where(F.col("doc_id") == F.lit(candidate["doc_id"]))
    city_h, area_h = HP.read_history(history_store)
    city, area = FP.forecast_tables(hours, city_h, area_h)
    note = dict(candidate, batch_id=batch_id)
    FP.publish_forecasts(out_store, city, area, run_id=f"{stream}-{batch_id}", note=note)


def document_table_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed documents as Parquet rows (doc_id, landed_at, src_key, body), read with the declared schema."""
    reader = spark.readStream.schema(FORECAST_DOCS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def landed_json_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw landed JSON files, one document per file, in the document-table layout.

    ``body`` is the whole file text (parsed later with the declared schema, so
    a truncated file is quarantined, not lost); ``src_key`` is the file's
    path below ``landing_dir``, ``doc_id`` a stable hash of it (the same as
    ``cabcast.sources.files.scan_landed_documents`` gives) and ``landed_at``
    the file's modification time as UTC wall clock.
    """
    reader = spark.readStream.format("text").option("wholetext", True).option("pathGlobFilter", "*.json")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.load(landing_dir)
    key = relative_key(spark, F.col("_metadata.file_path"), landing_dir)
    landed = F.timestamp_add("MICROSECOND", F.unix_micros(F.col("_metadata.file_modification_time")), F.expr(EPOCH_NTZ))
    return raw.select(
        F.xxhash64(key).alias("doc_id"), landed.alias("landed_at"), key.alias("src_key"), F.col("value").alias("body")
    )


def start_forecast_refresh(
    docs: DataFrame,
    history_store: TableStore,
    out_store: TableStore,
    checkpoint: str,
    processing_time: str | None = "15 minutes",
    available_now: bool = False,
) -> StreamingQuery:
    """Start the refresh over a stream of landed documents (see the two readers above)."""
    writer = docs.writeStream.foreachBatch(
        lambda df, bid: publish_batch(df, bid, history_store, out_store, stream_name(df))
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
