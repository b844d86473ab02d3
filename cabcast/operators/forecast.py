"""Forecast documents to predictions.

A landed document is parsed with a declared schema, validated, flattened to
one row per forecast hour and keyed for matching.  Predictions give each hour
the history row of the most similar past condition, city-wide and per area.

Several documents can be processed at once; each gets exactly the answer it
would get alone.  Documents with the same candidate envelope (temperature and
weekday range) share one candidate set, so the history is replicated per
distinct envelope, never per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcast.functions.calendar import hour_of_day, iso_weekday
from cabcast.functions.forecast import forecast_rain_bin, forecast_temperature_bin, local_time, match_key
from cabcast.operators.asof import asof_nearest, nearest_for_keys
from cabcast.schemas import FORECAST_BODY, METRIC_NAMES

HISTORY_KEYS = ["trnd", "prnd", "day", "hour"]
ENVELOPE_FIELDS = ["t_min", "t_max", "d_min", "d_max"]
FORECAST_OUT = ["time", "tdry", "precip", "crit"]

# Greatest temperature bin, up or down, that candidates are looked for in.
BIN_LIMIT = 10_000

# Validation reasons, checked in this order.
UNPARSEABLE, NO_OFFSET, NO_CURRENT, NO_HOURLY = "unparseable", "no_offset", "no_current", "no_hourly"


def parse_documents(docs: DataFrame, body: str = "body") -> DataFrame:
    """Add ``is_object`` (the whole body is one JSON object) and ``doc`` (body parsed with the declared schema).

    Numbers that aren't finite count as missing.  An element of ``hourly``
    that isn't an object is an empty reading; the others keep their place.
    """
    # As the only element of an array, text after the object doesn't parse.
    alone = F.json_array_length(F.concat(F.lit("["), F.col(body), F.lit("]"))) == 1
    doc = F.from_json(F.col(body), FORECAST_BODY)
    hourly = F.get_json_object(F.col(body), "$.hourly")
    reading = FORECAST_BODY["hourly"].dataType.elementType
    one_by_one = F.when(F.json_array_length(hourly).isNotNull(), F.transform(
        F.from_json(hourly, "array<string>"), lambda r: F.from_json(r, reading)))
    return docs.withColumn("is_object", F.coalesce(alone & F.json_object_keys(F.col(body)).isNotNull(), F.lit(False))).withColumn(
        "doc", doc).withColumn("doc", F.when(F.col("doc").isNotNull(), F.struct(
            finite(F.col("doc.timezone_offset")).alias("timezone_offset"), F.col("doc.current").alias("current"),
            F.coalesce(F.col("doc.hourly"), one_by_one).alias("hourly"))))


def finite(number: Column) -> Column:
    """A number, or null for NaN and infinity."""
    return F.when(~F.isnan(number) & (F.abs(number) < float("inf")), number)


def validation_reason() -> Column:
    """First failed check of a parsed document, or null when it is usable."""
    doc = F.col("doc")
    return (
        F.when(~F.col("is_object"), F.lit(UNPARSEABLE))
        .when(doc["timezone_offset"].isNull(), F.lit(NO_OFFSET))
        .when(doc["current"].isNull() | finite(doc["current"]["dt"]).isNull() | finite(doc["current"]["temp"]).isNull(), F.lit(NO_CURRENT))
        .when(doc["hourly"].isNull(), F.lit(NO_HOURLY))
    )


def document_verdicts(parsed: DataFrame) -> DataFrame:
    """Parsed documents with ``valid`` and ``reason``."""
    reason = validation_reason()
    return parsed.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def scan_summary(parsed: DataFrame) -> DataFrame:
    """Top-level fields of parsed documents; all null when the body is not a JSON object."""
    doc = F.col("doc")

    def field(c):
        return F.when(F.col("is_object"), c)

    return parsed.select(
        "doc_id",
        F.col("is_object").alias("parsed"),
        field(doc["timezone_offset"].cast("bigint")).alias("timezone_offset"),
        field(finite(doc["current"]["dt"]).cast("bigint")).alias("current_dt"),
        field(finite(doc["current"]["temp"])).alias("current_temp"),
        field(doc["current"]["rain"]["1h"]).alias("current_rain"),
        field(F.size(doc["hourly"])).alias("hourly_count"),
    ).withColumn("hourly_count", F.when(F.col("hourly_count") >= 0, F.col("hourly_count")))


def valid_documents(docs: DataFrame) -> DataFrame:
    """Usable documents with their parsed body and ``fetch_dt`` (the current reading's time)."""
    return (
        document_verdicts(parse_documents(docs))
        .where(F.col("valid"))
        .withColumn("fetch_dt", F.col("doc.current.dt").cast("bigint"))
    )


def latest_document(valid: DataFrame) -> DataFrame:
    """The valid document fetched last; re-landed copies tie-break to the greatest doc_id.

    A top-1 over the documents: each partition keeps its best row and the
    driver merges one row per partition.
    """
    return valid.orderBy(F.col("fetch_dt").desc(), F.col("doc_id").desc()).limit(1)


def readings(valid: DataFrame, rain_factor: float = 1.0) -> DataFrame:
    """One row per reading: pos 0 is ``current``, pos k >= 1 is ``hourly[k]`` (``hourly[0]`` is skipped).

    ``precip`` is the reading's ``rain['1h']`` times ``rain_factor``; a missing
    rain object, a rain object without ``1h`` and snow all count as 0.  By
    default values are used as received; the forecast service sends
    millimetres while station history is in inches, so ``1 / 25.4`` makes the
    two comparable.
    """
    doc = F.col("doc")
    series = F.concat(F.array(doc["current"]), F.slice(doc["hourly"], 2, F.size(doc["hourly"])))
    flat = valid.select("doc_id", doc["timezone_offset"].alias("_offset"), F.posexplode(series).alias("pos", "r"))
    return flat.select(
        "doc_id",
        F.col("pos").cast("int").alias("pos"),
        finite(F.col("r.dt")).cast("bigint").alias("dt"),
        F.col("_offset").cast("bigint").alias("timezone_offset"),
        finite(F.col("r.temp")).alias("temp"),
        (F.coalesce(F.col("r.rain")["1h"], F.lit(0.0)) * F.lit(rain_factor)).alias("precip")
        if rain_factor != 1.0 else F.coalesce(F.col("r.rain")["1h"], F.lit(0.0)).alias("precip"),
    )


def forecast_hours(valid: DataFrame, rain_factor: float = 1.0, rain_rule: str = "step") -> DataFrame:
    """doc_id, pos, time, tdry, precip, trnd, prnd, day, hour and the match key ``crit``.

    ``rain_factor`` scales the received rain; ``rain_rule`` picks the rain
    bins (see ``cabcast.functions.forecast.forecast_rain_bin``).
    """
    r = readings(valid, rain_factor)
    time = local_time(F.col("dt"), F.col("timezone_offset"))
    hours = r.select(
        "doc_id", "pos",
        time.alias("time"),
        F.col("temp").alias("tdry"),
        "precip",
        forecast_temperature_bin(F.col("temp")).alias("trnd"),
        forecast_rain_bin(F.col("precip"), rain_rule).alias("prnd"),
    )
    hours = hours.withColumn("day", iso_weekday(F.col("time"))).withColumn("hour", hour_of_day(F.col("time")))
    return hours.withColumn("crit", match_key(F.col("hour"), F.col("day"), F.col("trnd"), F.col("prnd")))


def envelopes(hours: DataFrame) -> DataFrame:
    """Per document: range of temperature bins and of weekdays over its hours."""
    return hours.groupBy("doc_id").agg(
        F.min("trnd").alias("t_min"), F.max("trnd").alias("t_max"),
        F.min("day").alias("d_min"), F.max("day").alias("d_max"),
    )


def with_match_key(history: DataFrame) -> DataFrame:
    """History rows with their match key."""
    return history.withColumn("crit", match_key(F.col("hour"), F.col("day"), F.col("trnd"), F.col("prnd")))


def within_envelope(history: DataFrame, envelope: DataFrame) -> DataFrame:
    """History rows inside each envelope, tagged with it (column ``env``).

    ``envelope`` holds one row per distinct envelope.  It is expanded to its
    weekdays and temperature bins for an equi-join on both, so no history row
    outside it is copied.  Null temperatures never qualify, nor do bins beyond
    ``BIN_LIMIT``, which no air temperature reaches.
    """
    env = F.struct(*[F.col(c) for c in ENVELOPE_FIELDS])

    def tens(bound: str) -> Column:
        return F.least(F.greatest(F.round(F.col(bound) / 10), F.lit(-BIN_LIMIT / 10)), F.lit(BIN_LIMIT / 10)).cast("int")

    bins = F.when(F.col("t_min").isNotNull(), F.transform(F.sequence(tens("t_min"), tens("t_max")), lambda b: b * F.lit(10.0)))
    conditions = envelope.select(env.alias("env"), F.explode(F.sequence("d_min", "d_max")).alias("day"), bins.alias("_bins")).select(
        "env", "day", F.explode("_bins").alias("trnd"))
    return history.join(conditions, ["day", "trnd"])


def area_number(comm_pick: Column) -> Column:
    """Area text read as an integer; null and non-numeric text give null."""
    return comm_pick.try_cast("int")


def area_domains(area_candidates: DataFrame) -> DataFrame:
    """Per envelope: the lowest and highest numeric candidate area."""
    return (
        area_candidates.select("env", area_number(F.col("comm_pick")).alias("_area"))
        .where(F.col("_area").isNotNull())
        .groupBy("env")
        .agg(F.min("_area").alias("a_min"), F.max("_area").alias("a_max"))
    )


def _tag_envelope(hours: DataFrame, use_envelope: bool) -> tuple[DataFrame, DataFrame | None]:
    """Hours tagged with their document's envelope (column ``env``), and the distinct envelopes.

    The envelope is a window aggregate over each document's own hours (at most
    49 rows), so no join back to a per-document table is needed.
    """
    if not use_envelope:
        return hours.withColumn("env", F.lit(0)), None
    doc = Window.partitionBy("doc_id")
    env = F.struct(
        F.min("trnd").over(doc).alias("t_min"), F.max("trnd").over(doc).alias("t_max"),
        F.min("day").over(doc).alias("d_min"), F.max("day").over(doc).alias("d_max"),
    )
    tagged = hours.withColumn("env", env)
    return tagged, tagged.select("env.*").distinct()


def predictions(
    hours: DataFrame, city_history: DataFrame | None, area_history: DataFrame | None, use_envelope: bool = True,
    grains: tuple[str, ...] = ("city", "area"),
) -> tuple[DataFrame | None, DataFrame | None]:
    """City and area predictions for every document in ``hours``.

    Returns ``(city, area)``.  Both carry doc_id, pos, the forecast's time,
    tdry, precip and crit, ``match_crit`` and the seven history metrics; the
    area frame also carries ``comm_pick`` (int).

    With ``use_envelope`` the candidates of a document are the history rows
    whose weekday and temperature bin fall inside the document's range; without
    it every history row with a key is a candidate.  The area domain is every
    integer between the lowest and highest numeric candidate area, gaps
    included; an area without candidates gets null metrics, and a document
    without any numeric candidate area gets no area rows.

    ``grains`` names the grains to compute; the other is returned as None.
    """
    tagged, distinct_env = _tag_envelope(hours, use_envelope)
    left = tagged.select("env", "doc_id", "pos", *FORECAST_OUT)

    def candidates(history: DataFrame) -> DataFrame:
        keyed = with_match_key(history)
        if use_envelope:
            return within_envelope(keyed, distinct_env)
        return keyed.withColumn("env", F.lit(0))

    city = area = None
    if "city" in grains:
        city_cand = candidates(city_history)
        city = asof_nearest(
            left, city_cand.select("env", "crit", *METRIC_NAMES), key="crit", by=["env"], match_col="match_crit"
        ).drop("env")
    if "area" in grains:
        area = _area_predictions(left, candidates(area_history))
    return city, area


def _area_predictions(left: DataFrame, area_cand: DataFrame) -> DataFrame:
    """Area predictions: every forecast hour matched within every area of its envelope's domain.

    Only the distinct (envelope, key) pairs are expanded over the domain and
    matched; the hours are then joined to those answers on (envelope, key),
    and that one-to-many join produces the (hour, area) rows.  Hours whose
    envelope has no numeric candidate area find no answers and give no rows.
    """
    domains = area_domains(area_cand)
    hours = left.where(F.col("crit").isNotNull())
    keys = hours.select("env", "crit").distinct().join(domains, "env").select(
        "env", F.explode(F.sequence(F.col("a_min"), F.col("a_max"))).alias("comm_pick"), "crit"
    )
    area_right = area_cand.select(
        "env", area_number(F.col("comm_pick")).alias("comm_pick"), "crit", *METRIC_NAMES
    ).where(F.col("comm_pick").isNotNull())
    answers = nearest_for_keys(keys, area_right, "crit", ["env", "comm_pick"], METRIC_NAMES, "match_crit")
    return hours.join(answers, ["env", "crit"], "inner").drop("env")
