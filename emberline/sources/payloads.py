"""Flatten landed feed payloads into typed rows.

Each reader takes the DataFrame of landed payloads (as stored, or as read from
landing files by the ``*_files`` helpers) and returns one row per reading,
observation, day or feature. Nested data is unpacked with generators and
higher-order functions, so every payload is processed where it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline import schemas
from emberline.functions.parsing import (
    epoch_ms_to_date, file_day, is_one_json_value, iso_date, parse_number,
)


# ---------------------------------------------------------------- AQI files


def aqi_lines_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Read landed pipe-delimited daily AQI files (no header) as text lines.

    Empty or unreadable files are skipped. ``source_file`` is each line's path.
    """
    lines = (spark.read.schema(schemas.AQI_FILE_LINE)
             .option("sep", "|").option("header", "false").option("mode", "PERMISSIVE")
             .option("ignoreCorruptFiles", "true").option("recursiveFileLookup", "true")
             .csv(path))
    return lines.select(F.col("_metadata.file_path").alias("source_file"), *schemas.AQI_FILE_FIELDS)


def read_aqi_daily_files(lines: DataFrame) -> DataFrame:
    """One row per landed line with the file's day; the 13 fields stay raw text."""
    return lines.select(file_day(F.col("source_file")).alias("date"), *schemas.AQI_FILE_FIELDS)


def valid_aqi_readings(lines: DataFrame) -> DataFrame:
    """Typed readings with a finite, non-negative AQI and finite coordinates.

    The file day and the three numbers are parsed once per line inside a
    one-element array that is filtered and unpacked in place. A plain
    ``where`` on the parsed columns would be pushed below the projection by
    the optimizer and parse every value again for each condition, on the
    largest input of the pipeline; filters on ``date`` applied to the result
    stay above the unpacking for the same reason.
    """
    parsed = F.struct(
        file_day(F.col("source_file")).alias("date"),
        parse_number(F.col("aqi")).alias("aqi"),
        parse_number(F.col("latitude")).alias("latitude"),
        parse_number(F.col("longitude")).alias("longitude"),
    )
    usable = F.filter(F.array(parsed), lambda r: r["aqi"].isNotNull() & (r["aqi"] >= 0)
                      & r["latitude"].isNotNull() & r["longitude"].isNotNull())
    typed = lines.select(
        "aqsid", "site_name", F.col("parameter_name").alias("parameter"),
        F.inline(usable),
    )
    return typed.select("date", "aqsid", "site_name", "parameter", "aqi", "latitude", "longitude")


# ------------------------------------------------------- AQI observations


def _observation_array(body: str) -> Column:
    """The parsed observations of a JSON array; NULL for any other text, which would parse in part."""
    whole = F.col(body).rlike(r"^\s*\[") & is_one_json_value(F.col(body))
    return F.when(whole, F.from_json(body, schemas.AQI_OBSERVATION_ARRAY, {"mode": "PERMISSIVE"}))


def read_aqi_observations(payloads: DataFrame) -> DataFrame:
    """One row per element of each payload's JSON array, with its position.

    A NULL body, text that is not a JSON array and an empty array give no rows.
    """
    parsed = payloads.select(
        "fetch_id", "city",
        _observation_array("body").alias("obs"),
    )
    exploded = parsed.select("fetch_id", "city", F.posexplode("obs").alias("position", "o"))
    return exploded.select(
        "fetch_id", "city", F.col("position").cast("int").alias("position"),
        iso_date(F.col("o.DateObserved")).alias("date"),
        F.col("o.ParameterName").alias("parameter"),
        F.col("o.AQI").cast("double").alias("aqi"),
    )


def peak_observations(payloads: DataFrame) -> DataFrame:
    """Per fetch, the observation with the highest non-NULL AQI; the earliest wins a tie.

    Computed inside each payload row with array functions, so no shuffle is
    needed however many fetches land.
    """
    parsed = payloads.select(
        "fetch_id", "city", "fetched_at",
        _observation_array("body").alias("obs"),
    )
    ranked = F.transform(
        F.col("obs"),
        lambda o, i: F.struct(o["AQI"].alias("aqi"), (-i).alias("neg_pos"),
                              o["DateObserved"].alias("d"), o["ParameterName"].alias("p")),
    )
    candidates = F.filter(ranked, lambda r: r["aqi"].isNotNull())
    peak = parsed.select("fetch_id", "city", "fetched_at",
                         F.array_max(candidates).alias("peak"))
    return peak.where(F.col("peak").isNotNull()).select(
        "fetch_id", "fetched_at",
        iso_date(F.col("peak.d")).alias("date"),
        "city",
        F.col("peak.p").alias("parameter"),
        F.col("peak.aqi").cast("double").alias("aqi"),
    )


# ----------------------------------------------------------------- weather


def read_weather_payloads(payloads: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per fetch and array position with a parseable date.

    Measures take element ``i`` of their array (NULL for a NULL array or a
    short one). Coordinates are the city's, and payloads of cities missing from
    ``locations`` give no rows.
    """
    rows = payloads.select(
        "fetch_id", "fetched_at", "city", "daily",
        F.posexplode(F.coalesce(F.col("daily.time"), F.array().cast("array<string>")))
        .alias("pos", "time"),
    )
    measures = []
    for src, dst in schemas.WEATHER_MEASURES:
        value = F.get(F.col(f"daily.{src}"), F.col("pos"))
        if dst == "weather_code":
            value = value.try_cast("long").cast("string")
        measures.append(value.alias(dst))
    flat = rows.select("fetch_id", "fetched_at", "city",
                       F.try_to_date(F.col("time"), "yyyy-MM-dd").alias("date"), *measures)
    flat = flat.where(F.col("date").isNotNull())
    coords = locations.select("city", F.col("lat").alias("latitude"),
                              F.col("lon").alias("longitude"))
    joined = flat.join(coords, "city", "inner")
    return joined.select("fetch_id", "fetched_at", "city", "date", "latitude", "longitude",
                         *[dst for _, dst in schemas.WEATHER_MEASURES])


# ------------------------------------------------------------ fire history


def read_fire_history(pages: DataFrame) -> DataFrame:
    """One row per perimeter feature with its attributes and extent."""
    rows = pages.select("page_id", F.posexplode("features").alias("position", "f"))
    a, e = "f.attributes", "f.extent"
    return rows.select(
        "page_id", F.col("position").cast("int").alias("position"),
        F.col(f"{a}.IRWINID").alias("irwin_id"),
        F.col(f"{a}.INCIDENT").alias("incident"),
        F.col(f"{a}.GIS_ACRES").alias("gis_acres"),
        F.col(f"{a}.DATE_CUR").alias("date_cur"),
        F.col(f"{a}.FIRE_YEAR_INT").alias("fire_year"),
        F.col(f"{a}.AGENCY").alias("agency"),
        F.col(f"{a}.SOURCE").alias("source"),
        F.col(f"{e}.xmin").alias("xmin"), F.col(f"{e}.ymin").alias("ymin"),
        F.col(f"{e}.xmax").alias("xmax"), F.col(f"{e}.ymax").alias("ymax"),
    )


# ------------------------------------------------------------ current fires


def resolved_incident_name(attr_name, poly_name):
    """The attribute name unless NULL or empty, else the perimeter's name."""
    return F.coalesce(F.nullif(attr_name, F.lit("")), poly_name)


def read_fire_current(pages: DataFrame) -> DataFrame:
    """One row per feature of pages without an error, with its UTC discovery date."""
    ok = pages.where(F.col("error").isNull())
    rows = ok.select("fetch_id", "city", "fetch_date", "fetched_at",
                     F.posexplode("features").alias("position", "f"))
    a = "f.attributes"
    return rows.select(
        "fetch_id", F.col("position").cast("int").alias("position"), "city", "fetch_date",
        "fetched_at",
        epoch_ms_to_date(F.col(f"{a}.attr_FireDiscoveryDateTime")).alias("fire_date"),
        resolved_incident_name(F.col(f"{a}.attr_IncidentName"),
                               F.col(f"{a}.poly_IncidentName")).alias("incident_name"),
        F.col(f"{a}.attr_CalculatedAcres").alias("acres"),
        F.col(f"{a}.attr_POOResponsibleAgency").alias("agency"),
        F.col(f"{a}.attr_FireBehaviorGeneral").alias("fire_behavior"),
        F.col(f"{a}.attr_IncidentTypeCategory").alias("incident_type"),
    )
