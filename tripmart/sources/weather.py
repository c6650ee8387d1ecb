"""Ingest of raw hourly weather report files.

Each file holds one JSON object. Only the file name keys a report: zipcode,
date and hour are taken from ``weather/<zipcode>_<yyyy-MM-dd>_<HH>h.json``;
the zipcode, time and time zone inside the body are ignored even when they
disagree. The raw files arrive as a table of (path, body) rows, so parsing is a
``from_json`` with a declared schema on each row: it runs in whole-stage code,
splits across tasks like any column, and never lists or opens millions of small
files one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.sources.schemas import WEATHER_BODY_SCHEMA

# File name of one report: zipcode, date and two-digit hour.
WEATHER_PATH_PATTERN = r"^weather/([0-9]+)_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{2})h\.json$"

# White space JSON allows around values.
JSON_SPACE = " \t\n\r"



def _assess(files: DataFrame) -> DataFrame:
    """Parse every file and attach the first reason it cannot be used (NULL when it can)."""
    matches = F.col("path").rlike(WEATHER_PATH_PATTERN)
    date_text = F.regexp_extract("path", WEATHER_PATH_PATTERN, 2)
    report_date = F.when(matches, F.try_to_date(date_text, "yyyy-MM-dd"))
    report_hour = F.when(matches, F.regexp_extract("path", WEATHER_PATH_PATTERN, 3).try_cast("int"))
    # A date that does not round-trip (2021-02-30) is not a real date.
    real_date = report_date.isNotNull() & (F.date_format(report_date, "yyyy-MM-dd") == date_text)
    blank = F.col("body").isNull() | F.col("body").rlike(r"^\s*$")
    parsed = F.from_json("body", WEATHER_BODY_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"})
    # The parse is the input of a one-row generator: filters on its result (the quarantine split) cannot be
    # pushed below a generator, so every body is parsed exactly once.
    df = files.select("path", "body", F.when(matches, F.regexp_extract("path", WEATHER_PATH_PATTERN, 1)).alias("zipcode"),
                      report_date.alias("report_date"), report_hour.alias("report_hour"),
                      real_date.alias("_real_date"), blank.alias("_blank"), F.explode(F.array(parsed)).alias("_doc"))
    object_text = F.trim(F.col("body"), F.lit(JSON_SPACE))
    # One complete object: as the only element of an array it parses to the end.
    alone = F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit("]"))) == 1
    is_object = object_text.startswith("{") & F.coalesce(alone, F.lit(False))
    reason = (F.when(~matches | ~F.col("_real_date") | ~F.col("report_hour").between(0, 23), "bad_path")
              .when(F.col("_blank"), "empty")
              .when(F.col("_doc").isNull() | F.col("_doc._corrupt").isNotNull() | ~is_object, "unparsable"))
    return df.withColumn("reason", reason)


def _reports(assessed: DataFrame) -> DataFrame:
    first = F.get(F.col("_doc.weather"), 0)
    return assessed.where(F.col("reason").isNull()).select(
        "zipcode", "report_date", "report_hour",
        first.getField("main").alias("main_condition"),
        F.col("_doc.main.temp").alias("temp_kelvin"),
        F.col("_doc.rain").isNotNull().alias("has_rain"),
        "path")


def ingest_weather_files(files: DataFrame) -> DataFrame:
    """Typed reports, one per usable file: zipcode, report_date, report_hour, main_condition, temp_kelvin, has_rain, path."""
    return _reports(_assess(files))


def weather_quarantine(files: DataFrame) -> DataFrame:
    """Files the ingest cannot use, with the first reason: ``bad_path``, ``empty`` or ``unparsable``."""
    return _assess(files).where(F.col("reason").isNotNull()).select("path", "reason")


def assess_weather_files(files: DataFrame) -> DataFrame:
    """Every file parsed once, with the first reason it cannot be used (NULL when it can)."""
    return _assess(files)


def reports_of(assessed: DataFrame) -> DataFrame:
    return _reports(assessed)


def quarantine_of(assessed: DataFrame) -> DataFrame:
    return assessed.where(F.col("reason").isNotNull()).select("path", "reason")


def report_places(files: DataFrame) -> DataFrame:
    """``path, lat, lon``: where each file says it was measured, NULL if it doesn't."""
    place = F.from_json("body", "coord struct<lat double, lon double>").coord
    return files.select("path", place.lat.alias("lat"), place.lon.alias("lon"))


# Weather types of the weather dimension: key, type and description (Dutch, as stored).
WEATHER_TYPES = [
    (1, "onaangenaam", "neerslag"),
    (2, "aangenaam", "+15 C en de zon schijnt"),
    (3, "neutraal", "niet aangenaam noch onaangenaam"),
    (4, "weertype onbekend", ""),
]
UNKNOWN_WEATHER_SK = 4


def weather_classify(reports: DataFrame) -> DataFrame:
    """Classify each report as unpleasant (1), pleasant (2) or neutral (3).

    Only the first weather condition counts, lower-cased: containing ``rain``
    or equal to ``snow`` is unpleasant; ``clear`` above 15 degrees Celsius is
    pleasant; anything else (drizzle, clouds with a rain object, exactly 15
    degrees, an empty condition list) is neutral. The temperature test is done
    in decimal so that 288.15 K is exactly 15 degrees.
    """
    m = F.lower(F.col("main_condition"))
    celsius = F.col("temp_kelvin").cast("decimal(20,6)") - F.lit(273.15).cast("decimal(20,6)")
    sk = (F.when(m.contains("rain") | (m == "snow"), 1)
          .when((m == "clear") & (celsius > 15), 2)
          .otherwise(3)).cast("bigint")
    names = F.when(sk == 1, WEATHER_TYPES[0][1]).when(sk == 2, WEATHER_TYPES[1][1]).otherwise(WEATHER_TYPES[2][1])
    return reports.select("zipcode", "report_date", "report_hour", sk.alias("weather_sk"), names.alias("weather_type"))
