"""File connectors: raw weather report files, CSV exports and JSON-array files."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A character that never occurs in the CSV exports, used as the NULL marker so that
# an empty quoted value ("") stays an empty string instead of becoming NULL.
UNUSED_NULL_MARKER = "\u0000"
# Microseconds are kept; whole seconds need no fraction.
JSON_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
CSV_TIMES = JSON_TIMES
# Records in one CSV file.
CSV_RECORDS = 1_000_000
# Documents in one JSON array; its reader holds a whole array in memory.
ARRAY_DOCUMENTS = 20_000


def read_weather_files(spark: SparkSession, folder: str, pattern: str = "*.json") -> DataFrame:
    """Raw weather report files of a folder as (path, body) rows, the input of the report ingest.

    Each file is read whole (reports are pretty-printed over many lines); the
    path is made relative to the folder's parent, as ``weather/<name>``.
    Many small files are packed into each task by Spark's file splitting.
    """
    raw = spark.read.text(f"{folder.rstrip('/')}/{pattern}", wholetext=True)
    name = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/[^/]+)$", 1)
    return raw.select(name.alias("path"), F.col("value").alias("body"))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV export with a header, quoted values (which may contain commas) and empty strings kept."""
    return (spark.read.schema(schema).option("header", "true").option("quote", '"').option("escape", '"')
            .option("multiLine", "true").option("nullValue", UNUSED_NULL_MARKER)
            .options(**CSV_TIMES).csv(path))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV export with a header that ``read_csv`` reads back character for character.

    An empty text is written as "" and NULL as nothing. Texts may hold line breaks, so a
    file is read by one task; long exports are written as several files.
    """
    (df.write.option("maxRecordsPerFile", CSV_RECORDS)
     .option("header", "true").option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .options(**CSV_TIMES).csv(path))


def read_json_arrays(spark: SparkSession, paths: list[str] | str, schema: T.StructType) -> DataFrame:
    """Files that each hold one JSON array of documents, read as one collection of rows; a broken file fails."""
    return (spark.read.schema(schema).option("multiLine", "true").option("mode", "FAILFAST").options(**JSON_TIMES)
            .json(paths))


def write_json_arrays(df: DataFrame, path: str, documents_per_file: int = ARRAY_DOCUMENTS,
                      compression: str = "none") -> None:
    """Write rows as files that each hold one JSON array of at most ``documents_per_file``, NULL fields included.

    ``compression`` (``gzip``) packs each file; arrays repeat their field names in every document.
    """

    def bracketed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, held = 0, []
        for batch in batches:
            if batch.empty:
                continue
            place = (np.arange(len(batch)) + seen) % documents_per_file
            lines = (np.where(place == 0, "[", "") + batch["value"].astype(object)
                     + np.where(place == documents_per_file - 1, "]", ","))
            seen += len(batch)
            *ready, last = [*held, *lines]
            if ready:
                yield pd.DataFrame({"value": ready})
            held = [last]
        yield pd.DataFrame({"value": [held[0][:-1] + "]" if held else "[]"]})

    documents = df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false", **JSON_TIMES}).alias("value"))
    # Without rows Spark would write an empty file, which is no array.
    arrays = (df.sparkSession.range(1).selectExpr("'[]' as value").coalesce(1) if df.isEmpty()
              else documents.mapInPandas(bracketed, "value string"))
    arrays.write.option("maxRecordsPerFile", documents_per_file).option("compression", compression).text(path)
