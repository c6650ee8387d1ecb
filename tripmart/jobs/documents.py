"""Document jobs: export rides as nested JSON documents in three parts, and query the collection."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tripmart.jobs.context import folder_for, fresh_folder, sources
from tripmart.plans import documents as N
from tripmart.sources.files import JSON_TIMES, read_json_arrays, write_json_arrays
from tripmart.sources.schemas import RIDE_DOCUMENT_SCHEMA
from tripmart.sources.storage import SnapshotStore

# Time range and bike type the document queries look for.
RANGE_START, RANGE_END = "2020-01-01 00:00:00", "2020-01-23 00:00:00"
BIKE_TYPE = "E-bike"

_LOCK = threading.Lock()


def document_store(spark: SparkSession, source_dir: str) -> SnapshotStore:
    return SnapshotStore(spark, folder_for(spark, "documents", source_dir))


def export_documents(spark: SparkSession, source_dir: str, store: SnapshotStore) -> str:
    """Write the stored ride documents as JSON Lines, one folder per part, keeping NULL fields; returns the folder."""
    docs = collection(spark, source_dir)
    store.write_parts("export", {f"part={n}": docs.where(F.col("part") == n).drop("part") for n, *_ in N.EXPORT_PARTS},
                      "json", {"ignoreNullFields": "false", "compression": "gzip", **JSON_TIMES})
    return store.current_path("export")


def read_documents(spark: SparkSession, export_path: str) -> DataFrame:
    """Exported JSON documents with their ``part``, timestamps typed by the declared schema."""
    return (spark.read.schema(RIDE_DOCUMENT_SCHEMA).options(**JSON_TIMES).json(export_path)
            .select(F.col("part").cast("int").alias("part"), *RIDE_DOCUMENT_SCHEMA.fieldNames()))


def documents_by_part(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The ride documents of each export part, by the name of its folder; only the part's rides are joined."""
    src = sources(spark, source_dir)
    return {f"part={part[0]}": N.ride_documents(N.rides_of_part(src.rides, part), src.vehicles, src.bikelots, src.bike_types)
            for part in N.EXPORT_PARTS}


def collection(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ride documents with the ``part`` each belongs to, stored by column and part on first use.

    Queries on them read only the nested fields they use and the parts they filter on.
    """
    store = document_store(spark, source_dir)
    with _LOCK:
        if not store.exists("collection"):
            store.write_parts("collection", documents_by_part(spark, source_dir))
    return (store.read("collection")
            .select(F.col("part").cast("int").alias("part"), *RIDE_DOCUMENT_SCHEMA.fieldNames()))


def export_ride_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ride as a nested document with its vehicle, lot and bike type, exported as JSON per part and read back."""
    store = document_store(spark, source_dir)
    return read_documents(spark, store.current_path("export") or export_documents(spark, source_dir, store))


def exchange_document_arrays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the ride documents as gzipped JSON arrays, for tools that read no JSON Lines, and import them all again."""
    root = fresh_folder(spark, folder_for(spark, "document_arrays", source_dir), "exchange")
    for folder, docs in documents_by_part(spark, source_dir).items():
        write_json_arrays(docs, f"{root}/{folder}", compression="gzip")
    schema = StructType([*RIDE_DOCUMENT_SCHEMA, StructField("part", IntegerType())])
    return read_json_arrays(spark, root, schema).select("part", *RIDE_DOCUMENT_SCHEMA.fieldNames())


def add_text_documents(store: SnapshotStore, docs: DataFrame) -> DataFrame:
    """Add documents whose times may be text to the stored ``documents``; returns the whole collection.

    Times become timestamps on their way in, and what is stored already isn't
    touched. ``unreadable`` marks documents with a text that is no time.
    """
    store.append("documents", N.read_text_times(docs, ["starttime", "endtime"]))
    return store.read_all("documents")


def docs_in_time_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first ten documents starting in a half-open time range (each ride once)."""
    docs = collection(spark, source_dir).select("rideid", "starttime", "endtime", "startpoint", "endpoint")
    return N.docs_in_time_range(docs, RANGE_START, RANGE_END, distinct_rides=True)


def docs_by_bike_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents whose vehicle belongs to a lot of the given bike type."""
    return N.docs_by_bike_type(collection(spark, source_dir), BIKE_TYPE).select(
        "part", "rideid", "starttime", F.get(F.col("vehicle_info"), 0).getField("vehicleid").alias("vehicleid"))


def docs_longer_than_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents of rides lasting strictly longer than one hour."""
    return N.docs_longer_than(collection(spark, source_dir)).select(
        "part", "rideid", "starttime", "endtime", "duration_ms")


def rides_per_startpoint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents per start point text over all parts, busiest first."""
    return N.rides_per_startpoint(collection(spark, source_dir))
