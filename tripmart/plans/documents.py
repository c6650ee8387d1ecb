"""Rides as nested documents: vehicle, bike lot and bike type nested as arrays.

The nesting is built innermost first: bike types are grouped per type id,
attached to their lots, lots grouped per lot id and attached to vehicles,
vehicles grouped per vehicle id and attached to rides. Each ``collect_list``
groups the rows of one key of a child table, which holds at most one row per
key, so no list grows with the number of rides. Left joins keep every ride; a
level without a match is NULL, not an empty array.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Export parts: (part, first start date, last start date or None for open), both ends inclusive.
# The first two overlap on 2019-09-22, so a ride of that day is exported twice.
EXPORT_PARTS = [
    (1, dt.date(2015, 9, 22), dt.date(2019, 9, 22)),
    (2, dt.date(2019, 9, 22), dt.date(2021, 9, 22)),
    (3, dt.date(2021, 9, 23), None),
]


def ride_documents(rides: DataFrame, vehicles: DataFrame, bikelots: DataFrame, bike_types: DataFrame) -> DataFrame:
    """One document per ride with ``vehicle_info`` -> ``bike_lot`` -> ``bike_type`` arrays."""
    types = (bike_types.groupBy("biketypeid")
             .agg(F.collect_list(F.struct("biketypeid", "biketypedescription", "wheel_size_inch")).alias("bike_type")))
    lots = (bikelots.join(types, "biketypeid", "left")
            .groupBy("bikelotid")
            .agg(F.collect_list(F.struct("bikelotid", "deliverydate", "bike_type")).alias("bike_lot")))
    vehs = (vehicles.join(lots, "bikelotid", "left")
            .groupBy("vehicleid")
            .agg(F.collect_list(F.struct("vehicleid", "serialnumber", "bike_lot")).alias("vehicle_info")))
    return (rides.select("rideid", "startpoint", "endpoint", "starttime", "endtime", "vehicleid")
            .join(vehs, "vehicleid", "left")
            .select("rideid", "startpoint", "endpoint", "starttime", "endtime", "vehicle_info"))


def _in_part(part: tuple) -> Column:
    _, lo, hi = part
    day = F.to_date("starttime")
    return day >= F.lit(lo) if hi is None else day.between(F.lit(lo), F.lit(hi))


def rides_of_part(rides: DataFrame, part: tuple) -> DataFrame:
    """The rides whose documents belong to one of ``EXPORT_PARTS``."""
    return rides.where(_in_part(part))


def split_by_date_ranges(docs: DataFrame, parts=None, disjoint: bool = False) -> DataFrame:
    """Add the export ``part`` of each document; a document in several parts appears once per part.

    Documents with a NULL start, or before the first part, are in no part.
    ``disjoint=True`` keeps only the first matching part.
    """
    parts = parts or EXPORT_PARTS
    ids = [F.when(_in_part(part), F.lit(part[0])) for part in parts]
    matching = F.filter(F.array(*ids), lambda x: x.isNotNull())
    if disjoint:
        matching = F.slice(matching, 1, 1)
    return docs.select(F.explode(matching).alias("part"), *docs.columns)


def docs_in_time_range(docs: DataFrame, start: str, end: str, limit: int = 10,
                       distinct_rides: bool = False) -> DataFrame:
    """The first ``limit`` documents with ``start <= starttime < end`` (ties by ride id).

    ``distinct_rides`` keeps a ride exported in two parts once; the range
    filter runs first, so only the matching documents are deduplicated.
    """
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    hits = docs.where((F.col("starttime") >= lo) & (F.col("starttime") < hi))
    if distinct_rides:
        hits = hits.dropDuplicates(["rideid"])
    return hits.orderBy("starttime", "rideid").limit(limit)


def has_bike_type(description: str):
    """True when any bike type at any vehicle and lot has exactly this description."""
    return F.exists("vehicle_info", lambda v: F.exists(
        v["bike_lot"], lambda lot: F.exists(lot["bike_type"], lambda t: t["biketypedescription"] == description)))


def docs_by_bike_type(docs: DataFrame, description: str) -> DataFrame:
    return docs.where(F.coalesce(has_bike_type(description), F.lit(False)))


def docs_longer_than(docs: DataFrame, millis: int = 3_600_000) -> DataFrame:
    """Documents whose end minus start exceeds ``millis`` milliseconds, with that duration."""
    micros = F.timestamp_diff("MICROSECOND", F.col("starttime"), F.col("endtime"))
    return docs.withColumn("duration_ms", F.floor(micros / 1000).cast("bigint")).where(micros > millis * 1000)


def rides_per_startpoint(docs: DataFrame) -> DataFrame:
    return (docs.groupBy("startpoint").agg(F.count(F.lit(1)).alias("rides"))
            .orderBy(F.desc("rides"), F.asc_nulls_first("startpoint")))


def read_text_times(docs: DataFrame, cols: list[str]) -> DataFrame:
    """``docs`` with real timestamps in ``cols``, and ``unreadable``: whether a text there was no time.

    Only texts are converted, those that are no time to NULL. Columns with real
    timestamps stay as they are, so converting again changes nothing; a
    document that was found unreadable before stays so.
    """
    texts = [c for c in cols if dict(docs.dtypes)[c] == "string"]
    times = {c: F.col(c).try_cast("timestamp_ntz") for c in texts}
    bad = reduce(lambda a, b: a | b, [F.col(c).isNotNull() & t.isNull() for c, t in times.items()], F.lit(False))
    before = F.col("unreadable") if "unreadable" in docs.columns else F.lit(False)
    return docs.withColumns({"unreadable": before | bad, **times})


def normalize_timestamps(docs: DataFrame, cols: list[str]) -> DataFrame:
    """Cast ISO timestamp strings to ``timestamp_ntz``; typed columns are left alone."""
    out = docs
    for c in cols:
        if dict(docs.dtypes)[c] == "string":
            out = out.withColumn(c, F.col(c).cast("timestamp_ntz"))
    return out
