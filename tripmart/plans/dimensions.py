"""Dimension loads of the star schema: calendar, weather types, clients and locks.

Every function takes and returns DataFrames. Loads are incremental: given the
rows already in a dimension they return only the rows to add, numbered after
the current largest surrogate key, so a rerun over unchanged sources adds
nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.calendar import day_of_week_monday0, month_name, weekday_name
from tripmart.functions.text import default_if_blank, postal_address, street_address, strip_ws, title_case
from tripmart.operators.keys import assign_surrogate_keys
from tripmart.operators.joins import lookup
from tripmart.sources.weather import WEATHER_TYPES

# Open end date of an active client version.
SCD_OPEN_END = dt.date(2040, 1, 1)

# The lock dimension's row for rides without an end lock: lock id and number NULL,
# then address, zipcode, district, coordinates and type.
NO_LOCK_ROW = (None, None, "Geen locatie", "0000", "Onbekend", "(0,0)", "Geen slot")

LOCK_COLUMNS = ["lockid", "station_lock_nr", "station_address", "station_zipcode", "station_district",
                "station_coordinates", "station_type"]

CLIENT_COLUMNS = ["clientid", "name", "email", "address", "country_code", "subscription_type", "scd_start",
                  "scd_end", "scd_version", "scd_active", "last_ride_date"]


# ---------------------------------------------------------------- calendar

def ride_time_bounds(rides: DataFrame) -> DataFrame:
    """Earliest and latest non-null ride start: one row (min_starttime, max_starttime)."""
    return rides.agg(F.min("starttime").alias("min_starttime"), F.max("starttime").alias("max_starttime"))


def calendar_dates(rides: DataFrame) -> DataFrame:
    """Every date from the first to the last ride start date, both included.

    The sequence is generated from the one-row bounds, so its size is the
    calendar span (days), independent of the number of rides.
    """
    bounds = rides.agg(F.min(F.to_date("starttime")).alias("lo"), F.max(F.to_date("starttime")).alias("hi"))
    return (bounds.where(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("date")))


def calendar_attributes(dates: DataFrame) -> DataFrame:
    d = F.col("date")
    return dates.select(
        d,
        F.dayofmonth(d).cast("smallint").alias("day_of_month"),
        F.month(d).cast("smallint").alias("month"),
        F.year(d).cast("smallint").alias("year"),
        day_of_week_monday0(d).cast("smallint").alias("day_of_week"),
        F.dayofyear(d).cast("smallint").alias("day_of_year"),
        weekday_name(d).alias("weekday"),
        month_name(d).alias("month_name"),
        F.quarter(d).cast("smallint").alias("quarter"))


def dim_date_additions(rides: DataFrame, existing: DataFrame | None, start_after: int) -> DataFrame:
    """Calendar rows to add: dates of the ride span not yet present, keyed after ``start_after``."""
    dates = calendar_dates(rides)
    if existing is not None:
        dates = dates.join(lookup(existing.select("date"), known_small=True), "date", "left_anti")
    keyed = assign_surrogate_keys(calendar_attributes(dates), "date_sk", [F.col("date")], start_after)
    return keyed.select("date_sk", "date", "day_of_month", "month", "year", "day_of_week", "day_of_year",
                        "weekday", "month_name", "quarter")


def dim_weather(spark: SparkSession) -> DataFrame:
    """The four weather types with fixed keys 1-4."""
    schema = T.StructType([T.StructField("weather_sk", T.LongType(), False),
                           T.StructField("weather_type", T.StringType(), True),
                           T.StructField("weather_description", T.StringType(), True)])
    return spark.createDataFrame(WEATHER_TYPES, schema)


# ---------------------------------------------------------------- clients

def client_extract(riders: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """One client candidate per rider and subscription type.

    Subscriptions are first reduced to (userid, type, earliest validfrom) with
    a partially aggregated ``groupBy``, then matched to riders; riders without
    subscriptions and subscriptions of unknown users drop out.
    """
    per_type = (subscriptions.where(F.col("userid").isNotNull())
                .groupBy("userid", "subscriptiontypeid").agg(F.min("validfrom").alias("validfrom")))
    people = riders.select("userid", "name",
                           postal_address(F.col("street"), F.col("number"), F.col("zipcode"), F.col("city")).alias("address"),
                           "country_code")
    return (per_type.join(people, "userid")
            .select("userid", "name", "address", "country_code", "subscriptiontypeid", "validfrom"))


def client_first_ride(rides: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """First ride start of each rider over all of the rider's subscriptions.

    Rides are reduced to the first start per subscription before the join, so
    the shuffle carries one row per subscription and map task, however many
    rides a heavy rider takes.
    """
    per_sub = (rides.where(F.col("starttime").isNotNull())
               .groupBy("subscriptionid").agg(F.min("starttime").alias("first_ride")))
    return (per_sub.join(subscriptions.select("subscriptionid", "userid"), "subscriptionid")
            .where(F.col("userid").isNotNull())
            .groupBy("userid").agg(F.min("first_ride").alias("first_ride")))


def initial_client_versions(extract: DataFrame, first_rides: DataFrame) -> DataFrame:
    """Version-1 rows: start at the first ride date, else at the earliest validity date.

    ``last_ride_date`` holds the earliest validity date and ``email`` stays
    empty, as the warehouse defines them. A rider with two subscription types
    gets two active rows.
    """
    joined = extract.join(first_rides, "userid", "left")
    start = F.coalesce(F.to_date("first_ride"), F.col("validfrom"))
    return joined.where(start.isNotNull()).select(
        F.col("userid").alias("clientid"), "name", F.lit(None).cast("string").alias("email"), "address",
        "country_code", F.col("subscriptiontypeid").cast("string").alias("subscription_type"),
        start.alias("scd_start"), F.lit(SCD_OPEN_END).alias("scd_end"), F.lit(1).alias("scd_version"),
        F.lit(True).alias("scd_active"), F.col("validfrom").alias("last_ride_date"))


def client_order():
    return [F.col("clientid").asc(), F.col("subscription_type").asc_nulls_last(), F.col("scd_version").asc()]


def dim_clients_additions(candidates: DataFrame, existing: DataFrame | None, start_after: int) -> DataFrame:
    """Candidate client rows whose (client, subscription type) is new, keyed after ``start_after``."""
    if existing is not None:
        ex = existing.select(F.col("clientid").alias("_cid"), F.col("subscription_type").alias("_type"))
        candidates = candidates.join(
            ex, (candidates.clientid == ex._cid) & candidates.subscription_type.eqNullSafe(ex._type), "left_anti")
    keyed = assign_surrogate_keys(candidates, "client_sk", client_order(), start_after)
    return keyed.select("client_sk", *CLIENT_COLUMNS)


# ---------------------------------------------------------------- locks

def lock_extract(locks: DataFrame, stations: DataFrame) -> DataFrame:
    """Every lock with a known station, with the station's raw attributes and ``street number`` address."""
    st = stations.select("stationid", street_address(F.col("street"), F.col("number")).alias("station_address"),
                         "zipcode", "district", "gpscoord", F.col("type").alias("station_type"))
    return (locks.where(F.col("stationid").isNotNull()).join(lookup(st), "stationid")
            .select("lockid", "stationlocknr", "station_address", "zipcode", "district", "gpscoord", "station_type"))


def lock_cleanse(extract: DataFrame) -> DataFrame:
    """Defaults for NULL or empty values, then stripped and title-cased text, as the lock dimension stores it."""
    return extract.select(
        "lockid",
        F.col("stationlocknr").alias("station_lock_nr"),
        title_case(strip_ws(default_if_blank(F.col("station_address"), "Onbekend"))).alias("station_address"),
        strip_ws(default_if_blank(F.col("zipcode"), "0000")).alias("station_zipcode"),
        title_case(strip_ws(default_if_blank(F.col("district"), "Onbekend"))).alias("station_district"),
        default_if_blank(F.col("gpscoord"), "(0,0)").alias("station_coordinates"),
        title_case(strip_ws(default_if_blank(F.col("station_type"), "Onbekend"))).alias("station_type"))


def no_lock_row(spark: SparkSession) -> DataFrame:
    schema = T.StructType([T.StructField("lockid", T.LongType()), T.StructField("station_lock_nr", T.IntegerType())]
                          + [T.StructField(c, T.StringType()) for c in LOCK_COLUMNS[2:]])
    return spark.createDataFrame([NO_LOCK_ROW], schema)


def dim_locks_additions(cleansed: DataFrame, existing: DataFrame | None, start_after: int) -> DataFrame:
    """Lock rows not yet in the dimension (matched null-safely on lock id), plus the no-lock row once.

    Existing locks are never updated. Keys follow lock id, the no-lock row last.
    """
    rows = cleansed.unionByName(no_lock_row(cleansed.sparkSession))
    if existing is not None:
        ex = existing.select(F.col("lockid").alias("_lid"))
        rows = rows.join(ex, rows.lockid.eqNullSafe(ex._lid), "left_anti")
    keyed = assign_surrogate_keys(rows, "lock_sk", [F.col("lockid").asc_nulls_last()], start_after)
    return keyed.select("lock_sk", *LOCK_COLUMNS)
