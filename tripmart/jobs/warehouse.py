"""Warehouse jobs: extracts, dimension and fact loads, and the analysis over the star schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.calendar import duration_seconds
from tripmart.functions.geo import distance_km_2dp, point_lat, point_lon
from tripmart.jobs.context import folder_for, fresh_folder, ingested, sources, warehouse
from tripmart.plans import analysis as A
from tripmart.plans import dimensions as D
from tripmart.plans import facts as FX
from tripmart.plans.quality import column_catalogue
from tripmart.plans.warehouse import Warehouse, clients_output
from tripmart.sources.schemas import STAR_SCHEMAS
from tripmart.sources.storage import SnapshotStore
from tripmart.sources.weather import report_places
from tripmart.sources.weather import weather_classify as classify_reports

# Client whose history and manual correction the inspection jobs show, and the corrected address.
INSPECTED_CLIENT = 3000000001
CORRECTED_ADDRESS = "TEST ADRES 2610 WILRIJK"
# Inspection arguments: zipcode and day of source rides; weather key and zipcode of facts.
INSPECTED_ZIPCODE = "2000"
INSPECTED_DAY = dt.date(2021, 6, 5)
INSPECTED_WEATHER_SK = 3


# ---------------------------------------------------------------- extracts (no warehouse needed)

def ride_time_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest and latest ride start, the bounds of the calendar."""
    return D.ride_time_bounds(sources(spark, source_dir).rides)


def client_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """One client candidate per rider and subscription type with the combined postal address."""
    src = sources(spark, source_dir)
    return D.client_extract(src.riders, src.subscriptions)


def client_first_ride(spark: SparkSession, source_dir: str) -> DataFrame:
    """First ride start of every rider over all of the rider's subscriptions."""
    src = sources(spark, source_dir)
    return D.client_first_ride(src.rides, src.subscriptions)


def lock_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Locks with their station's raw attributes and address."""
    src = sources(spark, source_dir)
    return D.lock_extract(src.locks, src.stations)


def lock_cleanse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lock extract with defaults and cleansed text, as the lock dimension stores it."""
    src = sources(spark, source_dir)
    return D.lock_cleanse(D.lock_extract(src.locks, src.stations))


def lock_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each station's ``(lat,lon)`` text parsed into two doubles (NULL when malformed)."""
    st = sources(spark, source_dir).stations
    return st.select("stationid", point_lat(F.col("gpscoord")).alias("lat"), point_lon(F.col("gpscoord")).alias("lon"))


def ride_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides the fact load considers, with start zipcode and rider."""
    src = sources(spark, source_dir)
    return FX.ride_extract(src.rides, src.locks, src.stations, src.subscriptions)


def weather_classify(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every parsed weather report classified as unpleasant, pleasant or neutral."""
    return classify_reports(ingested(spark, source_dir).weather_reports())


def weather_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather files the ingest cannot use, with the reason."""
    return ingested(spark, source_dir).appended("weather_quarantine")


def ride_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather key of every extracted ride; 4 when no report matches."""
    src = sources(spark, source_dir)
    extract = FX.ride_extract(src.rides, src.locks, src.stations, src.subscriptions)
    classified = classify_reports(ingested(spark, source_dir).weather_reports())
    return FX.ride_weather(extract, classified).select("rideid", "weather_sk")


def fill_missing_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather of every extracted ride, from the nearest place if its own zipcode has no report for the hour."""
    src = sources(spark, source_dir)
    extract = FX.ride_extract(src.rides, src.locks, src.stations, src.subscriptions)
    reports = ingested(spark, source_dir).weather_reports()
    places = reports.join(report_places(src.weather_files).dropDuplicates(["path"]), "path")
    stations = src.stations.select("stationid", point_lat(F.col("gpscoord")).alias("lat"),
                                   point_lon(F.col("gpscoord")).alias("lon"))
    positions = src.locks.join(stations, "stationid").select(F.col("lockid").alias("startlockid"), "lat", "lon")
    return FX.ride_weather_nearest(extract, classify_reports(reports), positions, places)


def ride_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duration and great-circle distance of every extracted ride between its lock coordinates."""
    src = sources(spark, source_dir)
    extract = FX.ride_extract(src.rides, src.locks, src.stations, src.subscriptions)
    locks = D.lock_cleanse(D.lock_extract(src.locks, src.stations)).unionByName(D.no_lock_row(spark))
    pts = locks.select("lockid", "station_coordinates")
    start = pts.select(F.col("lockid").alias("_s"), F.col("station_coordinates").alias("_spt"))
    end = pts.select(F.col("lockid").alias("_e"), F.col("station_coordinates").alias("_ept"), F.lit(True).alias("_known"))
    df = (extract.join(start, extract.startlockid == F.col("_s"), "left")
          .join(end, extract.endlockid.eqNullSafe(F.col("_e")), "left"))
    return df.select("rideid", duration_seconds(F.col("starttime"), F.col("endtime")).alias("duration_seconds"),
                     F.when(F.col("_known"), distance_km_2dp(F.col("_spt"), F.col("_ept"))).alias("distance_km"))


def rides_from_zipcode_on_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source rides starting at a station in one zipcode on one day, by start time."""
    src = sources(spark, source_dir)
    return A.rides_from_zipcode_on_day(src.rides, src.locks, src.stations, INSPECTED_ZIPCODE, INSPECTED_DAY)


def station_zipcodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct zipcodes stored on stations."""
    return A.station_zipcodes(sources(spark, source_dir).stations)


# ---------------------------------------------------------------- loads

def ingest_weather_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse raw weather files into the stored hourly report table (bad files are quarantined)."""
    return ingested(spark, source_dir).weather_reports()


def create_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create an empty star schema, load it for the first time and list what each of its columns holds."""
    wh = Warehouse(spark, fresh_folder(spark, folder_for(spark, "created", source_dir), "warehouse"))
    wh.create_star_schema()
    src = sources(spark, source_dir)
    wh.load_dimensions(src)
    wh.load_facts(src)
    star = wh.star()
    tables = {"fact_rides": star.fact} | {n: getattr(star, n) for n in STAR_SCHEMAS if n != "fact_rides"}
    return column_catalogue(tables, STAR_SCHEMAS)


def load_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored calendar dimension covering every day of the ride span."""
    return warehouse(spark, source_dir).appended("dim_date").orderBy("date")


def load_dim_locks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored lock dimension, with cleansed text, defaults and the no-lock row."""
    return warehouse(spark, source_dir).appended("dim_locks").select(*D.LOCK_COLUMNS)


def load_dim_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """The initial client dimension: one version-1 row per rider and subscription type."""
    return warehouse(spark, source_dir).dim_clients(initial=True).select(*D.CLIENT_COLUMNS)


def apply_address_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The client dimension after the address-change feed was applied as type-2 versions."""
    return clients_output(warehouse(spark, source_dir).dim_clients())


def load_fact_rides(spark: SparkSession, source_dir: str) -> DataFrame:
    """The loaded ride fact with natural keys (client versions as loaded)."""
    wh = warehouse(spark, source_dir)
    star = wh.star()
    return FX.fact_with_natural_keys(star.fact, star.dim_date, star.dim_clients, star.dim_locks)


def fact_load_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidate rides the fact load skipped, with the first failing reason."""
    return warehouse(spark, source_dir).table("fact_rejects")


def ride_client_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """The client version (after address changes) valid on each extracted ride's date."""
    src = sources(spark, source_dir)
    return FX.ride_client_asof(src.rides, src.locks, src.stations, src.subscriptions,
                               warehouse(spark, source_dir).dim_clients())


def client_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of one client after the address changes."""
    return A.client_history(warehouse(spark, source_dir).dim_clients(), INSPECTED_CLIENT)


def client_version_changes_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client versions opened and closed per month after the address changes."""
    return A.client_version_changes_by_month(warehouse(spark, source_dir).dim_clients())


def client_update_in_place(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correct one client's active address in place and store the corrected snapshot separately."""
    dim = warehouse(spark, source_dir).dim_clients(initial=True)
    fixed = A.client_update_in_place(dim, INSPECTED_CLIENT, {"address": CORRECTED_ADDRESS})
    store = SnapshotStore(spark, folder_for(spark, "corrections", source_dir))
    written = store.write("dim_clients", fixed)
    return written.select("clientid", "subscription_type", "scd_version", "address", "scd_active", "scd_start",
                          "scd_end")


def load_option_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, what the fact load would change by keeping reversed rides or by not measuring from (0, 0)."""
    wh, src = warehouse(spark, source_dir), sources(spark, source_dir)
    candidates = wh.assess(src, src.rides.where("starttime > endtime"), initial_clients=True, keep_reversed=True)
    return A.load_option_impact(wh.star(), candidates.where("reason is null"))


# ---------------------------------------------------------------- analysis

def _star(spark, source_dir):
    return warehouse(spark, source_dir).star()


def rides_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded rides per working day name, Monday to Friday, busiest first."""
    return A.rides_by_weekday(_star(spark, source_dir))


def distance_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total ride distance (km, each ride rounded to 2 decimals) per day of the week."""
    return A.distance_by_weekday(_star(spark, source_dir))


def distance_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total ride distance per calendar quarter, all years pooled."""
    return A.distance_by_quarter(_star(spark, source_dir))


def distance_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total ride distance per month number, all years pooled."""
    return A.distance_by_month(_star(spark, source_dir))


def distance_in_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total ride distance in spring (March-April) and summer (July-August) 2021."""
    return A.distance_in_period(_star(spark, source_dir))


def rides_by_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded rides per known weather type (unpleasant, pleasant, neutral)."""
    return A.rides_by_weather(_star(spark, source_dir))


def busiest_month_by_zipcode(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each start zipcode, the month name with the most loaded rides."""
    return A.busiest_month_by_zipcode(_star(spark, source_dir))


def rides_by_residence_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded rides per city taken from the client's address, busiest first."""
    return A.rides_by_residence_city(_star(spark, source_dir))


def lock_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per lock, twice the loaded rides starting or ending there, highest first."""
    return A.lock_usage(_star(spark, source_dir))


def cancellation_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per start address, rides on or before versus after the end of their client version."""
    return A.cancellation_effect(_star(spark, source_dir))


def rides_by_season_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded rides per month and day of month, labelled with the season."""
    return A.rides_by_season_day(_star(spark, source_dir))


def round_trip_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per weekday, the share of loaded rides ending at the lock they started from."""
    return A.round_trip_share(_star(spark, source_dir))


def facts_by_weather_zipcode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded rides of one weather type starting in one zipcode, with date and measures."""
    return A.facts_by_weather_zipcode(_star(spark, source_dir), INSPECTED_WEATHER_SK, INSPECTED_ZIPCODE)
