"""Analysis of the loaded star schema.

Each function starts from the fact and joins the dimensions it needs. The
calendar, weather and lock dimensions are lookups (broadcast after a size
check); aggregates are partial before the shuffle, so a hot lock or day costs
one row per map task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.calendar import month_label, season
from tripmart.functions.geo import point_lat, point_lon
from tripmart.functions.text import residence_city
from tripmart.operators.joins import counted_lookup, join_counted, lookup
from tripmart.operators.ranking import top_one_per_group
from tripmart.plans.warehouse import Star

WORKING_DAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday"]
KNOWN_WEATHER = [1, 2, 3]
NO_LOCATION = "Geen locatie"
# The periods compared by distance_in_period: spring and summer 2021, inclusive.
DEFAULT_PERIODS = [(dt.date(2021, 3, 1), dt.date(2021, 4, 30)), (dt.date(2021, 7, 1), dt.date(2021, 8, 31))]


def _dates(star: Star, *cols: str) -> DataFrame:
    return lookup(star.dim_date.select("date_sk", *cols), known_small=True)


def _locks(star: Star, role: str, *cols: str) -> DataFrame:
    locks = star.dim_locks.select(F.col("lock_sk").alias(f"{role}_lock_sk"), *cols)
    return counted_lookup(locks, star.dim_locks.count())


def with_start_station(facts: DataFrame, dim_locks: DataFrame, col: str) -> DataFrame:
    """``facts`` with ``col``, what the lock dimension says of the start lock's station."""
    locks = dim_locks.select(F.col("lock_sk").alias("start_lock_sk"), col)
    return join_counted(facts, locks, dim_locks.count(), "start_lock_sk", [col])


def rides_by_weekday(star: Star) -> DataFrame:
    """Facts per working day name, Monday to Friday, busiest first."""
    return (star.fact.join(_dates(star, "weekday"), "date_sk")
            .where(F.col("weekday").isin(WORKING_DAYS))
            .groupBy("weekday").agg(F.count(F.lit(1)).alias("rides"))
            .orderBy(F.desc("rides"), "weekday"))


def distance_by_weekday(star: Star) -> DataFrame:
    """Total distance per day of the week (Monday 0); NULL distances ignored."""
    return (star.fact.join(_dates(star, "day_of_week", "weekday"), "date_sk")
            .groupBy("day_of_week", "weekday").agg(F.sum("distance").alias("total_distance"))
            .orderBy("day_of_week"))


def distance_by_quarter(star: Star) -> DataFrame:
    return (star.fact.join(_dates(star, "quarter"), "date_sk")
            .groupBy("quarter").agg(F.sum("distance").alias("total_distance")).orderBy("quarter"))


def distance_by_month(star: Star) -> DataFrame:
    return (star.fact.join(_dates(star, "month"), "date_sk")
            .groupBy("month").agg(F.sum("distance").alias("total_distance")).orderBy("month"))


def distance_in_period(star: Star, periods=None) -> DataFrame:
    """Total distance per inclusive date period; NULL when the period has no distance.

    The periods are parameters, so each calendar day is labelled with the
    periods it falls in by plain expressions; the fact joins that small
    labelled calendar on its date key (an equi-join, broadcast), and the
    totals are joined back to the periods so an empty period still appears.
    """
    periods = periods or DEFAULT_PERIODS
    spark = star.fact.sparkSession
    labels = F.array(*[F.when(F.col("date").between(F.lit(lo), F.lit(hi)), F.lit(lo)) for lo, hi in periods])
    days = (star.dim_date.select("date_sk", F.explode(labels).alias("period_start"))
            .where(F.col("period_start").isNotNull()))
    totals = (star.fact.join(lookup(days, known_small=True), "date_sk")
              .groupBy("period_start").agg(F.sum("distance").alias("total_distance")))
    p = spark.createDataFrame(periods, "period_start date, period_end date")
    return (p.join(totals, "period_start", "left")
            .select("period_start", "period_end", "total_distance").orderBy("period_start"))


def rides_by_weather(star: Star) -> DataFrame:
    """Facts per known weather type (keys 1-3)."""
    counts = (star.fact.where(F.col("weather_sk").isin(KNOWN_WEATHER))
              .groupBy("weather_sk").agg(F.count(F.lit(1)).alias("rides")))
    return (counts.join(F.broadcast(star.dim_weather.select("weather_sk", "weather_type")), "weather_sk")
            .select("weather_sk", "weather_type", "rides").orderBy("weather_sk"))


def busiest_month_by_zipcode(star: Star) -> DataFrame:
    """Per start zipcode, the month name with most facts (ties: first month name alphabetically)."""
    facts = with_start_station(star.fact.join(_dates(star, "month_name"), "date_sk"), star.dim_locks, "station_zipcode")
    counts = (facts.groupBy("station_zipcode", "month_name").agg(F.count(F.lit(1)).alias("rides")))
    return (top_one_per_group(counts, ["station_zipcode"], [F.desc("rides"), F.asc("month_name")])
            .select("station_zipcode", "month_name", "rides").orderBy("station_zipcode"))


def rides_by_residence_city(star: Star) -> DataFrame:
    """Facts per city taken from the loaded client version's address, busiest first."""
    clients = star.dim_clients.select("client_sk", residence_city(F.col("address")).alias("city"))
    # Aggregate per client version first: the join to the client dimension then ships one row per version.
    per_client = star.fact.groupBy("client_sk").agg(F.count(F.lit(1)).alias("n"))
    return (per_client.join(clients, "client_sk")
            .groupBy("city").agg(F.sum("n").cast("bigint").alias("rides"))
            .orderBy(F.desc("rides"), F.asc_nulls_first("city")))


def lock_usage(star: Star) -> DataFrame:
    """Per lock, twice the facts starting or ending there (a same-lock ride counts once).

    The ``start = lock OR end = lock`` join would be a nested loop; instead each
    fact emits its distinct lock keys and the counts are joined to the locks.
    """
    touched = (star.fact.select(F.explode(F.array_distinct(F.array("start_lock_sk", "end_lock_sk"))).alias("lock_sk"))
               .groupBy("lock_sk").agg(F.count(F.lit(1)).alias("n")))
    locks = star.dim_locks.where(F.col("lockid").isNotNull()).select("lock_sk", "lockid", "station_address")
    return (touched.join(locks, "lock_sk")
            .select("lockid", "station_address", (F.col("n") * 2).alias("usage_count"))
            .orderBy(F.desc("usage_count"), "lockid"))


def cancellation_effect(star: Star, closed_only: bool = False) -> DataFrame:
    """Per start address: facts on or before versus after the end of the client version they were loaded with."""
    clients = star.dim_clients.select("client_sk", "scd_end", "scd_active")
    if closed_only:
        clients = clients.where(~F.col("scd_active"))
    df = (with_start_station(star.fact.join(_dates(star, "date"), "date_sk"), star.dim_locks, "station_address")
          .where(F.col("station_address").isNotNull() & (F.col("station_address") != NO_LOCATION))
          .join(clients.where(F.col("scd_end").isNotNull()), "client_sk"))
    # ride_sk is the fact's key, so counting rows is counting distinct rides.
    out = df.groupBy("station_address").agg(
        F.count_if(F.col("date") <= F.col("scd_end")).alias("rides_before_end"),
        F.count_if(F.col("date") > F.col("scd_end")).alias("rides_after_end"))
    return (out.withColumn("effect_on_station", F.col("rides_after_end") - F.col("rides_before_end"))
            .orderBy(F.desc("effect_on_station"), F.desc("rides_after_end"), "station_address"))


def rides_by_season_day(star: Star) -> DataFrame:
    """Facts per month and day of month, all years pooled, labelled with the season."""
    return (star.fact.join(_dates(star, "month", "day_of_month"), "date_sk")
            .groupBy("month", "day_of_month").agg(F.count(F.lit(1)).alias("ride_count"))
            .select("month", "day_of_month", season(F.col("month")).alias("season"), "ride_count")
            .orderBy("season", F.desc("ride_count"), "month", "day_of_month"))


def round_trip_share(star: Star) -> DataFrame:
    """Per weekday: facts, facts ending at their start lock, and that share in percent."""
    # Start locks are never the no-lock row, so a ride without an end lock never counts.
    same = (F.col("start_lock_sk") == F.col("end_lock_sk"))
    df = star.fact.join(_dates(star, "weekday"), "date_sk")
    out = df.groupBy("weekday").agg(F.count(F.lit(1)).alias("total_rides"),
                                    F.count_if(same).alias("same_location_rides"))
    return (out.withColumn("same_location_percentage",
                           F.col("same_location_rides").cast("double") * 100.0 / F.col("total_rides"))
            .orderBy(F.desc("same_location_percentage"), "weekday"))


def facts_by_weather_zipcode(star: Star, weather_sk: int, zipcode: str) -> DataFrame:
    """Facts of one weather key whose start lock lies in a zipcode, with their date and measures."""
    locks = star.dim_locks.where(F.col("station_zipcode") == zipcode).select(
        F.col("lock_sk").alias("start_lock_sk"), F.col("lockid").alias("start_lockid"))
    ends = star.dim_locks.select(F.col("lock_sk").alias("end_lock_sk"), F.col("lockid").alias("end_lockid"))
    return (star.fact.where(F.col("weather_sk") == weather_sk)
            .join(lookup(locks), "start_lock_sk")
            .join(_dates(star, F.col("date").alias("ride_date")), "date_sk")
            .join(lookup(ends), "end_lock_sk")
            .select("ride_sk", "ride_date", "weather_sk", "start_lockid", "end_lockid",
                    F.expr("cast(cast(duration as interval second) as bigint)").alias("duration_seconds"),
                    F.col("distance").alias("distance_km"))
            .orderBy("ride_sk"))


def client_history(dim_clients: DataFrame, clientid: int, active_only: bool = False) -> DataFrame:
    """All versions of one client (or only its active ones)."""
    df = dim_clients.where(F.col("clientid") == clientid)
    if active_only:
        df = df.where(F.col("scd_active"))
    return df.select("clientid", "subscription_type", "scd_version", "address", "country_code", "scd_start",
                     "scd_end", "scd_active").orderBy(F.asc_nulls_last("subscription_type"), "scd_version")


def client_update_in_place(dim_clients: DataFrame, clientid: int, values: dict) -> DataFrame:
    """Overwrite columns of a client's active rows without a new version (a manual correction)."""
    hit = (F.col("clientid") == clientid) & F.col("scd_active")
    out = dim_clients
    for col, value in values.items():
        out = out.withColumn(col, F.when(hit, F.lit(value)).otherwise(F.col(col)))
    return out


def rides_from_zipcode_on_day(rides: DataFrame, locks: DataFrame, stations: DataFrame, zipcode: str,
                              day: dt.date) -> DataFrame:
    """Source rides starting on ``day`` at a lock whose station's stored zipcode equals ``zipcode``."""
    st = stations.where(F.col("zipcode") == zipcode).select("stationid")
    lk = locks.join(st, "stationid", "left_semi").select(F.col("lockid").alias("startlockid"))
    lo = F.lit(day.isoformat()).cast("date").cast("timestamp_ntz")
    hi = F.lit((day + dt.timedelta(days=1)).isoformat()).cast("date").cast("timestamp_ntz")
    return (rides.where((F.col("starttime") >= lo) & (F.col("starttime") < hi))
            .join(lookup(lk), "startlockid", "left_semi")
            .select("rideid", "starttime", "endtime", "startlockid", "endlockid", "subscriptionid", "vehicleid")
            .orderBy("starttime", "rideid"))


def station_zipcodes(stations: DataFrame) -> DataFrame:
    return stations.select("zipcode").distinct().orderBy("zipcode")


def client_version_changes_by_month(dim_clients: DataFrame) -> DataFrame:
    """Per calendar month: client versions opened (version 2 and later, by start) and closed (by end).

    A monitor of the address-change feed: a month with many closed versions
    but few opened ones, or a sudden peak, points at a feed problem. One row
    per month (``yyyy-MM``) with any opened or closed version; ``clients_changed``
    counts distinct clients with a version opened that month.
    """
    opened = (dim_clients.where(F.col("scd_version") > 1)
              .select(F.date_format("scd_start", "yyyy-MM").alias("month"), "clientid",
                      F.lit(1).alias("o"), F.lit(0).alias("c")))
    closed = (dim_clients.where(~F.col("scd_active") & F.col("scd_end").isNotNull())
              .select(F.date_format("scd_end", "yyyy-MM").alias("month"), F.lit(None).cast("bigint").alias("clientid"),
                      F.lit(0).alias("o"), F.lit(1).alias("c")))
    return (opened.unionByName(closed).groupBy("month")
            .agg(F.sum("o").cast("bigint").alias("versions_opened"), F.sum("c").cast("bigint").alias("versions_closed"),
                 F.count_distinct("clientid").alias("clients_changed"))
            .orderBy("month"))


def load_option_impact(star: Star, reversed_rides: DataFrame) -> DataFrame:
    """Per month, what two options of the fact load would change.

    ``reversed_rides`` (``starttime``) would be facts if reversed times were
    accepted. The distance of a fact with a lock at (0, 0), the stand-in for
    missing coordinates, isn't measured but made up.
    """
    at_origin = (point_lat(F.col("station_coordinates")) == 0) & (point_lon(F.col("station_coordinates")) == 0)
    start, end = (_locks(star, side, F.coalesce(at_origin, F.lit(False)).alias(f"_{side}")) for side in ("start", "end"))
    facts = (star.fact.join(_dates(star, "date"), "date_sk").join(start, "start_lock_sk").join(end, "end_lock_sk")
             .select(month_label(F.col("date")).alias("month"), "distance", (F.col("_start") | F.col("_end")).alias("_origin"),
                     F.lit(1).alias("_fact")))
    rows = facts.unionByName(reversed_rides.select(month_label(F.col("starttime")).alias("month")),
                             allowMissingColumns=True)
    total = lambda km: F.coalesce(F.sum(km), F.lit(0)).cast("decimal(20,2)")
    return rows.groupBy("month").agg(
        F.count("_fact").alias("facts"), total(F.col("distance")).alias("distance_km"),
        F.count_if("_origin").alias("placeholder_facts"),
        total(F.when(~F.col("_origin"), F.col("distance"))).alias("measured_km"),
        F.count_if(F.col("_fact").isNull()).alias("reversed_rides"))
