"""The incremental ride fact load.

One lazy plan takes the candidate rides through every lookup the fact needs
(calendar, weather, client version, locks) as left joins, measures duration
and distance, and names the first reason a ride cannot be loaded. Loaded rows
and rejected rows are the two halves of that one plan, so facts plus rejects
always equal the candidates.

Join strategy: subscriptions, client versions and already loaded facts grow
with the data. Rides that are loaded already leave first. Client versions are
attached to the subscriptions of their rider, so the other rides are shuffled
once, by subscription, for both the extract and the version match, while they
hold nothing but their own six columns. Locks, weather reports, the calendar
and the weather types are lookups that follow without a shuffle of the rides,
unless a lookup is too large to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.calendar import duration_seconds
from tripmart.functions.geo import haversine_km, point_lat, point_lon
from tripmart.operators.joins import counted_lookup, join_counted, lookup
from tripmart.operators.nearest import nearest_place
from tripmart.sources.weather import UNKNOWN_WEATHER_SK

FACT_COLUMNS = ["ride_sk", "date_sk", "weather_sk", "client_sk", "start_lock_sk", "end_lock_sk", "duration",
                "distance"]


def start_zipcodes(locks: DataFrame, stations: DataFrame) -> DataFrame:
    """``startlockid, start_zipcode``: the stored zipcode of every lock at a known station."""
    return (locks.where(F.col("stationid").isNotNull())
            .join(stations.select("stationid", F.col("zipcode").alias("start_zipcode")), "stationid")
            .select(F.col("lockid").alias("startlockid"), "start_zipcode"))


def ride_extract(rides: DataFrame, locks: DataFrame, stations: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Rides the fact load considers: both times set, a start lock at a known station, a known subscription.

    Adds the start station's stored zipcode and the subscription's rider.
    Reversed times and unknown end locks are kept here.
    """
    return (rides.where(F.col("starttime").isNotNull() & F.col("endtime").isNotNull())
            .join(lookup(start_zipcodes(locks, stations)), "startlockid")
            .join(subscriptions.select("subscriptionid", "userid"), "subscriptionid")
            .select("rideid", "starttime", "endtime", "startlockid", "endlockid", "start_zipcode", "userid"))


def ride_weather(extract: DataFrame, classified: DataFrame, reports: int | None = None) -> DataFrame:
    """Weather key of each ride's start zipcode, date and hour; 4 (unknown) without a report.

    ``reports`` is the number of reports, if it is at hand.
    """
    rep = classified.select(F.col("zipcode").alias("_z"), F.col("report_date").alias("_d"),
                            F.col("report_hour").alias("_h"), F.col("weather_sk").alias("_wsk"))
    rep = lookup(rep) if reports is None else counted_lookup(rep, reports)
    cond = ((extract.start_zipcode == rep._z) & (F.to_date(extract.starttime) == rep._d)
            & (F.hour(extract.starttime) == rep._h))
    return (extract.join(rep, cond, "left")
            .withColumn("weather_sk", F.coalesce(F.col("_wsk"), F.lit(UNKNOWN_WEATHER_SK)).cast("bigint"))
            .drop("_z", "_d", "_h", "_wsk"))


def ride_weather_nearest(extract: DataFrame, classified: DataFrame, positions: DataFrame,
                         places: DataFrame) -> DataFrame:
    """``rideid, weather_sk, report_zipcode, distance_km``: like ``ride_weather``, but never without a report if one exists.

    A ride whose zipcode has no report for its hour takes the hour's nearest
    one. ``positions`` has each start lock's ``lat, lon``, ``places`` those of
    each report (``zipcode, report_date, report_hour``). The search runs once
    for each place and hour that rides need, not for each ride.
    """
    hour = ["report_date", "report_hour"]
    rides = (extract.join(lookup(positions), "startlockid", "left")
             .select("rideid", "start_zipcode", F.to_date("starttime").alias(hour[0]), F.hour("starttime").alias(hour[1]),
                     "lat", "lon"))
    reports = classified.select(F.col("zipcode").alias("start_zipcode"), *hour, "weather_sk")
    matched = rides.join(reports, ["start_zipcode", *hour], "left")
    own = matched.where("weather_sk is not null").select(
        "rideid", "weather_sk", F.col("start_zipcode").alias("report_zipcode"), F.lit(0.0).alias("distance_km"))
    without = matched.where("weather_sk is null").select("rideid", *hour, "lat", "lon")
    near = nearest_place(without.select(*hour, "lat", "lon").distinct(),
                         places.select(*hour, F.col("zipcode").alias("report_zipcode"), "lat", "lon"), hour, "report_zipcode")
    near = near.join(reports.withColumnRenamed("start_zipcode", "report_zipcode"), ["report_zipcode", *hour])
    filled = without.join(near, [*hour, "lat", "lon"], "left").select(
        "rideid", F.coalesce("weather_sk", F.lit(UNKNOWN_WEATHER_SK)).cast("bigint").alias("weather_sk"),
        "report_zipcode", "distance_km")
    return own.unionByName(filled)


def client_periods(clients: DataFrame) -> DataFrame:
    """``userid, periods``: each rider's validity ranges, each with the version that wins in it.

    Of versions with the same range only the lowest, then the lowest
    subscription type text, can win. So a rider has at most a few ranges per
    calendar day, however many versions there are.
    """
    rank = F.struct("scd_version", F.col("subscription_type").isNull().alias("untyped"), "subscription_type", "client_sk")
    return (clients.groupBy(F.col("clientid").alias("userid"), F.col("scd_start").alias("start"),
                            F.coalesce("scd_end", F.lit("9999-12-31").cast("date")).alias("end"))
            .agg(F.min(rank).alias("version"))
            .groupBy("userid").agg(F.collect_list(F.struct("start", "end", "version")).alias("periods")))


def ride_extract_with_client(rides: DataFrame, start_locks: DataFrame, lock_count: int, subscriptions: DataFrame,
                             clients: DataFrame) -> DataFrame:
    """The ride extract with the client version valid on each ride's date (NULL columns when none is).

    ``start_locks``, about ``lock_count`` rows, has ``start_zipcodes``' columns; what else it has is added to its rides.

    The rider's validity ranges are attached to the subscriptions, so one join
    on the subscription both completes the extract and brings the versions: the
    rides are shuffled once and never multiplied. Nothing downstream relies on
    the join's partitioning, so AQE splits the rides of a heavy subscription.
    Among the versions whose inclusive range holds the ride date (a NULL end is
    open), the lowest version, then the lowest subscription type text, wins.
    """
    at_station = [c for c in start_locks.columns if c not in ("startlockid", "start_lock_sk")]
    riders_of = subscriptions.select("subscriptionid", "userid").join(client_periods(clients), "userid", "left")
    covering = F.filter("periods", lambda p: F.to_date("starttime").between(p["start"], p["end"]))
    extract = (rides.where(F.col("starttime").isNotNull() & F.col("endtime").isNotNull())
               .select("rideid", "starttime", "endtime", "startlockid", "endlockid", "subscriptionid")
               .join(riders_of, "subscriptionid")
               .withColumn("_client", F.array_min(F.transform(covering, lambda p: p["version"])))
               .select("rideid", "starttime", "endtime", "startlockid", "endlockid", "userid",
                       F.col("_client.client_sk").alias("client_sk"), F.col("_client.scd_version").alias("client_version"),
                       F.col("_client.subscription_type").alias("client_type")))
    return join_counted(extract, start_locks, lock_count, "startlockid", at_station)


def ride_client_asof(rides: DataFrame, locks: DataFrame, stations: DataFrame, subscriptions: DataFrame,
                     clients: DataFrame) -> DataFrame:
    """Client version valid on each extracted ride's date: rideid, clientid, scd_version, subscription_type.

    Rides without a covering version are absent.
    """
    return (ride_extract_with_client(rides, start_zipcodes(locks, stations), locks.count(), subscriptions, clients)
            .where(F.col("client_sk").isNotNull())
            .select("rideid", F.col("userid").alias("clientid"), F.col("client_version").alias("scd_version"),
                    F.col("client_type").alias("subscription_type")))


def lock_points(dim_locks: DataFrame, side: str) -> DataFrame:
    """``_<side>_lockid, <side>_lock_sk, _<side>_lat, _<side>_lon``: the locks' coordinates, parsed once a lock."""
    point = F.col("station_coordinates")
    return dim_locks.select(F.col("lockid").alias(f"_{side}_lockid"), F.col("lock_sk").alias(f"{side}_lock_sk"),
                            point_lat(point).alias(f"_{side}_lat"), point_lon(point).alias(f"_{side}_lon"))


def start_locks(locks: DataFrame, stations: DataFrame, dim_locks: DataFrame) -> DataFrame:
    """``start_zipcodes`` with the key and the position that each lock has in the lock dimension."""
    zipcodes, points = start_zipcodes(locks, stations), lock_points(dim_locks, "start")
    return zipcodes.join(points, zipcodes.startlockid == points._start_lockid, "left").drop("_start_lockid")


def assess_candidates(extract: DataFrame, dim_date: DataFrame, dim_weather: DataFrame, classified: DataFrame,
                      dim_locks: DataFrame, keep_reversed: bool = False) -> DataFrame:
    """Every candidate ride with its dimension keys, measures and the first reason it is skipped.

    ``extract`` is ``ride_extract_with_client``'s output with the columns of ``start_locks``.

    ``reason`` is NULL for rides to load; otherwise the first of
    reversed_times, no_date, no_weather, no_client, no_lock.
    ``keep_reversed`` accepts rides that end before they start.
    """
    df = ride_weather(extract.withColumn("duration", F.col("endtime") - F.col("starttime")), classified, classified.count())
    dates = dim_date.select(F.col("date").alias("_date"), "date_sk")
    df = df.join(lookup(dates, known_small=True), F.to_date(df.starttime) == F.col("_date"), "left").drop("_date")
    wt = dim_weather.select(F.col("weather_sk").alias("_wsk_dim"))
    df = df.join(F.broadcast(wt), df.weather_sk == wt._wsk_dim, "left")
    df = join_counted(df, lock_points(dim_locks, "end"), dim_locks.count(), df.endlockid.eqNullSafe(F.col("_end_lockid")),
                      ["_end_lat", "_end_lon"], "left")
    reason = (F.when((F.col("duration") < F.expr("interval '0' second")) & (not keep_reversed), "reversed_times")
              .when(F.col("date_sk").isNull(), "no_date")
              .when(F.col("_wsk_dim").isNull(), "no_weather")
              .when(F.col("client_sk").isNull(), "no_client")
              .when(F.col("end_lock_sk").isNull() | F.col("start_lock_sk").isNull(), "no_lock"))
    return df.select(
        "rideid", "starttime", "endtime", "startlockid", "endlockid", "userid", "date_sk", "weather_sk",
        "client_sk", "client_version", "start_lock_sk", "end_lock_sk",
        "duration",
        duration_seconds(F.col("starttime"), F.col("endtime")).alias("duration_seconds"),
        haversine_km(*[F.col(f"_{c}") for c in ("start_lat", "start_lon", "end_lat", "end_lon")])
        .cast("decimal(10,2)").alias("distance"),
        reason.alias("reason"))


def fact_rows(assessed: DataFrame) -> DataFrame:
    """The star schema's fact columns of the rides to load."""
    return assessed.where(F.col("reason").isNull()).select(
        F.col("rideid").alias("ride_sk"), "date_sk", "weather_sk", "client_sk", "start_lock_sk", "end_lock_sk",
        "duration", "distance")


def reject_rows(assessed: DataFrame) -> DataFrame:
    return assessed.where(F.col("reason").isNotNull()).select("rideid", "reason")


def fact_with_natural_keys(fact: DataFrame, dim_date: DataFrame, dim_clients: DataFrame | None,
                           dim_locks: DataFrame) -> DataFrame:
    """The fact with natural keys: ride date, client and version, lock ids, seconds and km."""
    dates = lookup(dim_date.select("date_sk", F.col("date").alias("ride_date")), known_small=True)
    n = dim_locks.count()
    df = fact.join(dates, "date_sk")
    for side in ("start", "end"):
        locks = dim_locks.select(F.col("lock_sk").alias(f"{side}_lock_sk"), F.col("lockid").alias(f"{side}_lockid"))
        df = df.join(counted_lookup(locks, n), f"{side}_lock_sk")
    cols = ["ride_sk", "ride_date", "weather_sk"]
    if dim_clients is not None:
        cl = dim_clients.select("client_sk", "clientid", F.col("scd_version").alias("client_version"))
        df = df.join(cl, "client_sk")
        cols += ["clientid", "client_version"]
    return df.select(*cols, "start_lockid", "end_lockid",
                     F.expr("cast(cast(duration as interval second) as bigint)").alias("duration_seconds"),
                     F.col("distance").alias("distance_km"))
