"""Rider, vehicle and station analytics over the source rides.

Rides are attributed to riders through their subscription and to stations
through their locks. Lock and station tables are lookups; everything that
scales with rides is a partially aggregated ``groupBy``. Per-entity sequences
(sessions, vehicle chains) use windows partitioned by the entity and ordered
by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.calendar import day_of_week_monday0, duration_seconds, month_label, weekday_name
from tripmart.functions.text import default_if_blank, strip_ws, title_case
from tripmart.operators.joins import lookup
from tripmart.operators.ranking import nearest_rank_percentiles
from tripmart.operators.sequences import next_in_sequence, session_starts

SESSION_GAP_SECONDS = 30 * 60


def _valid(df: DataFrame) -> DataFrame:
    """Rides with both times and start not after end."""
    return df.where(F.col("starttime").isNotNull() & F.col("endtime").isNotNull()
                    & (F.col("starttime") <= F.col("endtime")))


def rides_with_rider(rides: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Rides matched to their subscription, with the subscription's rider and type."""
    return rides.join(subscriptions.select("subscriptionid", "userid", "subscriptiontypeid"), "subscriptionid")


def lock_stations(locks: DataFrame) -> DataFrame:
    """lockid -> stationid for locks with a station (a small lookup)."""
    return lookup(locks.where(F.col("stationid").isNotNull()).select("lockid", "stationid"))


def rider_activity(rides: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per rider: rides, valid rides, riding seconds over valid rides, first and last start."""
    df = rides_with_rider(rides, subscriptions).where(F.col("userid").isNotNull())
    valid = (F.col("starttime").isNotNull() & F.col("endtime").isNotNull() & (F.col("starttime") <= F.col("endtime")))
    secs = duration_seconds(F.col("starttime"), F.col("endtime"))
    return df.groupBy("userid").agg(
        F.count(F.lit(1)).alias("rides"), F.count_if(valid).alias("valid_rides"),
        F.coalesce(F.sum(F.when(valid, secs)), F.lit(0)).cast("bigint").alias("riding_seconds"),
        F.min("starttime").alias("first_start"), F.max("starttime").alias("last_start"))


def rider_sessions(rides: DataFrame, subscriptions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of consecutive ride starts of a rider no more than ``gap_seconds`` apart.

    Sessions are found per rider and day and stitched across days, so a
    rider with a large share of all rides does not end up in one task.
    """
    df = (rides_with_rider(rides, subscriptions).where(F.col("userid").isNotNull() & F.col("starttime").isNotNull())
          .select("userid", "starttime"))
    # Equal start times are collapsed first: they always share a session.
    starts = df.groupBy("userid", "starttime").agg(F.count(F.lit(1)).alias("n"))
    sessions = session_starts(starts, "userid", "starttime", gap_seconds)
    return (sessions.groupBy("userid", "session_start")
            .agg(F.max("starttime").alias("session_last_start"), F.sum("n").cast("bigint").alias("rides"))
            .select("userid", "session_start", "session_last_start", "rides"))


def rider_cohort_retention(rides: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Riders per first-ride month and months since it, with the cohort's size."""
    df = (rides_with_rider(rides, subscriptions).where(F.col("userid").isNotNull() & F.col("starttime").isNotNull())
          .select("userid", F.trunc("starttime", "month").alias("m")).distinct())
    first = df.groupBy("userid").agg(F.min("m").alias("cohort"))
    active = df.join(first, "userid").select(
        "userid", "cohort", F.months_between("m", "cohort").cast("int").alias("months_since"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (active.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active_riders"))
            .join(sizes, "cohort")
            .select(month_label(F.col("cohort")).alias("cohort_month"), "months_since", "cohort_size", "active_riders"))


def station_daily_flow(rides: DataFrame, locks: DataFrame) -> DataFrame:
    """Departures, arrivals and net arrivals per station and day."""
    ls = lock_stations(locks)
    dep = (rides.where(F.col("starttime").isNotNull())
           .join(ls, rides.startlockid == ls.lockid)
           .select("stationid", F.to_date("starttime").alias("day"), F.lit(1).alias("d"), F.lit(0).alias("a")))
    arr = (rides.where(F.col("endtime").isNotNull())
           .join(ls, rides.endlockid == ls.lockid)
           .select("stationid", F.to_date("endtime").alias("day"), F.lit(0).alias("d"), F.lit(1).alias("a")))
    return (dep.unionByName(arr).groupBy("stationid", "day")
            .agg(F.sum("d").cast("bigint").alias("departures"), F.sum("a").cast("bigint").alias("arrivals"))
            .withColumn("net", F.col("arrivals") - F.col("departures")))


def vehicle_monthly_usage(rides: DataFrame) -> DataFrame:
    """Rides and riding seconds per vehicle and start month."""
    valid = (F.col("endtime").isNotNull() & (F.col("starttime") <= F.col("endtime")))
    secs = duration_seconds(F.col("starttime"), F.col("endtime"))
    return (rides.where(F.col("vehicleid").isNotNull() & F.col("starttime").isNotNull())
            .groupBy("vehicleid", month_label(F.col("starttime")).alias("month"))
            .agg(F.count(F.lit(1)).alias("rides"),
                 F.coalesce(F.sum(F.when(valid, secs)), F.lit(0)).cast("bigint").alias("riding_seconds")))


def hourly_departures_by_district(rides: DataFrame, locks: DataFrame, stations: DataFrame) -> DataFrame:
    """Departures and distinct days per cleansed station district and start hour."""
    district = title_case(strip_ws(default_if_blank(F.col("district"), "Onbekend")))
    lk = lookup(locks.where(F.col("stationid").isNotNull())
                .join(stations.select("stationid", district.alias("district")), "stationid")
                .select(F.col("lockid").alias("startlockid"), "district"))
    return (rides.where(F.col("starttime").isNotNull()).join(lk, "startlockid")
            .groupBy("district", F.hour("starttime").alias("hour"))
            .agg(F.count(F.lit(1)).alias("rides"), F.count_distinct(F.to_date("starttime")).alias("days")))


def duration_percentiles_by_weekday(rides: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile, and the maximum, of valid ride seconds per weekday."""
    df = _valid(rides).select(weekday_name(F.col("starttime")).alias("weekday"),
                              duration_seconds(F.col("starttime"), F.col("endtime")).alias("secs"))
    pct = nearest_rank_percentiles(df, ["weekday"], "secs", {"median_seconds": 0.5, "p90_seconds": 0.9}, "rides")
    mx = df.groupBy("weekday").agg(F.max("secs").alias("max_seconds"))
    return pct.join(mx, "weekday").select("weekday", "rides", "median_seconds", "p90_seconds", "max_seconds")


def unfinished_rides(rides: DataFrame, locks: DataFrame) -> DataFrame:
    """Rides with a problem, named by the first that applies."""
    known = lookup(locks.where(F.col("lockid").isNotNull()).select("lockid").distinct())
    s = known.select(F.col("lockid").alias("_s"), F.lit(True).alias("_s_ok"))
    e = known.select(F.col("lockid").alias("_e"), F.lit(True).alias("_e_ok"))
    df = rides.join(s, rides.startlockid == s._s, "left").join(e, rides.endlockid == e._e, "left")
    problem = (F.when(F.col("endtime").isNull(), "no_end_time")
               .when(F.col("starttime") > F.col("endtime"), "reversed")
               .when(F.col("endlockid").isNull(), "no_end_lock")
               .when(F.col("_e_ok").isNull(), "unknown_end_lock")
               .when(F.col("startlockid").isNull(), "no_start_lock")
               .when(F.col("_s_ok").isNull(), "unknown_start_lock"))
    return (df.select("rideid", "starttime", "vehicleid", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def rides_by_subscription_type_month(rides: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Rides and distinct riders per subscription type and start month."""
    return (rides_with_rider(rides, subscriptions)
            .groupBy("subscriptiontypeid", month_label(F.col("starttime")).alias("month"))
            .agg(F.count(F.lit(1)).alias("rides"), F.count_distinct("userid").alias("riders")))


def weather_demand_by_zipcode(rides_weather: DataFrame) -> DataFrame:
    """Rides and mean valid duration per start zipcode and weather key."""
    ok = F.col("starttime") <= F.col("endtime")
    secs = duration_seconds(F.col("starttime"), F.col("endtime"))
    return (rides_weather.groupBy("start_zipcode", "weather_sk")
            .agg(F.count(F.lit(1)).alias("rides"), F.avg(F.when(ok, secs)).alias("mean_duration_seconds")))


def station_od_matrix(rides: DataFrame, locks: DataFrame) -> DataFrame:
    """Rides and nearest-rank median valid duration per ordered (start, end) station pair."""
    ls = lock_stations(locks)
    s = ls.select(F.col("lockid").alias("startlockid"), F.col("stationid").alias("start_stationid"))
    e = ls.select(F.col("lockid").alias("endlockid"), F.col("stationid").alias("end_stationid"))
    df = rides.join(s, "startlockid").join(e, "endlockid")
    ok = F.col("starttime").isNotNull() & F.col("endtime").isNotNull() & (F.col("starttime") <= F.col("endtime"))
    df = df.select("start_stationid", "end_stationid",
                   F.when(ok, duration_seconds(F.col("starttime"), F.col("endtime"))).alias("secs"))
    pairs = ["start_stationid", "end_stationid"]
    counts = df.groupBy(*pairs).agg(F.count(F.lit(1)).alias("rides"))
    med = nearest_rank_percentiles(df, pairs, "secs", {"median_seconds": 0.5})
    return counts.join(med, pairs, "left").select(*pairs, "rides", "median_seconds")


def vehicles_due_maintenance(rides: DataFrame, vehicles: DataFrame, min_rides: int = 50) -> DataFrame:
    """Vehicles with at least ``min_rides`` rides started after their last maintenance."""
    per = rides.where(F.col("vehicleid").isNotNull()).select("vehicleid", "starttime")
    v = vehicles.select("vehicleid", "lastmaintenanceon")
    since = (per.join(v, "vehicleid")
             .where(F.col("lastmaintenanceon").isNull() | (F.col("starttime") > F.col("lastmaintenanceon")))
             .groupBy("vehicleid", "lastmaintenanceon").agg(F.count(F.lit(1)).alias("rides_since")))
    return since.where(F.col("rides_since") >= min_rides)


def rides_by_weekday_hour(rides: DataFrame) -> DataFrame:
    """Ride starts per day of week and hour, and their mean per calendar day of that weekday."""
    df = rides.where(F.col("starttime").isNotNull())
    counts = df.groupBy(day_of_week_monday0(F.col("starttime")).alias("day_of_week"),
                        F.hour("starttime").alias("hour")).agg(F.count(F.lit(1)).alias("rides"))
    days = (df.agg(F.min(F.to_date("starttime")).alias("lo"), F.max(F.to_date("starttime")).alias("hi"))
            .select(F.explode(F.sequence("lo", "hi")).alias("d"))
            .groupBy(day_of_week_monday0(F.col("d")).alias("day_of_week")).agg(F.count(F.lit(1)).alias("ndays")))
    return (counts.join(F.broadcast(days), "day_of_week")
            .select(F.col("day_of_week").cast("int"), F.col("hour").cast("int"), "rides",
                    (F.col("rides") / F.col("ndays")).cast("double").alias("mean_rides_per_day")))


def layout_distribution(rides: DataFrame) -> DataFrame:
    """Rows, key bounds and share of all rows per start month (the storage range of a time layout)."""
    per = rides.groupBy(month_label(F.col("starttime")).alias("start_month")).agg(
        F.count(F.lit(1)).alias("rides"), F.min("rideid").alias("min_rideid"), F.max("rideid").alias("max_rideid"))
    # One row per month: the grand total is a window over that small table.
    total = F.sum("rides").over(Window.partitionBy())
    return per.select("start_month", "rides", "min_rideid", "max_rideid",
                      (F.col("rides") / total).cast("double").alias("share"))


def vehicle_trajectory_chains(rides: DataFrame, locks: DataFrame) -> DataFrame:
    """Consecutive rides of each vehicle and whether it moved between them without a recorded ride.

    The next ride is found per vehicle and start day and stitched across
    days, so a heavily used vehicle is spread over many tasks.
    """
    ls = lock_stations(locks)
    s = ls.select(F.col("lockid").alias("startlockid"), F.col("stationid").alias("start_station"))
    e = ls.select(F.col("lockid").alias("endlockid"), F.col("stationid").alias("end_station"))
    df = (rides.where(F.col("vehicleid").isNotNull())
          .select("vehicleid", "rideid", "starttime", "startlockid", "endlockid")
          .join(s, "startlockid", "left").join(e, "endlockid", "left"))
    nxt = next_in_sequence(df, "vehicleid", [F.asc_nulls_last("starttime"), F.col("rideid")],
                           F.to_date("starttime"), ["rideid", "start_station"])
    return (nxt.where(F.col("next_rideid").isNotNull())
            .select("vehicleid", "rideid", "next_rideid",
                    (F.col("next_start_station") != F.col("end_station")).alias("gap")))
