"""Docking slots over time: how many are occupied and how many are free.

A lock's state only changes at its own rides. Each lock is reduced to its last
event per hour, then to the hours in which its state changed; a station's
counts are running sums of those changes, so locks are never multiplied by
hours and a busy lock costs one row per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.calendar import epoch_micros, from_epoch_micros
from tripmart.operators.joins import lookup
from tripmart.plans.fleet import HOUR


def last_dock_events(rides: DataFrame) -> DataFrame:
    """``lockid, hour, occupied``: whether the last event of a lock in an hour was an arrival (1) or a departure (0).

    ``hour`` counts from 1970. At equal times the arrival counts as the later event.
    """
    event = lambda lock, time, arrival: F.struct(F.col(lock).alias("lockid"), epoch_micros(F.col(time)).alias("at"),
                                                 F.lit(arrival).alias("arrival"))
    events = rides.select(F.inline(F.array(event("startlockid", "starttime", 0), event("endlockid", "endtime", 1))))
    return (events.where("lockid is not null and at is not null")
            .groupBy("lockid", F.floor(F.col("at") / F.lit(HOUR)).cast("bigint").alias("hour"))
            .agg(F.max(F.struct("at", "arrival"))["arrival"].alias("occupied")))


def station_idle_capacity(rides: DataFrame, locks: DataFrame, service: DataFrame) -> DataFrame:
    """``stationid, hour, occupied, free`` for every hour of the ride span in which a station has locks in place.

    A lock is in place from ``installedon`` to ``removedon``, both inclusive;
    a NULL date or a missing service row sets no limit. Rides on other days
    don't move it. A lock is free until its first arrival.
    """
    hour_of = lambda time: F.floor(epoch_micros(time) / F.lit(HOUR)).cast("bigint")
    midnight = lambda day: F.unix_date(day).cast("bigint") * 24
    span = rides.agg(hour_of(F.min("starttime")).alias("_first"), hour_of(F.max("starttime")).alias("_last"))
    placed = (locks.where("stationid is not null").select("lockid", "stationid").join(service, "lockid", "left")
              .join(F.broadcast(span))
              .select("lockid", "stationid", "_first", "_last", midnight(F.col("installedon")).alias("_from"),
                      midnight(F.date_add("removedon", 1)).alias("_until"))
              .where("_first is not null and coalesce(_from, _first) <= _last and coalesce(_until, _last + 1) > _first"
                     " and coalesce(_from < _until, true)"))

    moves = (last_dock_events(rides).join(lookup(placed), "lockid")
             .where("hour <= _last and coalesce(hour >= _from, true) and coalesce(hour < _until, true)")
             .select("lockid", "stationid", "_first", "hour", "occupied"))
    removals = placed.where("_until <= _last").select("lockid", "stationid", "_first", F.col("_until").alias("hour"),
                                                      F.lit(0).alias("occupied"))
    before = F.lag("occupied", 1, 0).over(Window.partitionBy("lockid").orderBy("hour"))
    occupied = (moves.unionByName(removals).withColumn("_occupied", F.col("occupied") - before)
                .select("stationid", F.greatest("hour", "_first").alias("hour"), "_occupied", F.lit(0).alias("_placed")))
    limits = placed.select("stationid", F.inline(F.array(
        F.struct(F.greatest("_first", "_from").alias("hour"), F.lit(0).alias("_occupied"), F.lit(1).alias("_placed")),
        F.struct(F.col("_until").alias("hour"), F.lit(0).alias("_occupied"), F.lit(-1).alias("_placed")))))
    changes = (occupied.unionByName(limits.where("hour is not null")).groupBy("stationid", "hour")
               .agg(F.sum("_occupied").alias("_occupied"), F.sum("_placed").alias("_placed")))

    hours = (placed.groupBy("stationid").agg(F.first("_first").alias("_first"), F.first("_last").alias("_last"))
             .select("stationid", F.explode(F.sequence("_first", "_last")).alias("hour")))
    so_far = Window.partitionBy("stationid").orderBy("hour")
    total = lambda change: F.sum(F.coalesce(change, F.lit(0))).over(so_far)
    return (hours.join(changes, ["stationid", "hour"], "left")
            .select("stationid", "hour", total("_occupied").alias("occupied"), total("_placed").alias("_placed"))
            .where("_placed > 0")
            .select("stationid", from_epoch_micros(F.col("hour") * HOUR).alias("hour"), "occupied",
                    (F.col("_placed") - F.col("occupied")).alias("free")))
