"""Trips as open data: each published row stands for at least a given number of riders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.calendar import month_label
from tripmart.operators.joins import lookup

LEAST_RIDERS = 5


def open_trips(rides: DataFrame, locks: DataFrame, dim_locks: DataFrame, subscriptions: DataFrame,
               least_riders: int = LEAST_RIDERS) -> tuple[DataFrame, DataFrame]:
    """The publishable rows (``level, month, origin, destination, rides, riders``), and how many ``rides`` are ``withheld``.

    Rides with a start and a rider are grouped by month and both stations;
    those of groups with too few riders by month and both districts; what is
    left then by month. Rides are first added up by rider and group, so the
    levels work on far fewer rows, and a busy station never meets in one task.
    """
    places = (dim_locks.where("lockid is not null").select("lockid", F.col("station_district").alias("district"))
              .join(locks.select("lockid", F.col("stationid").cast("string").alias("station")), "lockid", "full"))
    side = lambda name: lookup(places.select(F.col("lockid").alias(f"{name}lockid"), F.struct(
        F.col("station").alias("level1"), F.col("district").alias("level2")).alias(name)))
    left = (rides.where("starttime is not null").join(subscriptions.select("subscriptionid", "userid"), "subscriptionid")
            .where("userid is not null")
            .join(side("start"), "startlockid", "left").join(side("end"), "endlockid", "left")
            .groupBy(month_label(F.col("starttime")).alias("month"), "start", "end", "userid")
            .agg(F.count(F.lit(1)).alias("rides")).checkpoint())
    published = None
    for level in (1, 2, 3):
        origin, destination = _ends(level)
        groups = (left.select("month", origin.alias("origin"), destination.alias("destination"), "userid", "rides")
                  .where(F.lit(level == 3) | (F.col("origin").isNotNull() & F.col("destination").isNotNull()))
                  .groupBy("month", "origin", "destination", "userid").agg(F.sum("rides").alias("rides"))
                  .groupBy("month", "origin", "destination")
                  .agg(F.sum("rides").alias("rides"), F.count(F.lit(1)).alias("riders"))
                  .where(F.col("riders") >= least_riders)
                  .select(F.lit(level).alias("level"), "month", "origin", "destination", "rides", "riders").checkpoint())
        done = groups.select(F.col("month").alias("_m"), F.col("origin").alias("_o"), F.col("destination").alias("_d"))
        same = F.col("month") == F.col("_m")
        if level < 3:
            same = same & (origin == F.col("_o")) & (destination == F.col("_d"))
        left = left.join(done, same, "left_anti")
        published = groups if published is None else published.unionByName(groups)
    return published, left.agg(F.coalesce(F.sum("rides"), F.lit(0)).cast("bigint").alias("withheld"))


def _ends(level: int) -> tuple[Column, Column]:
    if level == 3:
        return F.lit(None).cast("string"), F.lit(None).cast("string")
    return F.col(f"start.level{level}"), F.col(f"end.level{level}")
