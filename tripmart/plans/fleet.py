"""Fleet sizing: how long and how many bikes ride at once, and rides that contradict each other.

Rides are cut at the borders of hours or days. Time that several rides of a
vehicle cover, and the number of vehicles riding at a moment, then follow
inside each (vehicle, day) or hour, so neither a busy vehicle nor the whole
table has to be sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.calendar import epoch_micros, from_epoch_micros

HOUR = 3_600_000_000
DAY = 24 * HOUR


def vehicle_days(rides: DataFrame, vehicles: DataFrame, service: DataFrame) -> DataFrame:
    """``vehicleid, day``: each vehicle's days in service within the span of ride starts.

    Service lasts from ``inserviceon`` to ``retiredon``, both inclusive; a NULL date sets no limit.
    """
    span = rides.agg(F.to_date(F.min("starttime")).alias("_first"), F.to_date(F.max("starttime")).alias("_last"))
    known = vehicles.select("vehicleid").join(service, "vehicleid", "left").join(F.broadcast(span))
    begin, end = F.greatest("_first", "inserviceon"), F.least("_last", "retiredon")
    return (known.select("vehicleid", begin.alias("_begin"), end.alias("_end")).where("_begin <= _end")
            .select("vehicleid", F.explode(F.sequence("_begin", "_end")).alias("day")))


def riding_time(rides: DataFrame, unit: int) -> DataFrame:
    """``vehicleid, bucket, from, to``: when each vehicle is riding, in disjoint pieces of one ``unit`` each.

    ``from`` and ``to`` are microseconds since 1970, ``bucket`` is the number
    of whole units before them. Rides without both times, in that order, or
    without a vehicle are left out.
    """
    timed = rides.where("vehicleid is not null and starttime < endtime").select(
        "vehicleid", epoch_micros(F.col("starttime")).alias("_s"), epoch_micros(F.col("endtime")).alias("_e"))
    whole = lambda micros: F.floor(micros / F.lit(unit)).cast("bigint")
    pieces = (timed.withColumn("bucket", F.explode(F.sequence(whole(F.col("_s")), whole(F.col("_e") - 1))))
              .select("vehicleid", "bucket", F.greatest("_s", F.col("bucket") * unit).alias("from"),
                      F.least("_e", (F.col("bucket") + 1) * unit).alias("to")))
    earlier = (Window.partitionBy("vehicleid", "bucket").orderBy("from", "to")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (pieces.withColumn("from", F.greatest("from", F.max("to").over(earlier)))
            .where(F.col("from") < F.col("to")))


def vehicle_daily_utilisation(rides: DataFrame, vehicles: DataFrame, service: DataFrame) -> DataFrame:
    """Share of each day in service, from 0 to 1, during which a vehicle is on at least one ride."""
    busy = (riding_time(rides, DAY).groupBy("vehicleid", "bucket").agg(F.sum(F.col("to") - F.col("from")).alias("_t"))
            .select("vehicleid", F.date_from_unix_date(F.col("bucket").cast("int")).alias("day"), "_t"))
    return (vehicle_days(rides, vehicles, service).join(busy, ["vehicleid", "day"], "left")
            .select("vehicleid", "day", (F.coalesce("_t", F.lit(0)) / F.lit(DAY)).alias("utilisation")))


def fleet_peak_demand(rides: DataFrame, vehicles: DataFrame, service: DataFrame) -> DataFrame:
    """Per day of the ride span: most vehicles riding at one moment, the first such moment, vehicles in service."""
    pieces = riding_time(rides, HOUR)
    steps = (pieces.select("bucket", F.inline(F.array(F.struct(F.col("from").alias("at"), F.lit(1).alias("step")),
                                                      F.struct(F.col("to").alias("at"), F.lit(-1).alias("step")))))
             .groupBy("bucket", "at").agg(F.sum("step").alias("step")))
    riding = steps.select("bucket", "at", F.sum("step").over(Window.partitionBy("bucket").orderBy("at")).alias("n"))
    peaks = (riding.where("n > 0").groupBy(F.floor(F.col("bucket") / 24).cast("int").alias("_day"))
             .agg(F.max(F.struct("n", (-F.col("at")).alias("before"))).alias("_p"))
             .select(F.date_from_unix_date("_day").alias("day"), "_p"))
    span = rides.agg(F.to_date(F.min("starttime")).alias("_a"), F.to_date(F.max("starttime")).alias("_b"))
    days = span.select(F.explode(F.sequence("_a", "_b")).alias("day"))
    serving = vehicle_days(rides, vehicles, service).groupBy("day").agg(F.count(F.lit(1)).alias("in_service"))
    return (days.join(peaks, "day", "left").join(serving, "day", "left")
            .select("day", F.coalesce("_p.n", F.lit(0)).cast("bigint").alias("peak_riding"),
                    from_epoch_micros(-F.col("_p.before")).alias("peak_at"),
                    F.coalesce("in_service", F.lit(0)).alias("in_service")))


def overlapping_vehicle_rides(rides: DataFrame) -> DataFrame:
    """Pairs of rides of one vehicle that share time; ``rideid`` is the one that starts first, then the lower id.

    A pair is met on the day the later ride starts, among the vehicle's rides of that day.
    """
    timed = rides.where("vehicleid is not null and starttime < endtime").select(
        "vehicleid", "rideid", "starttime", "endtime")
    first = timed.withColumn("_day", F.explode(F.sequence(F.to_date("starttime"), F.to_date("endtime"))))
    later = timed.select("vehicleid", F.col("rideid").alias("other_rideid"), F.col("starttime").alias("overlap_start"),
                         F.col("endtime").alias("_end"), F.to_date("starttime").alias("_day"))
    order = F.struct("starttime", "rideid") < F.struct(F.col("overlap_start"), F.col("other_rideid"))
    return (first.join(later, ["vehicleid", "_day"]).where(order & (F.col("overlap_start") < F.col("endtime")))
            .select("rideid", "other_rideid", "vehicleid", "overlap_start",
                    F.least("endtime", "_end").alias("overlap_end")))
