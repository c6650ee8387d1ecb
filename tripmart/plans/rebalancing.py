"""Which bikes to carry between the stations of a district to undo a day's imbalance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.text import strip_ws
from tripmart.operators.joins import lookup


def rebalancing_moves(flow: DataFrame, stations: DataFrame) -> DataFrame:
    """``day, from_stationid, to_stationid, bikes``, from ``flow`` (``stationid, day, net``).

    In each district surplus and missing bikes stand in two lines, the station
    with most of them first, then the smaller id; the nth surplus bike goes to
    the nth missing one. Both lines are cut where either changes station. Each
    piece then lies in one station of each line, so stations are never paired
    one by one. Districts are equal whatever their case and outer white space;
    stations without one take no part.
    """
    district = F.lower(strip_ws(F.col("district")))
    known = stations.select("stationid", district.alias("district")).where("district != ''")
    line = ["day", "district", "surplus"]
    order = Window.partitionBy(*line).orderBy(F.desc("bikes"), "stationid")
    ends = (flow.where("net != 0").join(lookup(known), "stationid")
            .select("day", "district", (F.col("net") > 0).alias("surplus"), F.abs("net").alias("bikes"), "stationid")
            .withColumn("end", F.sum("bikes").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    along = Window.partitionBy("day", "district").orderBy("end", "surplus")
    onwards = along.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    station = lambda surplus: F.first(F.when(F.col("surplus") == surplus, F.col("stationid")), ignorenulls=True).over(onwards)
    return (ends.select("day", station(True).alias("from_stationid"), station(False).alias("to_stationid"),
                        (F.col("end") - F.lag("end", 1, 0).over(along)).alias("bikes"))
            .where("bikes > 0 and from_stationid is not null and to_stationid is not null"))
