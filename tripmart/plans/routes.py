"""Quickest routes over the station graph, found by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COST = ["seconds", "rides"]


def quickest_routes(trips: DataFrame, start: int, most_rounds: int = 100) -> DataFrame:
    """``stationid, seconds, rides, previous_stationid`` of every station that can be reached from ``start``.

    ``trips`` has ``start_stationid, end_stationid, median_seconds``, none
    negative. Of routes that take equally long the one with fewest rides counts,
    then the smallest previous station. Each round rides on from the stations
    that the last one improved, so rounds are as many as the longest best route
    has rides. Raises ``RuntimeError`` if ``most_rounds`` don't settle them.
    """
    spark = trips.sparkSession
    # Written in the checkpoint folder once, as every round joins them.
    edges = trips.where("median_seconds is not null").select(
        F.col("start_stationid").alias("from"), F.col("end_stationid").alias("stationid"), "median_seconds").checkpoint()
    best = spark.createDataFrame([(start, 0, 0, None, True)],
                                 "stationid bigint, seconds bigint, rides int, previous_stationid bigint, better boolean")
    for _ in range(most_rounds):
        reached = best.where("better").select(F.col("stationid").alias("from"), *COST).join(edges, "from").select(
            "stationid", (F.col("seconds") + F.col("median_seconds")).alias("seconds"),
            (F.col("rides") + 1).alias("rides"), F.col("from").alias("previous_stationid"), F.lit(True).alias("better"))
        route = F.struct(*COST, "previous_stationid")
        known = F.min(F.when(~F.col("better"), F.struct(*COST)))
        best = (best.withColumn("better", F.lit(False)).unionByName(reached)
                .groupBy("stationid").agg(F.min(route).alias("r"), known.alias("known"))
                .select("stationid", "r.*", (F.col("known").isNull() | (F.struct("r.seconds", "r.rides") < F.col("known"))).alias("better"))
                .checkpoint())
        if best.where("better").isEmpty():
            return best.drop("better")
    raise RuntimeError(f"routes could still get quicker after {most_rounds} rounds")
