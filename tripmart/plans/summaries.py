"""Stored summaries that answer later questions without reading the rides or facts again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.calendar import month_label
from tripmart.operators.joins import lookup
from tripmart.plans.analysis import with_start_station
from tripmart.plans.warehouse import Warehouse
from tripmart.sources.storage import SnapshotStore

#: Binary logarithm of a sketch's registers. At 14 an estimate is off by about 0.8% (one standard deviation).
SKETCH_BITS = 14


class RiderDays:
    """One stored row for each day: its rides, and a sketch of its riders that can be merged with other days'."""

    def __init__(self, store: SnapshotStore):
        self.store = store

    def add_new_days(self, rides: DataFrame, subscriptions: DataFrame) -> None:
        """Summarise the days of ``rides`` that aren't stored yet. Rides without a start or a rider don't count."""
        stored = self.store.read_all("rider_days")
        days = rides.where("starttime is not null").select(F.to_date("starttime").alias("day"), "subscriptionid")
        if stored is not None:
            days = days.join(F.broadcast(stored.select("day")), "day", "left_anti")
        days = days.join(subscriptions.select("subscriptionid", "userid").where("userid is not null"), "subscriptionid")
        self.store.append("rider_days", days.groupBy("day").agg(
            F.count(F.lit(1)).alias("rides"), F.hll_sketch_agg("userid", F.lit(SKETCH_BITS)).alias("riders")))

    def by_period(self) -> DataFrame:
        """``first_month, last_month, rides, riders_estimate`` of every run of months between two with rides.

        Days merge into months first. The rest works on months, of which there are few however many rides.
        """
        months = (self.store.read_all("rider_days").groupBy(month_label(F.col("day")).alias("last_month"))
                  .agg(F.sum("rides").alias("rides"), F.hll_union_agg("riders").alias("riders")))
        firsts = F.collect_list("last_month").over(Window.orderBy("last_month"))
        runs = months.withColumn("firsts", firsts).select(F.explode("firsts").alias("first_month"), "last_month", "rides", "riders")
        so_far = Window.partitionBy("first_month").orderBy("last_month")
        return runs.select("first_month", "last_month", F.sum("rides").over(so_far).alias("rides"),
                           F.hll_sketch_estimate(F.hll_union_agg("riders").over(so_far)).alias("riders_estimate"))


class RideReports:
    """Report totals kept beside a warehouse and brought up to date after each load.

    Every part of the fact table has its own totals, which are stored once. A
    refresh reads the parts that have none yet, and a report adds them all up.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse, self.store = warehouse, warehouse.store

    def refresh(self) -> None:
        """Take in the facts of loads since the last refresh; without any, nothing changes."""
        stored = self.store.read_all("ride_reports")
        done = set() if stored is None else {r[0] for r in stored.select("fact_part").distinct().collect()}
        star = self.warehouse.star()
        for part in self.store.versions("fact_rides"):
            if part not in done:
                self.store.append("ride_reports", self._totals(star, part))

    def _totals(self, star, part: int) -> DataFrame:
        facts = (self.store.read_version("fact_rides", part)
                 .join(lookup(star.dim_date.select("date_sk", "day_of_week", "month", "quarter"), known_small=True), "date_sk"))
        facts = with_start_station(facts, star.dim_locks, "station_zipcode")
        groups = {"weekday": "day_of_week", "month": "month", "quarter": "quarter", "weather": "weather_sk",
                  "start_zipcode": "station_zipcode"}
        each = F.array(*[F.struct(F.lit(name).alias("report"), F.col(c).cast("string").alias("group_value"))
                         for name, c in groups.items()])
        return (facts.select(F.inline(each), "distance").groupBy("report", "group_value")
                .agg(F.count(F.lit(1)).alias("rides"), F.sum("distance").cast("decimal(20,2)").alias("distance_km"))
                .withColumn("fact_part", F.lit(part)))

    def totals(self, added_after: int = 0) -> DataFrame:
        """``report, group_value, rides, added_rides, distance_km``; ``added_rides`` came with fact parts after that one."""
        added = F.sum(F.when(F.col("fact_part") > added_after, F.col("rides")).otherwise(0))
        return self.store.read_all("ride_reports").groupBy("report", "group_value").agg(
            F.sum("rides").alias("rides"), added.alias("added_rides"), F.sum("distance_km").cast("decimal(20,2)").alias("distance_km"))
