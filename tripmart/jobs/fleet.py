"""Fleet jobs: use of the bikes over time, and contradictory rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.jobs.context import sources
from tripmart.plans import docks, fleet


def vehicle_daily_utilisation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each day in service that a bike is riding."""
    src = sources(spark, source_dir)
    return fleet.vehicle_daily_utilisation(src.rides, src.vehicles, src.vehicle_service)


def fleet_peak_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, the most bikes riding at once against the bikes in service."""
    src = sources(spark, source_dir)
    return fleet.fleet_peak_demand(src.rides, src.vehicles, src.vehicle_service)


def overlapping_vehicle_rides(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of rides during which the same bike was riding twice."""
    return fleet.overlapping_vehicle_rides(sources(spark, source_dir).rides)


def station_idle_capacity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occupied and free docking slots per station and hour."""
    src = sources(spark, source_dir)
    return docks.station_idle_capacity(src.rides, src.locks, src.lock_service)
