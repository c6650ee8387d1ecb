"""Model jobs: ride duration regression and next-day station demand forecast; and the time-clustered layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.jobs.context import folder_for, fresh_folder, ingested, sources
from tripmart.operators.joins import lookup
from tripmart.plans import facts as FX
from tripmart.plans import layout as L
from tripmart.plans import models as M
from tripmart.sources.weather import weather_classify


def ride_duration_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out rides scored by a duration model trained on the other rides."""
    src = sources(spark, source_dir)
    extract = FX.ride_extract(src.rides, src.locks, src.stations, src.subscriptions)
    rw = FX.ride_weather(extract, weather_classify(ingested(spark, source_dir).weather_reports()))
    return M.ride_duration_model(M.ride_features(rw, src.locks))


def station_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next-day departures per station forecast from past departures and weather."""
    src = sources(spark, source_dir)
    classified = weather_classify(ingested(spark, source_dir).weather_reports())
    return M.station_demand_forecast(M.daily_departures(src.rides, src.locks),
                                     M.daily_weather(classified, src.stations, src.locks))


def ride_layout_by_time_and_zipcode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the rides by start time and start zipcode together, and count the files that filters on either open."""
    src = sources(spark, source_dir)
    zipcodes = src.locks.join(src.stations.select("stationid", F.col("zipcode").alias("start_zipcode")), "stationid").select(
        F.col("lockid").alias("startlockid"), "start_zipcode")
    rides = src.rides.join(lookup(zipcodes), "startlockid", "left").select(*src.rides.columns, "start_zipcode")
    root = fresh_folder(spark, folder_for(spark, "layout", source_dir), "bike_rides_by_time_and_zipcode")
    return L.files_by_filter(L.layout_by_time_and_zipcode(rides, f"{root}/rides", f"{root}/index"))


def ride_layout_by_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite the rides clustered by start time and summarise the stored years."""
    path = fresh_folder(spark, folder_for(spark, "layout", source_dir), "bike_rides_by_time")
    L.layout_by_time(sources(spark, source_dir).rides, path)
    return L.layout_summary(spark.read.parquet(path))
