"""Rider, vehicle and station analytics, approximate dashboard aggregates and source quality jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tripmart.jobs.context import folder_for, ingested, sources, warehouse
from tripmart.plans import activity as AC
from tripmart.plans import approx as AP
from tripmart.plans import facts as FX
from tripmart.plans import quality as Q
from tripmart.plans.dimensions import CLIENT_COLUMNS, lock_cleanse, lock_extract
from tripmart.plans.open_data import open_trips
from tripmart.plans.rebalancing import rebalancing_moves as plan_moves
from tripmart.plans.routes import quickest_routes as find_routes
from tripmart.plans.summaries import RiderDays
from tripmart.sources.schemas import SOURCE_KEYS
from tripmart.sources.storage import SnapshotStore, stored
from tripmart.sources.tables import broken_keys, split_key_violations
from tripmart.sources.weather import weather_classify

# Where the quickest routes start.
CENTRAL_STATION = 1

KEYED_SOURCES = ["bike_rides", "lock_slots", "stations", "subscriptions", "riders", "vehicles", "bikelots", "bike_types"]
PROFILED_SOURCES = ["bike_rides", "lock_slots", "stations", "subscriptions", "riders", "vehicles", "bikelots"]


def rider_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per rider: rides, valid rides, riding time, first and last start."""
    src = sources(spark, source_dir)
    return AC.rider_activity(src.rides, src.subscriptions)


def rider_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each rider's ride sessions (starts at most 30 minutes apart)."""
    src = sources(spark, source_dir)
    return AC.rider_sessions(src.rides, src.subscriptions)


def rider_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active riders per first-ride cohort month and months since."""
    src = sources(spark, source_dir)
    return AC.rider_cohort_retention(src.rides, src.subscriptions)


def station_daily_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departures, arrivals and net flow per station and day."""
    src = sources(spark, source_dir)
    return AC.station_daily_flow(src.rides, src.locks)


def rebalancing_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bikes to carry between the stations of each district after each day."""
    src = sources(spark, source_dir)
    return plan_moves(AC.station_daily_flow(src.rides, src.locks), src.stations)


def quickest_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quickest chain of rides from the central station to every other."""
    src = sources(spark, source_dir)
    return find_routes(AC.station_od_matrix(src.rides, src.locks), CENTRAL_STATION)


def distinct_riders_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated different riders in every run of months, from one stored summary per day."""
    src = sources(spark, source_dir)
    days = RiderDays(SnapshotStore(spark, folder_for(spark, "rider_days", source_dir)))
    days.add_new_days(src.rides, src.subscriptions)
    return days.by_period()


def open_trip_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips as open data, no row of which stands for fewer than five riders; rides withheld are counted beside it."""
    src = sources(spark, source_dir)
    published, withheld = open_trips(src.rides, src.locks, lock_cleanse(lock_extract(src.locks, src.stations)), src.subscriptions)
    store = SnapshotStore(spark, folder_for(spark, "open_data", source_dir))
    store.write("withheld", withheld)
    return store.write("trips", published)


def vehicle_monthly_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides and riding time per vehicle and month."""
    return AC.vehicle_monthly_usage(sources(spark, source_dir).rides)


def hourly_departures_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departures per cleansed district and hour of day."""
    src = sources(spark, source_dir)
    return AC.hourly_departures_by_district(src.rides, src.locks, src.stations)


def duration_percentiles_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median, 90th percentile and maximum ride duration per weekday."""
    return AC.duration_percentiles_by_weekday(sources(spark, source_dir).rides)


def unfinished_rides(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides that never closed properly, with the first problem."""
    src = sources(spark, source_dir)
    return AC.unfinished_rides(src.rides, src.locks)


def rides_by_subscription_type_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides and distinct riders per subscription type and month."""
    src = sources(spark, source_dir)
    return AC.rides_by_subscription_type_month(src.rides, src.subscriptions)


def missing_weather_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly weather reports still to be fetched for the rides that need them."""
    src = sources(spark, source_dir)
    extract = FX.ride_extract(src.rides, src.locks, src.stations, src.subscriptions)
    return Q.missing_weather_reports(extract, ingested(spark, source_dir).weather_reports(), src.weather_files)


def weather_demand_by_zipcode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extracted rides and mean duration per start zipcode and weather key."""
    src = sources(spark, source_dir)
    extract = FX.ride_extract(src.rides, src.locks, src.stations, src.subscriptions)
    rw = FX.ride_weather(extract, weather_classify(ingested(spark, source_dir).weather_reports()))
    return AC.weather_demand_by_zipcode(rw)


def station_od_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides and median duration per ordered pair of start and end station."""
    src = sources(spark, source_dir)
    return AC.station_od_matrix(src.rides, src.locks)


def vehicles_due_maintenance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles with at least 50 rides since their last maintenance."""
    src = sources(spark, source_dir)
    return AC.vehicles_due_maintenance(src.rides, src.vehicles)


def rides_by_weekday_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demand heat map: ride starts per weekday and hour, and per calendar day."""
    return AC.rides_by_weekday_hour(sources(spark, source_dir).rides)


def layout_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and ride-id bounds per monthly storage range of the rides."""
    return AC.layout_distribution(sources(spark, source_dir).rides)


def vehicle_trajectory_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consecutive rides per vehicle, flagging moves without a recorded ride."""
    src = sources(spark, source_dir)
    return AC.vehicle_trajectory_chains(src.rides, src.locks)


def approx_daily_distinct_riders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides and an estimate of distinct riders per day."""
    src = sources(spark, source_dir)
    return AP.approx_daily_distinct_riders(src.rides, src.subscriptions)


def approx_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile ride duration per start station."""
    src = sources(spark, source_dir)
    return AP.approx_duration_quantiles(src.rides, src.locks)


def approx_top_start_locks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start locks with at least one percent of all rides."""
    return AP.approx_top_start_locks(sources(spark, source_dir).rides)


def station_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Importance of stations in the ride flow network (PageRank to convergence)."""
    src = sources(spark, source_dir)
    work = folder_for(spark, "pagerank", source_dir)
    return AP.station_pagerank(src.rides, src.locks, work)


def read_operational_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read, rejected for a NULL or repeated key, and kept, per source table.

    The rejected rows of every table are written to a quarantine folder.
    """
    src = sources(spark, source_dir)
    store = SnapshotStore(spark, folder_for(spark, "source_quarantine", source_dir))
    counts = []
    for name in KEYED_SOURCES:
        df = src.table(name)
        key = SOURCE_KEYS[name]
        broken = stored(broken_keys(df, key))
        _, rejected = split_key_violations(df, key, broken)
        # Most tables keep their rule; those aren't read again.
        store.write(name, df.where("false") if broken.isEmpty() else rejected)
        counts.append(Q.key_rule_counts(name, df, key, broken))
    return reduce(DataFrame.unionByName, counts)


def source_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls, blanks, dangling references and reversed rides per source table and column."""
    src = sources(spark, source_dir)
    tables = {name: src.table(name) for name in PROFILED_SOURCES}
    return reduce(DataFrame.unionByName, [Q.column_profile(name, df, tables) for name, df in tables.items()])


def warehouse_constraint_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the star schema's key, not-null, length and foreign-key rules."""
    wh = warehouse(spark, source_dir)
    star = wh.star(initial_clients=True)
    tables = {"dim_date": star.dim_date, "dim_weather": star.dim_weather,
              "dim_clients": star.dim_clients.select("client_sk", *CLIENT_COLUMNS),
              "dim_locks": star.dim_locks, "fact_rides": star.fact}
    return Q.constraint_violations(tables)
