"""Every job with result SQL returns the same rows as the SQL at sf0.01 (order-insensitive)."""

from __future__ import annotations

import pytest

from tests.compare import duckdb_over, spark_vs_sql
from tripmart.jobs import analytics, documents, fleet, graph, warehouse
from tripmart.plans.result_sql import result_sql

JOBS = {
    "ride_time_bounds": warehouse.ride_time_bounds,
    "station_zipcodes": warehouse.station_zipcodes,
    "lock_coordinates": warehouse.lock_coordinates,
    "client_extract": warehouse.client_extract,
    "client_first_ride": warehouse.client_first_ride,
    "weather_classify": warehouse.weather_classify,
    "weather_quarantine": warehouse.weather_quarantine,
    "ingest_weather_files": warehouse.ingest_weather_files,
    "load_dim_date": warehouse.load_dim_date,
    "docs_in_time_range": documents.docs_in_time_range,
    "docs_by_bike_type": documents.docs_by_bike_type,
    "docs_longer_than_hour": documents.docs_longer_than_hour,
    "rides_per_startpoint": documents.rides_per_startpoint,
    "top_vehicles": graph.top_vehicles,
    "destination_districts": graph.destination_districts,
    "district_flows": graph.district_flows,
    "idle_vehicles": graph.idle_vehicles,
    "rider_activity": analytics.rider_activity,
    "rider_sessions": analytics.rider_sessions,
    "rider_cohort_retention": analytics.rider_cohort_retention,
    "station_daily_flow": analytics.station_daily_flow,
    "vehicle_monthly_usage": analytics.vehicle_monthly_usage,
    "hourly_departures_by_district": analytics.hourly_departures_by_district,
    "duration_percentiles_by_weekday": analytics.duration_percentiles_by_weekday,
    "unfinished_rides": analytics.unfinished_rides,
    "rides_by_subscription_type_month": analytics.rides_by_subscription_type_month,
    "station_od_matrix": analytics.station_od_matrix,
    "vehicles_due_maintenance": analytics.vehicles_due_maintenance,
    "rides_by_weekday_hour": analytics.rides_by_weekday_hour,
    "layout_distribution": analytics.layout_distribution,
    "vehicle_trajectory_chains": analytics.vehicle_trajectory_chains,
    "build_ride_graph": graph.build_ride_graph,
    "graph_vertices": graph.graph_vertices,
    "vehicle_daily_utilisation": fleet.vehicle_daily_utilisation,
    "fleet_peak_demand": fleet.fleet_peak_demand,
    "overlapping_vehicle_rides": fleet.overlapping_vehicle_rides,
}


def test_every_result_sql_has_a_job():
    assert set(result_sql()) <= set(JOBS)


@pytest.fixture(scope="module")
def con(sf001):
    return duckdb_over(sf001)


@pytest.mark.parametrize("name", sorted(result_sql()))
def test_job_matches_result_sql(spark, sf001, con, name):
    missing, extra = spark_vs_sql(JOBS[name](spark, sf001), con, result_sql()[name])
    assert not missing and not extra, (name, list(missing.items())[:3], list(extra.items())[:3])
