"""The warehouse at a size where rows spread over many partitions, against totals that use no surrogate key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripmart.jobs import analytics, warehouse


@pytest.fixture(scope="module")
def large():
    return data_dir("sf0.1")


def _sum(df, column: str) -> int:
    return df.agg(F.sum(column)).first()[0]


def test_each_valid_ride_is_loaded_once(spark, large):
    extract = warehouse.ride_extract(spark, large).count()
    rejects = warehouse.fact_load_rejects(spark, large).count()
    facts = warehouse.load_fact_rides(spark, large).agg(F.count("ride_sk"), F.countDistinct("ride_sk")).first()
    assert tuple(facts) == (extract - rejects, extract - rejects)


def test_reports_count_each_fact_once(spark, large):
    facts = warehouse.load_fact_rides(spark, large)
    n, n_round, n_two = facts.agg(
        F.count("ride_sk"), F.count_if(F.col("start_lockid") == F.col("end_lockid")),
        F.count_if(F.col("start_lockid") != F.col("end_lockid"))).first()  # rides without an end lock are neither
    assert _sum(warehouse.rides_by_residence_city(spark, large), "rides") == n
    assert _sum(warehouse.lock_usage(spark, large), "usage_count") == 2 * (n + n_two)
    assert _sum(warehouse.round_trip_share(spark, large), "same_location_rides") == n_round


def test_no_surrogate_key_repeats(spark, large):
    wh = warehouse.warehouse(spark, large)
    for table, key in ((wh.appended("dim_date"), "date_sk"), (wh.appended("dim_locks"), "lock_sk"),
                       (wh.dim_clients(), "client_sk")):
        total, distinct = table.agg(F.count(F.lit(1)), F.countDistinct(key)).first()
        assert total == distinct
