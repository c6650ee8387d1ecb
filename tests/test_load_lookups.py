"""Loads and reports look locks and weather up without shuffling the rides, and give the same rows if they must."""

from __future__ import annotations

import pytest

from tests.handmade import write_sources
from tripmart.operators import joins
from tripmart.plans import analysis
from tripmart.plans.summaries import RideReports
from tripmart.plans.warehouse import Warehouse
from tripmart.sources.tables import Sources


@pytest.fixture(scope="module")
def src(spark, tmp_path_factory):
    return Sources(spark, write_sources(spark, str(tmp_path_factory.mktemp("lookups"))))


@pytest.fixture(scope="module")
def loaded(spark, src, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    wh.load(src)
    return wh


@pytest.fixture
def no_estimates(spark):
    """Spark broadcasts nothing by its own estimate, as if every table were large."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def sorted_joins(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "SortMergeJoin" in line]


def test_fact_load_leaves_rides_in_place_for_locks_and_weather(src, loaded, no_estimates):
    assert not [j for j in sorted_joins(loaded.assess(src)) if "endlockid" in j or "start_zipcode" in j]


def test_large_lookups_give_the_same_facts(spark, src, loaded, tmp_path, monkeypatch, no_estimates):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    wh = Warehouse(spark, str(tmp_path))
    wh.load(src)
    assert sorted(wh.appended("fact_rides").collect()) == sorted(loaded.appended("fact_rides").collect())
    assert sorted(wh.table("fact_rejects").collect()) == sorted(loaded.table("fact_rejects").collect())


def test_many_locks_of_few_stations_leave_rides_in_place(spark, src, loaded, tmp_path, monkeypatch, no_estimates):
    # Too little for five locks with what their stations say, enough for their keys.
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 180)
    wh = Warehouse(spark, str(tmp_path))
    wh.load(src)
    assert sorted(wh.appended("fact_rides").collect()) == sorted(loaded.appended("fact_rides").collect())
    assert sorted(wh.table("fact_rejects").collect()) == sorted(loaded.table("fact_rejects").collect())
    months = analysis.busiest_month_by_zipcode(loaded.star())
    for df in (loaded.assess(src), months):
        assert "ShuffledHashJoin" not in df._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in months.collect()] == [("2000", "January", 3), ("2100", "January", 1)]


def test_option_impact_leaves_facts_in_place(spark, loaded, no_estimates):
    no_rides = spark.createDataFrame([], "starttime timestamp_ntz")
    assert not sorted_joins(analysis.load_option_impact(loaded.star(), no_rides))


def test_busiest_month_leaves_facts_in_place(loaded, no_estimates):
    assert not sorted_joins(analysis.busiest_month_by_zipcode(loaded.star()))


def test_loaded_rides_are_no_candidates_again(src, loaded, no_estimates):
    assert sorted(r["rideid"] for r in loaded.assess(src).collect()) == [4, 6]
    assert not [j for j in sorted_joins(loaded.facts_by_load()) if "lock_sk" in j]


def test_report_totals_leave_facts_in_place(loaded, no_estimates):
    part = loaded.store.versions("fact_rides")[-1]
    assert not sorted_joins(RideReports(loaded)._totals(loaded.star(), part))
