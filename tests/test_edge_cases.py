"""The load and the warehouse analysis on hand-made rows with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.handmade import write_sources
from tripmart.plans.warehouse import Warehouse
from tripmart.jobs import graph, warehouse
from tripmart.jobs.context import folder_for, warehouse as loaded_warehouse
from tripmart.sources.schemas import SOURCE_SCHEMAS
from tripmart.sources.tables import Sources


@pytest.fixture(scope="module")
def hand(spark):
    return write_sources(spark, tempfile.mkdtemp(prefix="run-"))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_calendar_covers_last_day(spark, hand):
    dim = warehouse.load_dim_date(spark, hand)
    got = rows(dim, "date_sk", "date", "weekday", "day_of_week")
    assert got == [(1, dt.date(2023, 1, 2), "Monday", 0), (2, dt.date(2023, 1, 3), "Tuesday", 1),
                   (3, dt.date(2023, 1, 4), "Wednesday", 2)]


def test_lock_dimension_cleansing(spark, hand):
    dim = warehouse.load_dim_locks(spark, hand)
    got = {r["lockid"]: r for r in dim.collect()}
    assert len(got) == 5
    assert got[1]["station_address"] == "Sint-Jansplein 25A" and got[1]["station_type"] == "Dubbelzijdig"
    assert got[3]["station_address"] == "Kade" and got[3]["station_type"] == "Enkelzijdig"
    assert (got[4]["station_address"], got[4]["station_zipcode"], got[4]["station_district"],
            got[4]["station_coordinates"], got[4]["station_type"]) == ("Onbekend", "0000", "", "(0,0)", "Onbekend")
    assert (got[None]["station_address"], got[None]["station_type"]) == ("Geen locatie", "Geen slot")


def test_initial_clients(spark, hand):
    dim = warehouse.load_dim_clients(spark, hand)
    got = rows(dim, "clientid", "subscription_type", "scd_start", "scd_active")
    assert got == [(1, "1", dt.date(2023, 1, 2), True), (2, "1", dt.date(2023, 1, 2), True),
                   (2, "2", dt.date(2023, 1, 2), True), (3, "3", dt.date(2022, 6, 1), True)]


def test_facts_and_rejects(spark, hand):
    facts = {r["ride_sk"]: r for r in warehouse.load_fact_rides(spark, hand).collect()}
    assert sorted(facts) == [1, 2, 3, 8]
    assert (facts[1]["weather_sk"], facts[1]["distance_km"], facts[1]["duration_seconds"]) == (2, Decimal("1.78"), 1200)
    assert (facts[2]["weather_sk"], facts[2]["distance_km"], facts[2]["duration_seconds"]) == (2, Decimal("0.00"), 0)
    assert (facts[3]["weather_sk"], facts[3]["distance_km"], facts[3]["end_lockid"]) == (3, Decimal("5708.26"), None)
    assert (facts[8]["weather_sk"], facts[8]["distance_km"]) == (4, Decimal("1.78"))
    rejects = rows(warehouse.fact_load_rejects(spark, hand), "rideid", "reason")
    assert rejects == [(4, "reversed_times"), (6, "no_lock")]


def test_facts_plus_rejects_equal_extract(spark, hand):
    extract = {r["rideid"] for r in warehouse.ride_extract(spark, hand).collect()}
    facts = {r["ride_sk"] for r in warehouse.load_fact_rides(spark, hand).collect()}
    rejects = {r["rideid"] for r in warehouse.fact_load_rejects(spark, hand).collect()}
    assert facts | rejects == extract and not facts & rejects


def test_rerun_adds_nothing(spark, hand):
    wh = loaded_warehouse(spark, hand)
    before = wh.appended("fact_rides").count(), wh.appended("dim_date").count(), wh.appended("dim_locks").count()
    src = Sources(spark, hand)
    wh.load_dim_date(src.rides)
    wh.load_dim_locks(src.locks, src.stations)
    wh.load_facts(src)
    after = wh.appended("fact_rides").count(), wh.appended("dim_date").count(), wh.appended("dim_locks").count()
    assert before == after
    assert rows(wh.table("fact_rejects"), "rideid", "reason") == [(4, "reversed_times"), (6, "no_lock")]


def test_load_after_creating_the_empty_star_schema(spark, hand, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.create_star_schema()
    src = Sources(spark, hand)
    wh.load_dimensions(src)
    wh.load_facts(src)
    assert sorted(r["ride_sk"] for r in wh.appended("fact_rides").collect()) == [1, 2, 3, 8]


def test_analysis_on_hand_rows(spark, hand):
    assert rows(warehouse.rides_by_weekday(spark, hand), "weekday", "rides") == [("Monday", 3), ("Wednesday", 1)]
    assert rows(warehouse.distance_by_weekday(spark, hand), "weekday", "total_distance") == [
        ("Monday", Decimal("5710.04")), ("Wednesday", Decimal("1.78"))]
    assert rows(warehouse.rides_by_residence_city(spark, hand), "city", "rides") == [("Antwerpen", 2), ("Sint", 2)]
    assert rows(warehouse.lock_usage(spark, hand), "lockid", "usage_count") == [(1, 6), (2, 2), (3, 4)]
    share = {r["weekday"]: (r["same_location_rides"], r["total_rides"])
             for r in warehouse.round_trip_share(spark, hand).collect()}
    assert share == {"Monday": (1, 3), "Wednesday": (0, 1)}


def test_address_changes_in_order_and_idempotent(spark, hand):
    dim = warehouse.apply_address_changes(spark, hand).where(F.col("clientid").isin(1, 2))
    got = rows(dim, "clientid", "scd_version", "scd_start", "scd_end", "scd_active", "address")
    assert got == [
        (1, 1, dt.date(2023, 1, 2), dt.date(2023, 1, 2), False, "Lange Straat 1\n2000 Antwerpen"),
        (1, 2, dt.date(2023, 1, 2), dt.date(2023, 1, 3), False, "Oude Straat 4\n2018 Antwerpen"),
        (1, 3, dt.date(2023, 1, 3), dt.date(2040, 1, 1), True, "Nieuwe Straat 9\n2060 Antwerpen"),
        (2, 1, dt.date(2023, 1, 2), dt.date(2040, 1, 1), True, "Korte Straat 2\n2100 Sint-Job"),
        (2, 1, dt.date(2023, 1, 2), dt.date(2040, 1, 1), True, "Korte Straat 2\n2100 Sint-Job"),
    ]
    wh = loaded_warehouse(spark, hand)
    again = wh.apply_address_changes(Sources(spark, hand).address_changes)
    assert again.count() == warehouse.apply_address_changes(spark, hand).count()


def test_respellings_open_no_client_version(spark, hand, tmp_path):
    wh, src = Warehouse(spark, str(tmp_path)), Sources(spark, hand)
    wh.load_dim_clients(src)

    def versions(*changes):
        feed = spark.createDataFrame([(1, *c[:-1], dt.datetime.fromisoformat(c[-1])) for c in changes],
                                     SOURCE_SCHEMAS["address_changes"])
        dim = wh.apply_address_changes(feed, src.riders).where("clientid = 1")
        return [(v, start.day, address.split("\n")[0]) for v, start, address in
                rows(dim, "scd_version", "scd_start", "address")]

    # Made-up changes: the first address in other letters, a move, the new street with a slip, and a move back.
    assert versions(("lange  straat", "1", "2000", "ANTWERPEN", "be", "2023-01-05 12:00"),
                    ("Oude Straat", "4", "2018", "Antwerpen", "BE", "2023-01-06 12:00"),
                    ("Oude Strat", "4", "2018", "Antwerpen", "BE", "2023-01-08 12:00"),
                    ("Lange Straat", "1", "2000", "Antwerpen", "BE", "2023-01-09 12:00")) == [
        (1, 2, "Lange Straat 1"), (2, 6, "Oude Straat 4"), (3, 9, "Lange Straat 1")]
    # A late change makes the slip a move back to the old street.
    assert versions(("Kade", "9", "2060", "Antwerpen", "BE", "2023-01-07 12:00")) == [
        (1, 2, "Lange Straat 1"), (2, 6, "Oude Straat 4"), (3, 7, "Kade 9"), (4, 8, "Oude Strat 4"),
        (5, 9, "Lange Straat 1")]


def test_weather_quarantine(spark, hand):
    got = rows(warehouse.weather_quarantine(spark, hand), "path", "reason")
    assert got == [("weather/2100_2023-01-03_08h.json", "empty"), ("weather/2100_2023-01-03_09h.json", "unparsable"),
                   ("weather/2100_2023-02-30_09h.json", "bad_path")]


def test_destination_districts_excludes_same_lock(spark, hand):
    got = rows(graph.destination_districts(spark, hand), "district", "rides")
    assert got == [("OOST", 1)]


def test_source_address_change_versions_client_on_rerun(spark):
    import os
    from tests.handmade import RIDERS, write_sources
    from tripmart.plans.warehouse import Warehouse
    from tripmart.sources.schemas import SOURCE_SCHEMAS
    folder = write_sources(spark, tempfile.mkdtemp(prefix="run-"))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-"))
    wh.load_dim_clients(Sources(spark, folder))
    # Made-up move of rider 2 in the rider table itself.
    moved = [r if r[0] != 2 else (2, r[1], r[2], "Verhuisd", "5", "2600", "Berchem", "BE") for r in RIDERS]
    later = tempfile.mkdtemp(prefix="run-")
    for name in os.listdir(folder):
        if name != "riders.parquet":
            os.symlink(os.path.join(folder, name), os.path.join(later, name))
    spark.createDataFrame(moved, SOURCE_SCHEMAS["riders"]).coalesce(1).write.parquet(
        os.path.join(later, "riders.parquet"))
    folder = later
    wh.load_dim_clients(Sources(spark, folder), as_of=dt.date(2023, 2, 1))
    dim = wh.dim_clients()
    got = rows(dim.where(F.col("clientid") == 2), "subscription_type", "scd_version", "scd_end", "scd_active")
    assert got == [("1", 1, dt.date(2023, 2, 1), False), ("1", 2, dt.date(2040, 1, 1), True),
                   ("2", 1, dt.date(2023, 2, 1), False), ("2", 2, dt.date(2040, 1, 1), True)]
    assert rows(dim.where(F.col("clientid") == 1), "scd_version") == [(1,)]
    assert dim.count() == dim.select("client_sk").distinct().count() == 6
    # Loading again with the same sources adds nothing.
    wh.load_dim_clients(Sources(spark, folder), as_of=dt.date(2023, 3, 1))
    assert wh.dim_clients().count() == 6


def test_options_of_the_fact_load(spark, hand):
    # Ride 3 ends at no lock, so at (0, 0); ride 4 is reversed and otherwise valid.
    got = [tuple(r) for r in warehouse.load_option_impact(spark, hand).collect()]
    assert got == [("2023-01", 4, Decimal("5711.82"), 1, Decimal("3.56"), 1)]


def test_a_later_application_continues_the_warehouse(spark, hand):
    # A first load that sees neither the address changes nor ride 8, which arrives late.
    class Early(Sources):
        @property
        def rides(self):
            return super().rides.where("rideid != 8")

        @property
        def address_changes(self):
            return super().address_changes.limit(0)

    root = tempfile.mkdtemp(prefix="run-")
    Warehouse(spark, root).load(Early(spark, hand))
    facts = lambda: rows(Warehouse(spark, root).facts_by_load(), "ride_sk", "client_version", "load_no")
    first = facts()
    assert first == [(1, 1, 1), (2, 1, 1), (3, 1, 1)]
    for _ in range(2):
        later = Warehouse(spark, root)
        later.load(Sources(spark, hand))
        assert facts() == [*first, (8, 1, 2)]
    assert rows(later.table("fact_rejects"), "rideid", "reason") == [(4, "reversed_times"), (6, "no_lock")]
    versions = rows(later.dim_clients(), "clientid", "subscription_type", "scd_version")
    assert versions == rows(loaded_warehouse(spark, hand).dim_clients(), "clientid", "subscription_type", "scd_version")
    keys = [k for k, in rows(later.dim_clients(), "client_sk")]
    assert keys == list(range(1, len(versions) + 1))


def test_tables_outlive_the_application_where_storage_is_set(spark, hand):
    lasting = tempfile.mkdtemp(prefix="run-")
    spark.conf.set("spark.tripmart.storage.dir", lasting)
    try:
        assert folder_for(spark, "warehouse", hand).startswith(lasting)
        assert not folder_for(spark, "documents", hand).startswith(lasting)
    finally:
        spark.conf.unset("spark.tripmart.storage.dir")
