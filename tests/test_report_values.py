"""Reports and inspection jobs on the hand-made rows, each against values worked out by hand.

The loaded rides are 1 to 3 (Monday 2 January 2023, from zipcode 2000) and 8
(Wednesday the 4th, from 2100). Ride 3 ends at no lock, which lies at (0, 0).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.handmade import write_sources
from tripmart.jobs import analytics, warehouse
from tripmart.jobs.context import warehouse as loaded_warehouse
from tripmart.plans import analysis
from tripmart.sources.tables import Sources

JAN = lambda day: dt.date(2023, 1, day)


@pytest.fixture(scope="module")
def hand(spark, tmp_path_factory):
    return write_sources(spark, str(tmp_path_factory.mktemp("values")))


def values(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


@pytest.mark.parametrize("job, want", [
    (warehouse.distance_by_quarter, [(1, Decimal("5711.82"))]),
    (warehouse.distance_by_month, [(1, Decimal("5711.82"))]),
    (warehouse.rides_by_weather, [(2, "aangenaam", 2), (3, "neutraal", 1)]),
    (warehouse.busiest_month_by_zipcode, [("2000", "January", 3), ("2100", "January", 1)]),
    (warehouse.cancellation_effect, [("Kade", 1, 0, -1), ("Sint-Jansplein 25A", 3, 0, -3)]),
    (warehouse.rides_by_season_day, [(1, 2, "Winter", 3), (1, 4, "Winter", 1)]),
    # Rider 1 has three versions: two end on the day the next begins, and the lowest one counts then.
    (warehouse.ride_client_asof, [(1, 1, 1, "1"), (2, 2, 1, "1"), (3, 1, 1, "1"), (4, 1, 2, "1"), (6, 1, 2, "1"), (8, 2, 1, "1")]),
    (warehouse.ride_measures, [(1, 1200, Decimal("1.78")), (2, 0, Decimal("0.00")), (3, 5400, Decimal("5708.26")),
                               (4, -60, Decimal("1.78")), (6, 600, None), (8, 900, Decimal("1.78"))]),
    # Ride 4 ends before it starts: it counts, but not towards the mean.
    (analytics.weather_demand_by_zipcode, [("2000", 2, 2, 600.0), ("2000", 3, 1, 5400.0), ("2100", 4, 3, 750.0)]),
    (warehouse.client_version_changes_by_month, [("2023-01", 2, 2, 1)]),
])
def test_report(spark, hand, job, want):
    assert values(job(spark, hand)) == want


def test_distance_in_periods_with_both_ends(spark, hand):
    star = loaded_warehouse(spark, hand).star()
    got = analysis.distance_in_period(star, [(JAN(1), JAN(2)), (JAN(3), JAN(4))])
    assert values(got) == [(JAN(1), JAN(2), Decimal("5710.04")), (JAN(3), JAN(4), Decimal("1.78"))]


def test_inspection_of_rides_and_facts(spark, hand):
    src, star = Sources(spark, hand), loaded_warehouse(spark, hand).star()
    found = analysis.rides_from_zipcode_on_day(src.rides, src.locks, src.stations, "2000", JAN(2))
    assert [r["rideid"] for r in found.collect()] == [1, 2, 3]
    assert values(analysis.facts_by_weather_zipcode(star, 2, "2000"), "ride_sk", "ride_date", "distance_km") == [
        (1, JAN(2), Decimal("1.78")), (2, JAN(2), Decimal("0.00"))]


def test_history_and_correction_of_a_client(spark, hand):
    dim = loaded_warehouse(spark, hand).dim_clients()
    assert values(analysis.client_history(dim, 1), "scd_version", "address", "scd_end", "scd_active") == [
        (1, "Lange Straat 1\n2000 Antwerpen", JAN(2), False), (2, "Oude Straat 4\n2018 Antwerpen", JAN(3), False),
        (3, "Nieuwe Straat 9\n2060 Antwerpen", dt.date(2040, 1, 1), True)]
    fixed = analysis.client_update_in_place(dim, 1, {"address": "X"})
    changed = fixed.exceptAll(dim.select(fixed.columns))
    assert values(changed, "clientid", "scd_version", "address") == [(1, 3, "X")] and fixed.count() == dim.count()
