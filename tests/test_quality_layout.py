"""Quality checks, the time-clustered layout, column functions and the shape of the physical plans."""

from __future__ import annotations

import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_over
from tests.handmade import RIDES, STATIONS, write_sources
from tripmart.functions.geo import point_lat, point_lon
from tripmart.functions.text import postal_address, residence_city, strip_ws, title_case
from tripmart.jobs import analytics, documents, graph, warehouse
from tripmart.jobs.context import folder_for, sources
from tripmart.plans import layout as L
from tripmart.sources.storage import SnapshotStore


def test_title_case_and_strip(spark):
    df = spark.createDataFrame([("  sint-jansplein 25a ",), ("ÉLISABETHLEI ",), ("   ",), (None,)], "s string")
    got = [r[0] for r in df.select(title_case(strip_ws(F.col("s")))).collect()]
    assert got == ["Sint-Jansplein 25A", "Élisabethlei", "", None]


def test_postal_address_and_city(spark):
    df = spark.createDataFrame([("Kerkstraat", None, "2060", "ANTWERPEN"), (None, None, None, "Sint-Job"),
                                ("Plein", "3", "2000", "Antwerpen")], "a string, b string, c string, d string")
    got = [tuple(r) for r in df.select(postal_address(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("x"))
           .select("x", residence_city(F.col("x"))).collect()]
    assert got == [("Kerkstraat \n2060 ANTWERPEN", "ANTWERPEN"), ("Sint-Job", None), ("Plein 3\n2000 Antwerpen", "Antwerpen")]


def test_point_parsing(spark):
    df = spark.createDataFrame([(" (51.2, 4.4) ",), ("(51.2,4.4",), ("",), (None,), ("(1e1,-2)",)], "p string")
    got = [tuple(r) for r in df.select(point_lat(F.col("p")), point_lon(F.col("p"))).collect()]
    assert got == [(51.2, 4.4), (None, None), (None, None), (None, None), (10.0, -2.0)]


def test_source_quality_report_matches_brute_force(spark, sf001):
    report = {(r["table_name"], r["column_name"]): r for r in analytics.source_quality_report(spark, sf001).collect()}
    con = duckdb_over(sf001)
    checks = {
        ("bike_rides", "endtime"): "SELECT count(*) FILTER (WHERE endtime IS NULL), 0, 0, 0 FROM bike_rides",
        ("bike_rides", "starttime"): "SELECT count(*) FILTER (WHERE starttime IS NULL), 0, 0, count(*) FILTER (WHERE starttime > endtime) FROM bike_rides",
        ("bike_rides", "endlockid"): "SELECT count(*) FILTER (WHERE endlockid IS NULL), 0, count(*) FILTER (WHERE endlockid IS NOT NULL AND endlockid NOT IN (SELECT lockid FROM lock_slots WHERE lockid IS NOT NULL)), 0 FROM bike_rides",
        ("stations", "street"): "SELECT count(*) FILTER (WHERE street IS NULL), count(*) FILTER (WHERE street IS NOT NULL AND trim(street) = ''), 0, 0 FROM stations",
        ("lock_slots", "stationid"): "SELECT count(*) FILTER (WHERE stationid IS NULL), 0, count(*) FILTER (WHERE stationid IS NOT NULL AND stationid NOT IN (SELECT stationid FROM stations WHERE stationid IS NOT NULL)), 0 FROM lock_slots",
    }
    for key, sql in checks.items():
        want = con.execute(sql).fetchone()
        r = report[key]
        assert (r["nulls"], r["blanks"], r["dangling"], r["reversed"]) == tuple(want), key


def test_read_operational_sources_counts(spark, sf001):
    got = {r["table_name"]: (r["rows_read"], r["rows_rejected"]) for r in
           analytics.read_operational_sources(spark, sf001).collect()}
    con = duckdb_over(sf001)
    for table, (read, rejected) in got.items():
        assert read == con.execute(f"SELECT count(*) FROM {table}").fetchone()[0]
        assert rejected == 0


def test_rows_with_a_null_or_repeated_key_are_set_aside(spark):
    # Made-up faults: two rides without an id, one ride three times and two stations with the same id.
    none = (None, *RIDES[0][1:])
    folder = write_sources(spark, tempfile.mkdtemp(prefix="run-"), bike_rides=[*RIDES, none, none, RIDES[1], RIDES[1]],
                           stations=[*STATIONS, (3, *STATIONS[0][1:])])
    counts = {r["table_name"]: tuple(r)[1:] for r in analytics.read_operational_sources(spark, folder).collect()}
    assert counts["bike_rides"] == (12, 5, 7) and counts["stations"] == (4, 2, 2) and counts["riders"] == (3, 0, 3)
    store = SnapshotStore(spark, folder_for(spark, "source_quarantine", folder))
    aside = {name: sorted(str(r[0]) for r in store.read(name).collect()) for name in counts}
    assert aside == {**dict.fromkeys(counts, []), "bike_rides": ["2", "2", "2", "None", "None"], "stations": ["3", "3"]}


def test_constraint_check_finds_no_violation(spark, sf001):
    rows = analytics.warehouse_constraint_check(spark, sf001).collect()
    rules = {(r["table_name"], r["rule"]) for r in rows}
    assert ("fact_rides", "foreign_key:client_sk") in rules and ("dim_clients", "max_length:country_code:3") in rules
    lengths = {r["rule"]: r["violations"] for r in rows if r["rule"].startswith("max_length") and r["table_name"] == "dim_clients"}
    assert all(r["violations"] == 0 for r in rows if not r["rule"].startswith("max_length")), \
        [tuple(r) for r in rows if r["violations"]]
    dim = warehouse.load_dim_clients(spark, sf001)
    assert lengths["max_length:name:100"] == dim.where(F.length("name") > 100).count()
    assert lengths["max_length:address:255"] == dim.where(F.length("address") > 255).count()


def test_time_layout_range_read_equals_filter_and_prunes(spark, sf001):
    path = tempfile.mkdtemp(prefix="run-") + "/rides"
    rides = sources(spark, sf001).rides
    L.layout_by_time(rides, path)
    lo, hi = "2021-03-01 00:00:00", "2021-05-01 00:00:00"
    ranged = L.read_time_range(spark, path, lo, hi).drop("start_year")
    direct = rides.where((F.col("starttime") >= F.lit(lo).cast("timestamp_ntz"))
                         & (F.col("starttime") < F.lit(hi).cast("timestamp_ntz")))
    assert sorted(map(tuple, ranged.collect())) == sorted(map(tuple, direct.collect()))
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(start_year" in plan
    copy = spark.read.parquet(path)
    assert copy.count() == rides.count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [warehouse.lock_usage, warehouse.ride_client_asof, graph.idle_vehicles,
                                 warehouse.load_fact_rides, warehouse.rides_by_residence_city,
                                 analytics.station_od_matrix, analytics.rider_sessions, documents.docs_by_bike_type,
                                 analytics.layout_distribution, analytics.approx_top_start_locks,
                                 warehouse.distance_in_period])
def test_plans_have_no_python_udf_or_nested_loop(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, (job.__name__, bad)


def test_duckdb_is_available():
    assert duckdb.connect().execute("SELECT 1").fetchone() == (1,)
