"""Documents survive the JSON round trip; the graph merge is idempotent and its queries equal direct joins."""

from __future__ import annotations

import datetime as dt


from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.compare import normalized
from tripmart.jobs import documents, graph
from tripmart.jobs.context import folder_for, sources
from tripmart.operators import keys
from tripmart.plans import documents as N
from tripmart.plans import graph as G
from tripmart.sources.storage import SnapshotStore


def _rows(df):
    return normalized([r.asDict(recursive=True) for r in df.collect()], df.columns)


def test_json_round_trip_is_lossless(spark, sf0001):
    src = sources(spark, sf0001)
    direct = N.split_by_date_ranges(N.ride_documents(src.rides, src.vehicles, src.bikelots, src.bike_types))
    read_back = documents.export_ride_documents(spark, sf0001)
    to_text = [F.col("part"), F.col("rideid"), F.to_json(F.struct("startpoint", "endpoint", "starttime", "endtime",
                                                                   "vehicle_info")).alias("doc")]
    assert _rows(direct.select(*to_text)) == _rows(read_back.select(*to_text))


def test_boundary_day_in_two_parts_and_missing_vehicle_is_null(spark):
    rides = spark.createDataFrame(
        [(1, "a", "b", dt.datetime(2019, 9, 22, 10), None, None),
         (2, "a", "b", dt.datetime(2014, 1, 1, 10), None, 5),
         (3, "a", "b", None, None, 5)],
        "rideid bigint, startpoint string, endpoint string, starttime timestamp_ntz, endtime timestamp_ntz, vehicleid bigint")
    empty_v = spark.createDataFrame([], "vehicleid bigint, serialnumber string, bikelotid bigint")
    empty_l = spark.createDataFrame([], "bikelotid bigint, deliverydate date, biketypeid bigint")
    empty_t = spark.createDataFrame([], "biketypeid bigint, biketypedescription string, wheel_size_inch int")
    docs = N.split_by_date_ranges(N.ride_documents(rides, empty_v, empty_l, empty_t))
    got = sorted((r["part"], r["rideid"], r["vehicle_info"]) for r in docs.collect())
    assert got == [(1, 1, None), (2, 1, None)]


def test_graph_merge_rerun_adds_nothing(spark, sf0001):
    gs = graph.graph(spark, sf0001)
    before = gs.edges().count(), gs.vertices("Ride").count()
    gs.merge(spark, sf0001)
    assert (gs.edges().count(), gs.vertices("Ride").count()) == before
    for label in G.LABELS:
        v = gs.vertices(label)
        assert v.count() == v.select("id").distinct().count()


def test_district_flows_equal_direct_join(spark, sf0001):
    src = sources(spark, sf0001)
    st = src.stations.where(F.col("district").isNotNull() & (F.col("district") != "")).select("stationid", "district")
    lk = src.locks.where(F.col("stationid").isNotNull()).join(st, "stationid").select("lockid", "district")
    a = lk.select(F.col("lockid").alias("startlockid"), F.col("district").alias("start_district"))
    b = lk.select(F.col("lockid").alias("endlockid"), F.col("district").alias("end_district"))
    direct = (src.rides.join(a, "startlockid").join(b, "endlockid")
              .where(F.col("start_district") != F.col("end_district"))
              .groupBy("start_district", "end_district").count()
              .orderBy(F.desc("count"), "start_district", "end_district").limit(10))
    got = [(r[0], r[1], r[2]) for r in graph.district_flows(spark, sf0001).collect()]
    assert got == [(r[0], r[1], r[2]) for r in direct.collect()]


def test_idle_time_parts_follow_calendar_months(spark):
    edges = spark.createDataFrame([("USES", "1", "7"), ("ENDS_AT", "1", "10"), ("LOCK_IN_STATION", "10", "3")],
                                  "rel string, src string, dst string")
    rides = spark.createDataFrame([("1", dt.datetime(2023, 1, 10, 7, 0), dt.datetime(2023, 1, 10, 8, 0))],
                                  "id string, startTime timestamp_ntz, endTime timestamp_ntz")
    r = G.idle_vehicles(edges, rides, "2023-03-12 11:30:00").first()
    assert (r["days_idle"], r["hours_idle"], r["minutes_idle"]) == (2, 3, 210)


def test_rides_with_one_id_give_each_edge_once(spark):
    make = spark.createDataFrame
    stations = make([(1, "Noord"), (2, None)], "stationid bigint, district string")
    locks = make([(10, 1), (20, 2), (30, None)], "lockid bigint, stationid bigint")
    vehicles, riders = make([(7,), (7,)], "vehicleid bigint"), make([(5,), (5,), (6,)], "userid bigint")
    subscriptions = make([(1, 5), (2, 5), (3, 6), (4, 99), (None, 5)], "subscriptionid bigint, userid bigint")
    rides = make([(1, 10, 20, 7, 1), (1, 10, 20, 7, 1), (1, 10, 10, 7, 2), (2, 30, None, 8, 4), (3, 20, 10, None, None)],
                 "rideid bigint, startlockid bigint, endlockid bigint, vehicleid bigint, subscriptionid bigint")
    got = sorted(tuple(r) for r in G.graph_edge_rows(stations, locks, vehicles, riders, subscriptions, rides, 3).collect())
    assert got == sorted([
        ("STATION_IN_DISTRICT", "1", "Noord"), ("LOCK_IN_STATION", "10", "1"), ("LOCK_IN_STATION", "20", "2"),
        ("STARTS_AT", "1", "10"), ("ENDS_AT", "1", "20"), ("ENDS_AT", "1", "10"), ("USES", "1", "7"),
        ("INITIATED_BY", "1", "5"), ("STARTS_AT", "3", "20"), ("ENDS_AT", "3", "10")])


def test_documents_written_per_part(spark, sf0001):
    from tripmart.sources.storage import list_children
    documents.export_ride_documents(spark, sf0001)
    export = documents.document_store(spark, sf0001).current_path("export")
    parts = [p for p in list_children(spark, export) if p.startswith("part=")]
    assert parts and all(p in {"part=1", "part=2", "part=3"} for p in parts)



def test_normalize_timestamps_casts_strings_only(spark):
    docs = spark.createDataFrame([("2020-01-01T10:00:00", dt.datetime(2020, 1, 1, 11))],
                                 "starttime string, endtime timestamp_ntz")
    out = N.normalize_timestamps(docs, ["starttime", "endtime"])
    assert dict(out.dtypes) == {"starttime": "timestamp_ntz", "endtime": "timestamp_ntz"}
    assert out.first()["starttime"] == dt.datetime(2020, 1, 1, 10)


def test_command_line_runner_writes_a_job_result(spark, sf0001):
    import tempfile
    from tripmart.run import find_job, main
    assert find_job("rides_by_weekday").__name__ == "rides_by_weekday"
    out = tempfile.mkdtemp(prefix="run-") + "/out"
    main(["station_zipcodes", sf0001, out])
    assert spark.read.parquet(out).count() > 0


def _rows_per_file(df):
    return [r["count"] for r in df.groupBy(F.input_file_name()).count().collect()]


def test_tasks_of_the_graph_merge_hold_a_bounded_number_of_rides(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 50)
    none = lambda schema: spark.createDataFrame([], schema)
    vehicles = spark.createDataFrame([(7, "SN-7", "fiets", None, None)], "vehicleid bigint, serialnumber string, "
                                     "vehicletype string, city string, lastmaintenanceon timestamp_ntz")
    start = F.lit("2023-01-02 08:00").cast("timestamp_ntz")
    rides = spark.range(1000).select(
        F.col("id").alias("rideid"), start.alias("starttime"), start.alias("endtime"), F.lit(1).alias("startlockid"),
        F.lit(1).alias("endlockid"), F.lit(7).alias("vehicleid"), F.lit(1).alias("userid"))
    gs = graph.GraphStore(spark, str(tmp_path / "graph"))
    gs.merge_tables(none("stationid bigint, type string, street string, number string, zipcode string, district string, "
                         "gpscoord string, additionalinfo string"),
                    none("lockid bigint, stationid bigint, stationlocknr int"), vehicles,
                    none("userid bigint, email string, street string, number string, zipcode string, city string, "
                         "country_code string"), None, rides.union(rides))
    for stored in (gs.edges(), gs.vertices("Ride")):
        files = _rows_per_file(stored)
        assert sum(files) == 1000 and max(files) < 100


def test_parts_are_written_in_the_order_of_their_rows(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    rows = spark.range(6).select((10 - F.col("id")).alias("n"), (F.col("id") % 2).cast("int").alias("part")).coalesce(1)
    store.write_parts("numbers", {f"part={k}": rows.where(F.col("part") == k).drop("part") for k in (0, 1, 2)})
    assert [r["n"] for r in store.read("numbers").where("part = 1").collect()] == [9, 7, 5]
    assert store.read("numbers").count() == 6 and store.versions("numbers") == [1]


def test_export_needs_no_sort_by_part(spark, sf0001, monkeypatch):
    partitioned = []
    monkeypatch.setattr(DataFrameWriter, "partitionBy", lambda writer, *cols: partitioned.append(cols) or writer)
    store = SnapshotStore(spark, folder_for(spark, "export_test", sf0001))
    exported = documents.read_documents(spark, documents.export_documents(spark, sf0001, store))
    assert not partitioned
    assert exported.groupBy("part").count().exceptAll(
        documents.collection(spark, sf0001).groupBy("part").count()).isEmpty()
