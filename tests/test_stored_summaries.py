"""Totals and sketches that are kept beside the data, and layouts that let filters skip files."""

from __future__ import annotations

from tests.handmade import write_sources
from pyspark.sql import functions as F

from tripmart.functions.calendar import month_label
from tripmart.jobs import models, warehouse
from tripmart.jobs.context import warehouse as loaded_warehouse
from tripmart.plans.layout import files_by_filter, layout_by_time_and_zipcode, read_by_index
from tripmart.plans.summaries import RideReports, RiderDays
from tripmart.plans.warehouse import Warehouse
from tripmart.sources.schemas import SOURCE_SCHEMAS, STAR_SCHEMAS
from tripmart.sources.storage import BucketedTable, SnapshotStore
from tripmart.sources.tables import Sources


class Until(Sources):
    """The hand-made tables with rides up to one of them only."""

    last = 2

    @property
    def rides(self):
        return super().rides.where(F.col("rideid") <= self.last)


def test_a_refresh_reads_new_facts_only(spark, tmp_path):
    hand = write_sources(spark, str(tmp_path / "src"))
    stored = Warehouse(spark, str(tmp_path / "wh"))
    reports = RideReports(stored)
    stored.load(Until(spark, hand))
    reports.refresh()
    first = stored.store.versions("fact_rides")[-1]
    for _ in range(2):  # the second round repeats the load and its refresh
        stored.load(Sources(spark, hand))
        reports.refresh()
        got = {(r["report"], r["group_value"]): (r["rides"], r["added_rides"]) for r in reports.totals(first).collect()}
        assert got == {("weekday", "0"): (3, 1), ("weekday", "2"): (1, 1), ("month", "1"): (4, 2), ("quarter", "1"): (4, 2),
                       ("weather", "2"): (2, 0), ("weather", "3"): (1, 1), ("weather", "4"): (1, 1),
                       ("start_zipcode", "2000"): (3, 1), ("start_zipcode", "2100"): (1, 1)}
    parts = stored.store.read_all("ride_reports").where(F.col("fact_part") == first)
    assert parts.agg(F.sum("rides")).first()[0] == 2 * 5


def test_creating_the_star_schema_changes_no_loaded_value(spark, sf0001, tmp_path):
    plain, created = Warehouse(spark, str(tmp_path / "a")), Warehouse(spark, str(tmp_path / "b"))
    plain.load(Sources(spark, sf0001))
    for _ in range(2):  # what the first round loaded is dropped by the second
        created.create_star_schema()
        assert created.appended("fact_rides").isEmpty() and created.table("dim_clients").isEmpty()
        created.load(Sources(spark, sf0001))
    for name in STAR_SCHEMAS:
        a, b = getattr(plain.star(), name.replace("fact_rides", "fact")), getattr(created.star(), name.replace("fact_rides", "fact"))
        assert a.exceptAll(b.select(a.columns)).isEmpty() and a.count() == b.count(), name


def test_riders_of_any_period_from_stored_days(spark, sf0001, tmp_path):
    src = Sources(spark, sf0001)
    days = RiderDays(SnapshotStore(spark, str(tmp_path)))
    early = src.rides.where("starttime < timestamp_ntz'2021-06-10'")
    for rides in (early, src.rides, src.rides):  # later days are added, earlier ones not done again
        days.add_new_days(rides, src.subscriptions)
    got = {(r["first_month"], r["last_month"]): (r["rides"], r["riders_estimate"]) for r in days.by_period().collect()}
    rows = (src.rides.join(src.subscriptions, "subscriptionid").where("starttime is not null and userid is not null")
            .select(month_label(F.col("starttime")), "userid").collect())
    months = sorted({m for m, _ in rows})
    assert len(got) == len(months) * (len(months) + 1) // 2
    for a, b in [(months[0], months[-1]), (months[3], months[3]), (months[5], months[20])]:
        inside = [u for m, u in rows if a <= m <= b]
        n, estimate = got[a, b]
        assert n == len(inside) and abs(estimate - len(set(inside))) <= 0.1 * len(set(inside))


def test_each_filter_alone_skips_half_of_the_files(spark, sf001, tmp_path):
    found = models.ride_layout_by_time_and_zipcode(spark, sf001).collect()
    total = Sources(spark, sf001).rides.count()
    for column in ("start_month", "start_zipcode"):
        rows = [r for r in found if r["filter_column"] == column]
        assert sum(r["rides"] for r in rows) == total
        assert all(r["files"] >= 16 and (r["rides"] > total / 10 or r["files_read"] <= r["files"] / 2) for r in rows)


def test_a_filtered_read_finds_the_same_rides(spark, tmp_path):
    rides = spark.sql("""select id rideid, if(id % 50 = 0, null, timestamp_ntz'2021-01-01' + make_interval(0, 0, 0, id % 400)) starttime,
        case when id % 7 = 0 then null when id % 3 = 0 then '2000' else string(2000 + id % 11) end start_zipcode from range(3000)""")
    index = layout_by_time_and_zipcode(rides, f"{tmp_path}/rides", f"{tmp_path}/index")
    for column, value in (("start_month", "2021-03"), ("start_month", None), ("start_zipcode", "2005"), ("start_zipcode", None), ("start_zipcode", "x")):
        of = month_label(F.col("starttime")) if column == "start_month" else F.col(column)
        want = rides.where(of.eqNullSafe(F.lit(value)))
        got = read_by_index(spark, f"{tmp_path}/rides", index, column, value)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert files_by_filter(index).agg(F.sum("rides")).first()[0] == 2 * 3000


def test_a_write_touches_only_its_buckets(spark, tmp_path):
    table = BucketedTable(spark, f"{tmp_path}/t", "id", 8)
    table.write(spark.range(100).withColumn("x", F.lit(1)))
    before = table.current()
    some = spark.createDataFrame([(3,), (4,)], "id bigint")
    touched = table.touched(some)
    schema = spark.range(1).withColumn("x", F.lit(1)).schema
    table.write(table.read(schema, touched).withColumn("x", F.when(F.col("id").isin(3, 4), 2).otherwise(F.col("x"))))
    after = table.current()
    assert {b for b in before if before[b] != after[b]} == set(touched) and len(touched) < 8
    assert {r["id"]: r["x"] for r in table.read(schema).collect()} == {i: 2 if i in (3, 4) else 1 for i in range(100)}


def test_rides_that_arrive_while_the_application_runs_are_loaded(spark, tmp_path):
    hand = write_sources(spark, str(tmp_path / "src"))
    before = {r["ride_sk"] for r in warehouse.load_fact_rides(spark, hand).collect()}
    loaded = loaded_warehouse(spark, hand)
    assert loaded_warehouse(spark, hand).appended("fact_rides").inputFiles() == loaded.appended("fact_rides").inputFiles()
    late = Sources(spark, hand).rides.where("rideid = 8").withColumn("rideid", F.lit(9).cast("bigint")).collect()
    spark.createDataFrame(late, SOURCE_SCHEMAS["bike_rides"]).write.mode("append").parquet(f"{hand}/bike_rides.parquet")
    assert {r["ride_sk"] for r in warehouse.load_fact_rides(spark, hand).collect()} == before | {9}
