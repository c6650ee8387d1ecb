"""Weather from the nearest place, and from a stream that may run late, on rows made up for the tests."""

from __future__ import annotations

import math
import os
import random

from tests.handmade import write_sources
from pyspark.sql import functions as F

from tripmart.jobs import warehouse
from tripmart.operators.nearest import nearest_place
from tripmart.sources.schemas import SOURCE_SCHEMAS
from tripmart.sources.tables import read_table
from tripmart.streaming.weather import StreamingRideWeather


def _km(a, b):
    (p1, l1), (p2, l2) = (map(math.radians, x) for x in (a, b))
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_nearest_place_equals_a_full_search(spark):
    rng = random.Random(2)
    near = lambda: (51 + rng.random() / 5, 4 + rng.random() / 5)
    far = lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180))
    points = [(h, *(near() if rng.random() < 0.7 else far())) for h in range(4) for _ in range(40)]
    points += [(0, 0.0, 179.99), (0, 89.9, 10.0), (9, 51.0, 4.0)]
    places = [(h, f"{i:03d}", *(near() if i % 2 else far())) for h in range(4) for i in range(12)]
    places += [(0, "900", 0.0, -179.99), (0, "901", 89.9, -170.0), (0, "899", 0.0, -179.99)]
    got = nearest_place(spark.createDataFrame([*points, (0, None, 4.0)], "hour int, lat double, lon double"),
                        spark.createDataFrame([*places, (0, "000", None, 1.0)], "hour int, name string, lat double, lon double"),
                        ["hour"], "name").collect()
    want = {}
    for p in points:
        found = [(_km(p[1:], x[2:]), x[1]) for x in places if x[0] == p[0]]
        if found:
            want[p] = min((d, name) for d, name in found if d <= min(found)[0] + 1e-9)
    assert {(r["hour"], r["lat"], r["lon"]): r["name"] for r in got} == {
        p: min(x[1] for x in places if x[0] == p[0] and _km(p[1:], x[2:]) <= d + 1e-9) for p, (d, _) in want.items()}
    assert all(abs(r["distance_km"] - want[r["hour"], r["lat"], r["lon"]][0]) < 1e-6 for r in got)


def test_rides_with_a_report_of_their_own_keep_it(spark, sf0001):
    filled = {r["rideid"]: r for r in warehouse.fill_missing_weather(spark, sf0001).collect()}
    plain = {r["rideid"]: r["weather_sk"] for r in warehouse.ride_weather(spark, sf0001).collect()}
    assert filled.keys() == plain.keys()
    own = {i for i, sk in plain.items() if sk != 4}
    assert all(filled[i]["weather_sk"] == plain[i] and filled[i]["distance_km"] == 0 for i in own)
    assert any(filled[i]["weather_sk"] != 4 and filled[i]["distance_km"] > 0 for i in plain.keys() - own)


def test_reports_and_rides_meet_in_any_order(spark, tmp_path):
    hand = write_sources(spark, str(tmp_path / "all"))
    want = warehouse.ride_weather(spark, hand).collect()
    rides, files = (read_table(spark, hand, n).collect() for n in ("bike_rides", "weather_files"))
    for name, order in (("late", [rides[:3], files[:1], rides[3:], files[1:]]), ("early", [files, rides]), ("no", [rides, files])):
        folder = str(tmp_path / name)
        write_sources(spark, folder)
        for table in ("bike_rides", "weather_files"):
            spark.createDataFrame([], SOURCE_SCHEMAS[table]).write.mode("overwrite").parquet(os.path.join(folder, f"{table}.parquet"))
        for part in order:
            table = "bike_rides" if part[0] in rides else "weather_files"
            spark.createDataFrame(part, SOURCE_SCHEMAS[table]).coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{table}.parquet"))
            # Each run is a new job that goes on from the stored state.
            job = StreamingRideWeather(spark, folder, str(tmp_path / f"{name}-state"))
            job.run(max_files=1)
        got = job.result()
        assert sorted((r["rideid"], r["weather_sk"]) for r in got.collect()) == sorted(map(tuple, want))
        assert [r["temp_kelvin"] for r in got.where(F.col("rideid") == 1).collect()] == [289.15]
