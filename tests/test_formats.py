"""Weather bodies, exported timestamps and clock hours in unusual but valid forms."""

from __future__ import annotations

import datetime as dt

from tripmart.jobs.documents import JSON_TIMES
from tripmart.sources.weather import weather_quarantine

# Made up for the test, some of them deliberately broken.
BODIES = {
    '{"weather": [{"main": "Rain"}], "main": {"temp": 280.5}}': None,
    '{"zipCode": "2000", "dt": 1.5, "weather": [], "main": {"temp": 280}, "rain": {"1h": 0.2}}\n': None,
    '{"main": {"temp": 280}}{"main": {"temp": 281}}': "unparsable",
    '{"main": {"temp": 280}} junk }': "unparsable",
    '{"main": {"temp": 280}': "unparsable",
    '[{"main": {"temp": 280}}]': "unparsable",
    ' ': "empty",
}


def test_only_complete_weather_objects_are_accepted(spark):
    files = [(f"weather/2000_2021-01-01_{k:02d}h.json", body) for k, body in enumerate(BODIES)]
    got = {r["path"]: r["reason"] for r in weather_quarantine(
        spark.createDataFrame(files, "path string, body string")).collect()}
    assert got == {path: BODIES[body] for path, body in files if BODIES[body]}


def test_exported_times_keep_microseconds(spark, tmp_path):
    times = [dt.datetime(2021, 1, 1, 8, 0, 0, 123456), dt.datetime(2021, 1, 1, 8)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    df.write.options(**JSON_TIMES).json(str(tmp_path / "x"))
    back = spark.read.schema("t timestamp_ntz").options(**JSON_TIMES).json(str(tmp_path / "x"))
    assert sorted(r["t"] for r in back.collect()) == sorted(times)
