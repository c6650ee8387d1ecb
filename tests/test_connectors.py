"""File connectors and the empty star schema."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import types as T

from tripmart.plans.warehouse import Warehouse
from tripmart.sources.files import read_csv, read_json_arrays, read_weather_files
from tripmart.sources.schemas import STAR_SCHEMAS
from tripmart.sources.weather import ingest_weather_files


def test_weather_folder_round_trip(spark):
    root = tempfile.mkdtemp(prefix="run-")
    folder = os.path.join(root, "weather")
    os.makedirs(folder)
    # Made-up reports: one pretty-printed, one compact, one truncated.
    with open(os.path.join(folder, "2000_2023-01-02_08h.json"), "w") as f:
        json.dump({"zipCode": 2000, "weather": [{"main": "Clear"}], "main": {"temp": 289.15}}, f, indent=4)
    with open(os.path.join(folder, "2100_2023-01-02_09h.json"), "w") as f:
        f.write('{"zipCode":2100,"weather":[{"main":"Rain"}],"main":{"temp":280.0},"rain":{"1h":0.3}}')
    with open(os.path.join(folder, "2100_2023-01-02_10h.json"), "w") as f:
        f.write('{"zipCode":2100,"weather":[{"main":')
    files = read_weather_files(spark, folder)
    got = sorted((r["path"], r["main_condition"], r["has_rain"]) for r in ingest_weather_files(files).collect())
    assert got == [("weather/2000_2023-01-02_08h.json", "Clear", False),
                   ("weather/2100_2023-01-02_09h.json", "Rain", True)]


def test_csv_keeps_quoted_commas_and_empty_strings(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "stations.csv")
    # Made-up station rows in the export's format.
    with open(path, "w") as f:
        f.write('stationid,street,number\n1,"Kade, Noord","25a"\n2,"Plein",""\n3,"Ring",\n')
    schema = T.StructType([T.StructField("stationid", T.LongType()), T.StructField("street", T.StringType()),
                           T.StructField("number", T.StringType())])
    got = sorted(tuple(r) for r in read_csv(spark, path, schema).collect())
    assert got == [(1, "Kade, Noord", "25a"), (2, "Plein", ""), (3, "Ring", None)]


def test_json_array_files_form_one_collection(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    for i, docs in enumerate([[{"rideid": 1, "starttime": "2020-01-01T10:00:00"}],
                              [{"rideid": 2, "starttime": "2021-01-01T10:00:00"}, {"rideid": 3}]]):
        with open(os.path.join(folder, f"part{i}.json"), "w") as f:
            json.dump(docs, f, indent=2)
    schema = T.StructType([T.StructField("rideid", T.LongType()), T.StructField("starttime", T.TimestampNTZType())])
    got = sorted(r["rideid"] for r in read_json_arrays(spark, folder, schema).collect())
    assert got == [1, 2, 3]


def test_create_star_schema_writes_typed_empty_tables(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-"))
    wh.create_star_schema()
    for name, schema in STAR_SCHEMAS.items():
        df = wh.table(name)
        assert df.count() == 0
        assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in schema]


def test_replayed_batch_is_read_once_and_nothing_is_overwritten(spark):
    from tripmart.sources.storage import SnapshotStore, list_children, read_batches, write_batch
    root = tempfile.mkdtemp(prefix="run-")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    write_batch(spark, root, 0, df)
    write_batch(spark, root, 0, df)
    write_batch(spark, root, 1, spark.createDataFrame([(3, "c")], "k bigint, v string"))
    assert sorted(tuple(r) for r in read_batches(spark, root).collect()) == [(1, "a"), (2, "b"), (3, "c")]
    assert len(list_children(spark, f"{root}/batch=000000000")) == 2
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="run-"))
    store.write("t", df)
    store.write("t", df.where("k = 1"))
    assert store.versions("t") == [1, 2] and store.read("t").count() == 1
