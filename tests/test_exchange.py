"""CSV exports and JSON arrays give back what was written, and the graph built from CSV equals the direct one."""

from __future__ import annotations

import datetime as dt
import gzip
import json

from pyspark.sql import functions as F

from tripmart.jobs import documents, graph
from tripmart.jobs.context import folder_for
from tripmart.sources import files
from tripmart.sources.files import read_csv, read_json_arrays, write_csv, write_json_arrays

# Made-up texts with everything that CSV and JSON give a meaning.
TEXTS = [None, "", " ", " x ", 'a"b,c\\', '"', '""', '\\"', "\\", "a\nb", "a\r\nb", "a\rb", "\n", "\r", "\t", "#c",
         "null", "[{}]", "],", "é\u2028"]
TIMES = [None, dt.datetime(2021, 1, 1), dt.datetime(2021, 1, 1, 8, 0, 0, 45)]


def _odd_rows(spark):
    return spark.createDataFrame([(k, text, TIMES[k % 3]) for k, text in enumerate(TEXTS)],
                                 "id bigint, text string, at timestamp_ntz")


def test_csv_keeps_every_character(spark, tmp_path):
    rows = _odd_rows(spark)
    write_csv(rows, str(tmp_path / "csv"))
    assert sorted(read_csv(spark, str(tmp_path / "csv"), rows.schema).collect()) == sorted(rows.collect())


def test_long_csv_exports_are_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "CSV_RECORDS", 4)
    rows = _odd_rows(spark).coalesce(1)
    write_csv(rows, str(tmp_path / "csv"))
    assert len(list((tmp_path / "csv").glob("part-*"))) == -(-len(TEXTS) // 4)
    assert sorted(read_csv(spark, str(tmp_path / "csv"), rows.schema).collect()) == sorted(rows.collect())


def test_each_file_is_one_json_array(spark, tmp_path):
    rows = _odd_rows(spark)
    for name, df in {"some": rows.repartition(3), "many": rows.coalesce(1), "none": rows.limit(0),
                     "one": rows.repartition(8, "id").where("id = 7")}.items():
        write_json_arrays(df, str(tmp_path / name), documents_per_file=4)
        sizes = [len(json.loads(f.read_text())) for f in (tmp_path / name).glob("part-*")]
        assert sum(sizes) == df.count() and max(sizes, default=0) <= 4
        back = read_json_arrays(spark, str(tmp_path / name), rows.schema)
        assert sorted(back.collect()) == sorted(df.collect())


def test_packed_arrays_are_arrays_too(spark, tmp_path):
    rows = _odd_rows(spark).coalesce(1)
    write_json_arrays(rows, str(tmp_path / "packed"), documents_per_file=4, compression="gzip")
    sizes = [len(json.loads(gzip.decompress(f.read_bytes()))) for f in (tmp_path / "packed").glob("part-*")]
    assert sum(sizes) == len(TEXTS) and max(sizes) == 4
    assert sorted(read_json_arrays(spark, str(tmp_path / "packed"), rows.schema).collect()) == sorted(rows.collect())


def test_document_arrays_equal_the_exported_documents(spark, sf0001):
    arrays, lines = documents.exchange_document_arrays(spark, sf0001), documents.export_ride_documents(spark, sf0001)
    as_text = lambda df: df.select(F.to_json(F.struct(*df.columns)).alias("doc"))
    assert arrays.columns == lines.columns and arrays.count() == lines.count()
    assert as_text(arrays).exceptAll(as_text(lines)).isEmpty()


def test_graph_from_csv_equals_the_direct_graph(spark, odd):
    direct = graph.graph(spark, odd)
    folder = folder_for(spark, "csv_test", odd)
    graph.export_graph_csv(spark, odd, f"{folder}/csv")
    imported = graph.graph_from_csv(spark, f"{folder}/csv", f"{folder}/graph")
    assert imported.edges().count() == direct.edges().count()
    assert imported.edges().exceptAll(direct.edges()).isEmpty()
    for label in graph.G.LABELS:
        assert imported.vertices(label).count() == direct.vertices(label).count()
        assert imported.vertices(label).exceptAll(direct.vertices(label)).isEmpty()


def test_listed_properties(spark, sf0001):
    listed = graph.import_graph_csv(spark, sf0001)
    rides = graph.graph(spark, sf0001).vertices("Ride")
    times = listed.where("label = 'Ride'")
    assert times.count() == rides.select(F.count("startTime") + F.count("endTime")).first()[0]
    assert times.where(~F.col("value").rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}$")).isEmpty()
    assert {r[0] for r in listed.select("label").distinct().collect()} == {"Station", "Lock", "Vehicle", "User", "Ride"}
