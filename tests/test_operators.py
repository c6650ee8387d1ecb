"""Surrogate keys and nearest-rank percentiles against plain global computations."""

from __future__ import annotations

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from tripmart.operators.keys import assign_surrogate_keys


def test_surrogate_keys_equal_global_row_number(spark):
    rows = [(k % 97, None if k % 13 == 0 else f"t{k % 5}", k) for k in range(3000)]
    df = spark.createDataFrame(rows, "a bigint, b string, c bigint")
    order = [F.col("a"), F.col("b").asc_nulls_last(), F.col("c")]
    for buckets in (1, 7, 32):
        got = {(r["a"], r["b"], r["c"]): r["sk"] for r in
               assign_surrogate_keys(df, "sk", order, start_after=100, buckets=buckets).collect()}
        # A global window is fine on these few test rows: it is the plain definition being checked.
        want = {(r["a"], r["b"], r["c"]): r["sk"] for r in
                df.withColumn("sk", F.row_number().over(Window.orderBy(*order)) + 100).collect()}
        assert got == want


def test_surrogate_keys_stay_unique_on_many_wide_rows(spark, tmp_path):
    n = 200_000
    rows = spark.range(n).select(F.xxhash64("id").alias("a"), F.col("id"), F.md5(F.col("id").cast("string")).alias("t"))
    for buckets in (4, 16, 200):
        path = str(tmp_path / str(buckets))
        assign_surrogate_keys(rows, "sk", [F.col("a"), F.col("id")], buckets=buckets).write.parquet(path)
        got = spark.read.parquet(path).agg(F.count("sk"), F.countDistinct("sk"), F.min("sk"), F.max("sk")).first()
        assert tuple(got) == (n, n, 1, n)
