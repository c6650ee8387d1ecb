"""Order-insensitive comparison of a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

SOURCE_TABLES = ["stations", "lock_slots", "vehicles", "bikelots", "bike_types", "riders", "subscriptions",
                 "bike_rides", "weather_files", "address_changes", "vehicle_service"]


def duckdb_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2 ** 53 else v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def normalized(rows, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def spark_vs_sql(df, con, sql: str):
    """Differences (missing in Spark, extra in Spark) between a DataFrame and SQL, by the DataFrame's columns."""
    cols = df.columns
    spark_rows = [r.asDict() for r in df.collect()]
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    sql_rows = [dict(zip(names, r)) for r in cur.fetchall()]
    a, b = normalized(spark_rows, cols), normalized(sql_rows, cols)
    return b - a, a - b
