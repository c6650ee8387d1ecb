"""Time-clustered storage of rides, so that date-range reads skip unrelated files.

The copy is partitioned by start year (NULL start times in their own
partition) and range-partitioned on the start time before writing, so each
file holds a narrow time range and its Parquet row groups carry tight
min/max statistics: a range filter prunes whole year folders and skips row
groups inside the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.calendar import month_label
from tripmart.operators.joins import lookup


def layout_by_time(rides: DataFrame, path: str, time_col: str = "starttime", files_per_year: int = 4) -> None:
    """Write ``rides`` clustered by ``time_col`` under ``path`` (which must not exist), partitioned by ``start_year``."""
    spark = rides.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), files_per_year)
    (rides.withColumn("start_year", F.year(time_col))
     .repartitionByRange(n, F.col("start_year").asc_nulls_last(), F.col(time_col).asc_nulls_last())
     .sortWithinPartitions("start_year", time_col)
     .write.mode("errorifexists").partitionBy("start_year").parquet(path))


def read_time_range(spark: SparkSession, path: str, start: str, end: str, time_col: str = "starttime") -> DataFrame:
    """Rows of a time-clustered copy with ``start <= time < end``; year folders outside the range are pruned."""
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    years = F.col("start_year").between(F.year(lo), F.year(hi))
    return spark.read.parquet(path).where(years & (F.col(time_col) >= lo) & (F.col(time_col) < hi))


def layout_summary(copy: DataFrame, time_col: str = "starttime") -> DataFrame:
    """Rows and time bounds per stored year."""
    return (copy.groupBy(F.col("start_year").cast("int").alias("start_year"))
            .agg(F.count(F.lit(1)).alias("rides"), F.min(time_col).alias("min_starttime"),
                 F.max(time_col).alias("max_starttime")))


# ---------------------------------------------------------------- time and zipcode together

#: Bits of each dimension's place on the curve: 16 steps of time and 16 of zipcode.
CURVE_BITS = 4
RIDES_PER_FILE = 1_000_000
LEAST_FILES = 64


def _steps(values: DataFrame, column: str) -> DataFrame:
    """``column, step``: the distinct values in order, dealt into steps of about equally many rides."""
    order = Window.orderBy(F.col(column).asc_nulls_last())
    before = F.coalesce(F.sum("rides").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("rides").over(Window.partitionBy())
    return values.select(column, F.floor(before * 2 ** CURVE_BITS / total).cast("int").alias("step"))


def layout_by_time_and_zipcode(rides: DataFrame, path: str, index_path: str) -> DataFrame:
    """Write ``rides`` (with ``starttime`` and ``start_zipcode``) so that a filter on either alone skips most files.

    Days and zipcodes are numbered in order, and the bits of both numbers
    interleaved: along that curve neighbours are near in both. Files are ranges
    of the curve, of about equal size, as busy places split by time. The index
    has ``file, filter_column, value, rides``: which months and zipcodes each
    file holds. Both paths must not exist. Returns the index.

    Days and zipcodes are few however many rides there are, so numbering them
    in one task is cheap.
    """
    spark = rides.sparkSession
    rides = rides.withColumn("_day", F.to_date("starttime"))
    counts = rides.groupBy("_day", "start_zipcode").agg(F.count(F.lit(1)).alias("rides")).checkpoint()
    n = max(LEAST_FILES, counts.agg(F.coalesce(F.sum("rides"), F.lit(0))).first()[0] // RIDES_PER_FILE)
    days, zips = (_steps(counts.groupBy(c).agg(F.sum("rides").alias("rides")), c).toDF(f"_{name}", f"_{name}_step")
                  for c, name in (("_day", "d"), ("start_zipcode", "z")))
    places = (counts.join(days, F.col("_day").eqNullSafe(F.col("_d")))
              .join(zips, F.col("start_zipcode").eqNullSafe(F.col("_z"))))
    bit = lambda c, i: F.shiftleft(F.shiftright(F.col(c), i).bitwiseAND(F.lit(1)), 2 * i + (c == "_z_step"))
    curve = sum((bit(c, i) for c in ("_d_step", "_z_step") for i in range(CURVE_BITS)), F.lit(0))
    places = places.select("_d", "_z", curve.alias("_curve"))
    placed = rides.join(lookup(places), F.col("_day").eqNullSafe(F.col("_d")) & F.col("start_zipcode").eqNullSafe(F.col("_z")))
    (placed.drop("_day", "_d", "_z").repartitionByRange(int(n), "_curve", F.col("starttime").asc_nulls_last(), "rideid")
     .sortWithinPartitions("starttime").drop("_curve").write.mode("errorifexists").parquet(path))
    values = F.array(F.struct(F.lit("start_month").alias("filter_column"), month_label(F.col("starttime")).alias("value")),
                     F.struct(F.lit("start_zipcode").alias("filter_column"), F.col("start_zipcode").alias("value")))
    index = (spark.read.parquet(path).select(F.input_file_name().alias("file"), F.inline(values))
             .groupBy("file", "filter_column", "value").agg(F.count(F.lit(1)).alias("rides")))
    index.write.mode("errorifexists").parquet(index_path)
    return spark.read.parquet(index_path)


def read_by_index(spark: SparkSession, path: str, index: DataFrame, filter_column: str, value: str | None) -> DataFrame:
    """The rides of one month or start zipcode; only the files that the index names are opened."""
    hits = index.where((F.col("filter_column") == filter_column) & F.col("value").eqNullSafe(F.lit(value)))
    files = [r[0] for r in hits.select("file").distinct().collect()]
    column = month_label(F.col("starttime")) if filter_column == "start_month" else F.col(filter_column)
    schema = spark.read.parquet(path).schema
    found = spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
    return found.where(column.eqNullSafe(F.lit(value)))


def files_by_filter(index: DataFrame) -> DataFrame:
    """``filter_column, value, rides, files, files_read``: how many files a filter on each value alone opens."""
    files = index.select("file").distinct().count()
    return index.groupBy("filter_column", "value").agg(
        F.sum("rides").alias("rides"), F.lit(files).cast("bigint").alias("files"), F.count(F.lit(1)).alias("files_read"))
