"""Dense surrogate keys without a single-task global sort, and rows dealt over tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.sources.storage import stored

# Rows that a task sorts or hashes at once; ten million rows make forty tasks.
ROWS_PER_TASK = 250_000


def dealt_by_key(rows: DataFrame, key: str, count: int) -> DataFrame:
    """``rows`` (about ``count``) dealt by ``key`` over so many tasks that one task's share does not grow with them.

    Grouping or deduplicating by ``key`` afterwards needs no further shuffle.
    The size of a shuffle says little about the memory its rows take once they
    are unpacked, so partitions are counted in rows.
    """
    tasks = max(-(-count // ROWS_PER_TASK), rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(tasks, key)


def assign_surrogate_keys(rows: DataFrame, key_col: str, order_by: list[Column], start_after: int = 0,
                          buckets: int | None = None) -> DataFrame:
    """Number ``rows`` ``start_after + 1, start_after + 2, ...`` in the order ``order_by``.

    ``order_by`` must be a total order (unique over ``rows``) so keys are
    deterministic and a recomputed task yields the same numbers. A global
    ``row_number()`` would sort everything in one task; instead the rows are
    range-partitioned on the order, numbered inside each range, and shifted by
    the sizes of the ranges before them. Only one row per range (the range
    sizes) is ever gathered, so the cost is one range shuffle whatever the size.

    The rows are stored with their range. Range boundaries are sampled
    anew each time Spark plans the shuffle, so sizes and row numbers taken from
    two plans would belong to different ranges, and keys would repeat.
    """
    spark = rows.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(rows.repartitionByRange(n, *order_by).withColumn("_bucket", F.spark_partition_id()))
    numbered = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_by)))
    sizes = numbered.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range: a window without partitioning is bounded by the range count.
    offsets = sizes.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_bucket")
            .withColumn(key_col, (F.lit(start_after) + F.col("_offset") + F.col("_rn")).cast("bigint"))
            .drop("_bucket", "_rn", "_offset"))


def max_key(df: DataFrame, key_col: str) -> int:
    """Largest key in a table, 0 when empty (one scalar is gathered)."""
    value = df.agg(F.max(key_col)).first()[0]
    return int(value) if value is not None else 0
