"""Per-entity sequences (next row, sessions) that stay balanced when one entity is hot.

A window partitioned only by the entity sorts all of that entity's rows in
one task. Here the rows are first split into (entity, bucket) partitions,
where the bucket is a coarse, order-preserving function of the sequence order
(the day of a timestamp); the neighbour or session logic runs inside those
partitions, and only the rows at bucket boundaries are stitched through a
summary with one row per (entity, bucket). That summary is bounded by the
calendar span per entity, not by the number of rows, so an entity holding a
third of all rows is spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def neighbour_in_sequence(df: DataFrame, key: str, order: list[Column], bucket: Column, cols: list[str],
                          direction: str = "next") -> DataFrame:
    """Add ``<direction>_<col>``: the values of the next (or previous) row of the same ``key`` under ``order``.

    ``order`` must be a total order within a key, and ``bucket`` must not
    decrease along it (NULL buckets sort last). Rows without such a neighbour
    get NULLs.
    """
    ahead = direction == "next"
    shift = F.lead if ahead else F.lag
    b = df.withColumn("_b", bucket)
    w_local = Window.partitionBy(key, "_b").orderBy(*order)
    local = b.select("*", shift(F.lit(True)).over(w_local).isNull().alias("_edge"),
                     *[shift(c).over(w_local).alias(f"_n_{c}") for c in cols])
    # The row at the far edge of each (key, bucket) in the other direction: the one the neighbouring bucket needs.
    other = F.lag if ahead else F.lead
    edges = (b.select(key, "_b", other(F.lit(True)).over(w_local).isNull().alias("_keep"), *cols)
             .where(F.col("_keep")).drop("_keep"))
    w_buckets = Window.partitionBy(key).orderBy(F.col("_b").asc_nulls_last())
    across = edges.select(key, "_b", *[shift(c).over(w_buckets).alias(f"_f_{c}") for c in cols])
    out = local.join(across, [key, "_b"], "left")
    for c in cols:
        out = out.withColumn(f"{direction}_{c}", F.when(F.col("_edge"), F.col(f"_f_{c}")).otherwise(F.col(f"_n_{c}")))
    return out.drop("_b", "_edge", *[f"_n_{c}" for c in cols], *[f"_f_{c}" for c in cols])


def next_in_sequence(df: DataFrame, key: str, order: list[Column], bucket: Column, cols: list[str]) -> DataFrame:
    """Add ``next_<col>``: the values of the next row of the same ``key`` (NULL for the last)."""
    return neighbour_in_sequence(df, key, order, bucket, cols, "next")


def previous_in_sequence(df: DataFrame, key: str, order: list[Column], bucket: Column, cols: list[str]) -> DataFrame:
    """Add ``previous_<col>``: the values of the previous row of the same ``key`` (NULL for the first)."""
    return neighbour_in_sequence(df, key, order, bucket, cols, "previous")


def position_in_sequence(df: DataFrame, key: str, order: list[Column], bucket: Column) -> DataFrame:
    """Add ``position`` (1, 2, ... along ``order`` within ``key``) and ``length`` (rows of the key).

    Positions are numbered inside each (key, bucket) and shifted by the row
    counts of the key's earlier buckets.
    """
    b = df.withColumn("_b", bucket)
    local = b.withColumn("_rn", F.row_number().over(Window.partitionBy(key, "_b").orderBy(*order)))
    sizes = b.groupBy(key, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w_buckets = Window.partitionBy(key).orderBy(F.col("_b").asc_nulls_last())
    offsets = sizes.select(key, "_b",
                           F.coalesce(F.sum("_n").over(w_buckets.rowsBetween(Window.unboundedPreceding, -1)),
                                      F.lit(0)).alias("_off"),
                           F.sum("_n").over(Window.partitionBy(key)).alias("length"))
    return (local.join(offsets, [key, "_b"])
            .withColumn("position", (F.col("_off") + F.col("_rn")).cast("int"))
            .drop("_b", "_rn", "_off"))


def session_starts(df: DataFrame, key: str, ts: str, gap_seconds: int, bucket: Column | None = None) -> DataFrame:
    """Add ``session_start``: the start of the session each row belongs to.

    A new session begins at a row whose ``ts`` is more than ``gap_seconds``
    after the previous row's ``ts`` of the same key (or that has no previous
    row). Rows with NULL key or ``ts`` are not allowed. The default bucket is
    the day of ``ts``.
    """
    bucket = F.to_date(ts) if bucket is None else bucket
    b = df.withColumn("_b", bucket)
    w_local = Window.partitionBy(key, "_b").orderBy(ts)
    w_buckets = Window.partitionBy(key).orderBy("_b")
    # Last timestamp of the previous bucket, to judge the first row of each bucket.
    ends = b.groupBy(key, "_b").agg(F.max(ts).alias("_end"))
    ends = ends.select(key, "_b", F.lag("_end").over(w_buckets).alias("_prev_end"))
    prev = F.coalesce(F.lag(ts).over(w_local), F.col("_prev_end"))
    flagged = (b.join(ends, [key, "_b"])
               .withColumn("_new", prev.isNull() | (F.timestamp_diff("SECOND", prev, F.col(ts)) > gap_seconds)))
    upto = w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = flagged.withColumn("_local_start", F.last(F.when(F.col("_new"), F.col(ts)), ignorenulls=True).over(upto))
    # Session open at the end of each bucket, carried into later buckets that start without a new session.
    opened = flagged.groupBy(key, "_b").agg(F.max(F.when(F.col("_new"), F.col(ts))).alias("_opened"))
    carried = opened.select(key, "_b", F.last("_opened", ignorenulls=True).over(
        w_buckets.rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"))
    return (flagged.join(carried, [key, "_b"])
            .withColumn("session_start", F.coalesce(F.col("_local_start"), F.col("_carried")))
            .drop("_b", "_prev_end", "_new", "_local_start", "_carried"))
