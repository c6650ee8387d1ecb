"""Weighted PageRank by power iteration on DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.joins import lookup
from tripmart.sources.storage import SnapshotStore

# Iterations chained into one plan before the ranks are written and the change is checked.
ROUNDS_PER_STEP = 8
# Id of the helper vertex that collects the rank of nodes without out-links.
HUB = -(2 ** 63)


def pagerank(nodes: DataFrame, links: DataFrame, work_dir: str, damping: float = 0.85, tolerance: float = 1e-10,
             max_iterations: int = 2000) -> DataFrame:
    """Ranks of ``nodes`` (bigint column id) under weighted ``links`` (src, dst, w), summing to 1.

    r(b) = (1-d)/N + d * (sum_a r(a) w(a,b)/out(a) + D/N), D being the rank of
    nodes without out-links. D is carried by a helper vertex: every such node
    links to it with weight 1, and it links to every node with weight 1/N, so
    one iteration is a single join of the ranks with the link table and a
    grouped sum, with no global aggregate or driver round trip. At the fixed
    point the helper holds exactly D, so the ranks solve the equation above.

    Every ``ROUNDS_PER_STEP`` iterations the ranks are written to ``work_dir``
    (cutting the lineage) and the largest change is checked; iteration stops
    when no rank changes by more than ``tolerance``. Ranks that still change
    after ``max_iterations`` raise an error.
    """
    spark = nodes.sparkSession
    store = SnapshotStore(spark, work_dir)
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(None).cast("double").alias("rank")).limit(0)
    out_w = links.groupBy("src").agg(F.sum("w").alias("_out"))
    normal = links.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p"))
    dangling = nodes.join(out_w.select(F.col("src").alias("id")), "id", "left_anti").select(
        F.col("id").alias("src"), F.lit(HUB).cast("bigint").alias("dst"), F.lit(1.0).alias("p"))
    spread = nodes.select(F.lit(HUB).cast("bigint").alias("src"), F.col("id").alias("dst"), F.lit(1.0 / n).alias("p"))
    link_table = store.write("links", normal.unionByName(dangling).unionByName(spread))
    all_ids = store.write("nodes", nodes.select("id").unionByName(
        spark.range(1).select(F.lit(HUB).cast("bigint").alias("id"))))
    ids = lookup(all_ids)
    ranks = all_ids.select("id", F.when(F.col("id") == HUB, F.lit(0.0)).otherwise(F.lit(1.0 / n)).alias("rank"))
    base = (1.0 - damping) / n
    done = 0
    while done < max_iterations:
        cur = ranks
        last = ranks
        for _ in range(ROUNDS_PER_STEP):
            last = cur
            flow = (cur.join(link_table, cur.id == link_table.src).groupBy("dst")
                    .agg(F.sum(F.col("rank") * F.col("p")).alias("_in")))
            inflow = F.coalesce(F.col("_in"), F.lit(0.0))
            cur = (ids.join(flow, ids.id == flow.dst, "left")
                   .select("id", F.when(F.col("id") == HUB, inflow)
                           .otherwise(F.lit(base) + F.lit(damping) * inflow).alias("rank")))
        done += ROUNDS_PER_STEP
        written = store.write("ranks", cur.join(last.withColumnRenamed("rank", "_last"), "id")
                              .select("id", "rank", F.abs(F.col("rank") - F.col("_last")).alias("_delta")))
        change = written.agg(F.max("_delta")).first()[0]
        ranks = written.select("id", "rank")
        if change is not None and change <= tolerance:
            break
    else:
        raise RuntimeError(f"PageRank still changes by {change} after {max_iterations} iterations")
    return ranks.where(F.col("id") != HUB)
