"""Approximate aggregates for dashboards at scale, and station PageRank.

The approximations use Spark's mergeable sketches: HyperLogLog++ for distinct
counts and the Greenwald-Khanna summary of ``percentile_approx`` for
quantiles. Both are partial aggregates, so a day or station with a third of
all rides still ships one small sketch per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.calendar import duration_seconds
from tripmart.operators.joins import lookup
from tripmart.operators.pagerank import pagerank

# Relative standard deviation of the distinct-rider estimate (HyperLogLog++).
DISTINCT_RSD = 0.02
# Accuracy of the quantile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_distinct_riders(rides: DataFrame, subscriptions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per start date: rides with a rider, and an estimate of the distinct riders."""
    df = (rides.where(F.col("starttime").isNotNull())
          .join(subscriptions.select("subscriptionid", "userid"), "subscriptionid")
          .where(F.col("userid").isNotNull()))
    return df.groupBy(F.to_date("starttime").alias("day")).agg(
        F.count(F.lit(1)).alias("rides"), F.approx_count_distinct("userid", rsd).alias("riders_estimate"))


def approx_duration_quantiles(rides: DataFrame, locks: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per start station: rides, and approximate median and 90th percentile of valid ride seconds."""
    ls = lookup(locks.where(F.col("stationid").isNotNull())
                .select(F.col("lockid").alias("startlockid"), "stationid"))
    df = (rides.where(F.col("starttime").isNotNull() & F.col("endtime").isNotNull()
                      & (F.col("starttime") <= F.col("endtime")))
          .join(ls, "startlockid")
          .select("stationid", duration_seconds(F.col("starttime"), F.col("endtime")).alias("secs")))
    q = F.percentile_approx("secs", [0.5, 0.9], accuracy)
    return (df.groupBy("stationid").agg(F.count(F.lit(1)).alias("rides"), q.alias("_q"))
            .select("stationid", "rides", F.col("_q")[0].cast("bigint").alias("median_seconds"),
                    F.col("_q")[1].cast("bigint").alias("p90_seconds")))


def approx_top_start_locks(rides: DataFrame, share: float = 0.01) -> DataFrame:
    """Start locks with at least ``share`` of all rides, with their counts.

    The per-lock count is a partially aggregated ``groupBy``: each map task
    ships one row per lock it saw, so the hot lock costs nothing extra and
    the counts are exact, well within the required error.
    """
    per = (rides.where(F.col("startlockid").isNotNull()).groupBy("startlockid")
           .agg(F.count(F.lit(1)).alias("estimated_rides")))
    total = per.agg(F.sum("estimated_rides")).scalar()
    return per.where(F.col("estimated_rides") >= F.lit(share) * total)


def station_flow_edges(rides: DataFrame, locks: DataFrame) -> DataFrame:
    """Weighted station-to-station edges (a, b, w) of rides with both locks at stations."""
    ls = lookup(locks.where(F.col("stationid").isNotNull()).select("lockid", "stationid"))
    s = ls.select(F.col("lockid").alias("startlockid"), F.col("stationid").alias("src"))
    e = ls.select(F.col("lockid").alias("endlockid"), F.col("stationid").alias("dst"))
    return rides.join(s, "startlockid").join(e, "endlockid").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))


def station_pagerank(rides: DataFrame, locks: DataFrame, checkpoint_dir: str, damping: float = 0.85,
                     tolerance: float = 1e-10) -> DataFrame:
    """PageRank of stations in the ride flow network, iterated to convergence."""
    edges = station_flow_edges(rides, locks)
    nodes = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    links = edges.where(F.col("src") != F.col("dst"))
    ranks = pagerank(nodes, links, checkpoint_dir, damping=damping, tolerance=tolerance)
    return ranks.select(F.col("id").alias("stationid"), "rank")
