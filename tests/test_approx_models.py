"""Approximate aggregates stay within their stated bounds; PageRank and the models are checked independently."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tripmart.functions.calendar import duration_seconds
from tripmart.jobs import analytics, models
from tripmart.jobs.context import sources
from tripmart.plans import models as M


def test_distinct_riders_estimate_within_bound(spark, sf001):
    src = sources(spark, sf001)
    exact = (src.rides.where(F.col("starttime").isNotNull()).join(src.subscriptions, "subscriptionid")
             .where(F.col("userid").isNotNull()).groupBy(F.to_date("starttime").alias("day"))
             .agg(F.count_distinct("userid").alias("exact"), F.count(F.lit(1)).alias("n")))
    est = analytics.approx_daily_distinct_riders(spark, sf001)
    bad = (est.join(exact, "day", "full").where(
        F.col("exact").isNull() | F.col("riders_estimate").isNull() | (F.col("rides") != F.col("n"))
        | (F.abs(F.col("riders_estimate") - F.col("exact")) > 0.15 * F.col("exact"))).count())
    assert bad == 0


def test_duration_quantiles_rank_within_bound(spark, sf001):
    src = sources(spark, sf001)
    locks = src.locks.where(F.col("stationid").isNotNull()).select(F.col("lockid").alias("startlockid"), "stationid")
    secs = (src.rides.where(F.col("starttime") <= F.col("endtime")).join(locks, "startlockid")
            .select("stationid", duration_seconds(F.col("starttime"), F.col("endtime")).alias("s")))
    values = {}
    for r in secs.collect():
        values.setdefault(r["stationid"], []).append(r["s"])
    for r in analytics.approx_duration_quantiles(spark, sf001).collect():
        vs = sorted(values[r["stationid"]])
        n = len(vs)
        assert r["rides"] == n
        for p, v in ((0.5, r["median_seconds"]), (0.9, r["p90_seconds"])):
            assert v in vs
            lo, hi = vs.index(v) + 1, n - vs[::-1].index(v)
            tol = max(1, 0.01 * n)
            assert lo - tol <= p * n <= hi + tol


def test_top_start_locks_bounds(spark, sf001):
    rides = sources(spark, sf001).rides.where(F.col("startlockid").isNotNull())
    n = rides.count()
    counts = {r[0]: r[1] for r in rides.groupBy("startlockid").count().collect()}
    got = {r[0]: r[1] for r in analytics.approx_top_start_locks(spark, sf001).collect()}
    assert 1 in got
    for lock, c in counts.items():
        if c >= 0.01 * n:
            assert lock in got
    for lock, est in got.items():
        assert counts[lock] >= 0.005 * n and abs(est - counts[lock]) <= 0.001 * n


def test_pagerank_matches_dense_power_iteration(spark, sf001):
    src = sources(spark, sf001)
    locks = {r[0]: r[1] for r in src.locks.where(F.col("stationid").isNotNull()).collect()}
    pairs = [(locks.get(r[0]), locks.get(r[1])) for r in src.rides.select("startlockid", "endlockid").collect()]
    pairs = [(a, b) for a, b in pairs if a is not None and b is not None]
    nodes = sorted({x for p in pairs for x in p})
    ix = {s: i for i, s in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in pairs:
        if a != b:
            w[ix[a], ix[b]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        flow = (r[out > 0] / out[out > 0]) @ w[out > 0]
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    got = {row["stationid"]: row["rank"] for row in analytics.station_pagerank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for s in nodes:
        assert abs(got[s] - r[ix[s]]) < 1e-8


def _held_out_rmse(scored, train_mean):
    return scored.agg(
        F.sqrt(F.avg(F.pow(F.log1p("predicted_seconds") - F.log1p("duration_seconds"), 2))).alias("model"),
        F.sqrt(F.avg(F.pow(F.lit(train_mean) - F.log1p("duration_seconds"), 2))).alias("const")).first()


def test_duration_model_no_worse_than_constant_on_the_tables(spark, sf001):
    # Ride durations in the test tables do not depend on the features, so the model can only tie the constant.
    scored = models.ride_duration_model(spark, sf001)
    train = sources(spark, sf001).rides.where(F.col("starttime") <= F.col("endtime"))
    train_mean = (train.where(~M.holdout_flag("rideid"))
                  .agg(F.avg(F.log1p(duration_seconds(F.col("starttime"), F.col("endtime"))))).first()[0])
    err = _held_out_rmse(scored, train_mean)
    assert scored.count() > 0 and err["model"] <= err["const"] * 1.01


def test_duration_model_learns_a_planted_effect(spark):
    # Made-up rides whose duration depends on the start hour and the weather, plus noise.
    rng = np.random.default_rng(7)
    rows = []
    for i in range(4000):
        hour, wsk = int(rng.integers(0, 24)), int(rng.integers(1, 5))
        secs = int(300 * (1 + (hour >= 17)) * (1 + 0.5 * (wsk == 1)) * math.exp(rng.normal(0, 0.1)))
        rows.append((i, int(rng.integers(1, 6)), hour, int(rng.integers(0, 7)), wsk, secs))
    feats = spark.createDataFrame(rows, "rideid bigint, stationid bigint, hour int, weekday int, weather_sk bigint, "
                                        "duration_seconds bigint")
    scored = M.ride_duration_model(feats)
    train_mean = feats.where(~M.holdout_flag("rideid")).agg(F.avg(F.log1p("duration_seconds"))).first()[0]
    err = _held_out_rmse(scored, train_mean)
    assert err["model"] < 0.5 * err["const"]


def test_demand_forecast_one_row_per_station_for_the_next_day(spark, sf001):
    fc = models.station_demand_forecast(spark, sf001)
    rows = fc.collect()
    assert rows and len({r["stationid"] for r in rows}) == len(rows)
    assert len({r["forecast_date"] for r in rows}) == 1
    assert all(r["predicted_departures"] >= 0 for r in rows)
