"""Occupied and free docking slots, against a count of every lock in every hour."""

from __future__ import annotations

import datetime as dt
import random

from tripmart.plans.docks import station_idle_capacity

HOUR = dt.timedelta(hours=1)


def _expected(rides, locks, service):
    starts = [r[1] for r in rides if r[1]]
    hour, out = min(starts).replace(minute=0), {}
    limits = {lock: (first or dt.date.min, last or dt.date.max) for lock, first, last in service}
    events = [(r[0], r[1], 0) for r in rides] + [(r[2], r[3], 1) for r in rides]
    while hour <= max(starts):
        for lock, station in locks:
            first, last = limits.get(lock, (dt.date.min, dt.date.max))
            if station is None or not first <= hour.date() <= last:
                continue
            past = [(at, arrival) for where, at, arrival in events
                    if where == lock and at and at < hour + HOUR and first <= at.date() <= last]
            taken = max(past)[1] if past else 0
            a, b = out.get((station, hour), (0, 0))
            out[station, hour] = (a + taken, b + 1 - taken)
        hour += HOUR
    return out


def test_counts_equal_every_lock_in_every_hour(spark):
    rnd = random.Random(5)
    day = dt.date(2021, 3, 1)
    locks = [(k, None if k == 9 else k % 3) for k in range(10)]
    # Made-up service days, some unlimited, some outside the rides' span, one reversed.
    service = [(0, None, day), (1, day + dt.timedelta(1), None), (2, day + dt.timedelta(1), day + dt.timedelta(2)),
               (3, None, day - dt.timedelta(3)), (4, day + dt.timedelta(40), None), (5, None, None), (99, day, day),
               (6, day + dt.timedelta(2), day)]
    moment = lambda: rnd.choice([None, *[dt.datetime(2021, 3, 1, 5) + dt.timedelta(minutes=20 * rnd.randrange(250))
                                         for _ in range(9)]])
    lock = lambda: rnd.choice([None, 99, *range(10), *range(10)])
    rides = [(lock(), moment(), lock(), moment()) for _ in range(400)]
    rides.append((1, dt.datetime(2021, 3, 2, 7), 7, dt.datetime(2021, 2, 20)))  # ends before the first hour
    got = station_idle_capacity(
        spark.createDataFrame(rides, "startlockid bigint, starttime timestamp_ntz, endlockid bigint, endtime timestamp_ntz"),
        spark.createDataFrame(locks, "lockid bigint, stationid bigint"),
        spark.createDataFrame(service, "lockid bigint, installedon date, removedon date")).collect()
    assert {(r["stationid"], r["hour"]): (r["occupied"], r["free"]) for r in got} == _expected(rides, locks, service)
    assert len(got) == len({(r["stationid"], r["hour"]) for r in got})


def test_no_rides_give_no_hours(spark):
    rides = spark.createDataFrame([], "startlockid bigint, starttime timestamp_ntz, endlockid bigint, endtime timestamp_ntz")
    locks = spark.createDataFrame([(1, 1)], "lockid bigint, stationid bigint")
    service = spark.createDataFrame([], "lockid bigint, installedon date, removedon date")
    assert station_idle_capacity(rides, locks, service).count() == 0
