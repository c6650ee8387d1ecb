"""Sequence operators against brute force, with a hot key, day boundaries and ties."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tripmart.operators.sequences import next_in_sequence, session_starts


def _made_up_starts():
    # Made-up ride starts: key 1 is hot (most rows, sessions across midnight); gaps of exactly 30 minutes occur.
    rng = np.random.default_rng(3)
    base = dt.datetime(2023, 1, 1, 22, 0)
    rows = []
    for key, n in ((1, 900), (2, 40), (3, 1)):
        t = base
        for _ in range(n):
            step = int(rng.choice([0, 600, 1800, 1801, 7200, 40000]))
            t = t + dt.timedelta(seconds=step)
            rows.append((key, t))
    return rows


def _brute_sessions(rows, gap):
    out = {}
    for key in {k for k, _ in rows}:
        ts = sorted(t for k, t in rows if k == key)
        start = None
        prev = None
        for t in ts:
            if prev is None or (t - prev).total_seconds() > gap:
                start = t
            out.setdefault((key, t), set()).add(start)
            prev = t
    return out


def test_session_starts_match_brute_force(spark):
    rows = _made_up_starts()
    df = spark.createDataFrame(rows, "k bigint, ts timestamp_ntz")
    got = {(r["k"], r["ts"]): r["session_start"] for r in session_starts(df, "k", "ts", 1800).collect()}
    want = _brute_sessions(rows, 1800)
    assert len(got) == len(want)
    assert all(got[k] in want[k] and len(want[k]) == 1 for k in want)


def test_next_in_sequence_matches_brute_force(spark):
    rows = [(k, i, t) for i, (k, t) in enumerate(_made_up_starts())]
    rows += [(1, 10_000, None), (1, 10_001, None), (2, 10_002, None)]
    df = spark.createDataFrame(rows, "k bigint, id bigint, ts timestamp_ntz")
    got = {r["id"]: r["next_id"] for r in next_in_sequence(
        df, "k", [F.asc_nulls_last("ts"), F.col("id")], F.to_date("ts"), ["id"]).collect()}
    want = {}
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key),
                     key=lambda r: (r[2] is None, r[2] or dt.datetime.min, r[1]))
        for a, b in zip(seq, seq[1:] + [None]):
            want[a[1]] = b[1] if b else None
    assert got == want


def test_previous_and_position_match_brute_force(spark):
    from tripmart.operators.sequences import position_in_sequence, previous_in_sequence
    rows = [(k, i, t) for i, (k, t) in enumerate(_made_up_starts())]
    df = spark.createDataFrame(rows, "k bigint, id bigint, ts timestamp_ntz")
    order = [F.col("ts"), F.col("id")]
    prev = {r["id"]: r["previous_id"] for r in previous_in_sequence(df, "k", order, F.to_date("ts"), ["id"]).collect()}
    pos = {r["id"]: (r["position"], r["length"]) for r in position_in_sequence(df, "k", order, F.to_date("ts")).collect()}
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: (r[2], r[1]))
        for i, r in enumerate(seq):
            assert prev[r[1]] == (seq[i - 1][1] if i else None)
            assert pos[r[1]] == (i + 1, len(seq))
