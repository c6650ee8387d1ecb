"""Routes, rebalancing, address moves, open data and text timestamps against simple searches, on made-up rows."""

from __future__ import annotations

import datetime as dt
import heapq
import random
from collections import Counter, defaultdict

import pytest

from tripmart.jobs.documents import add_text_documents
from tripmart.plans.moves import ADDRESS, client_moves
from tripmart.plans.open_data import open_trips
from tripmart.plans.rebalancing import rebalancing_moves
from tripmart.plans.routes import quickest_routes
from tripmart.sources.storage import SnapshotStore


def test_routes_equal_dijkstra(spark):
    rng = random.Random(1)
    edges = {(rng.randrange(30), rng.randrange(25)): rng.choice([0, 1, 2, 5, 9]) for _ in range(90)}
    best, queue = {}, [(0, 0, 1)]
    while queue:
        s, r, x = heapq.heappop(queue)
        if x not in best:
            best[x] = (s, r)
            for (a, b), w in edges.items():
                if a == x:
                    heapq.heappush(queue, (s + w, r + 1, b))
    want = {(x, s, r, min((a for (a, b), w in edges.items() if b == x and best.get(a) == (s - w, r - 1)), default=None))
            for x, (s, r) in best.items()}
    trips = spark.createDataFrame([(*k, v) for k, v in edges.items()] + [(1, 77, None)],
                                  "start_stationid bigint, end_stationid bigint, median_seconds bigint")
    assert {tuple(r) for r in quickest_routes(trips, 1).collect()} == want
    with pytest.raises(RuntimeError):
        quickest_routes(trips, 1, most_rounds=1)
    assert [tuple(r) for r in quickest_routes(trips.limit(0), 5).collect()] == [(5, 0, 0, None)]


def test_moves_pair_the_two_lines_bike_by_bike(spark):
    rng = random.Random(7)
    names = {i: rng.choice(["Noord", " noord", "OOST", None, " "]) for i in range(40)}
    flow = [(i, dt.date(2022, 1, d), rng.randint(-6, 6)) for i in range(45) for d in (1, 2)]
    want = Counter()
    for day in (1, 2):
        for district in ("noord", "oost"):
            here = [(i, n) for i, d, n in flow if d.day == day and (names.get(i) or "").strip().lower() == district]
            line = lambda sign: [i for n, i in sorted((-sign * n, i) for i, n in here if sign * n > 0) for _ in range(-n)]
            want.update((day, a, b) for a, b in zip(line(1), line(-1)))
    got = rebalancing_moves(spark.createDataFrame(flow, "stationid bigint, day date, net bigint"),
                            spark.createDataFrame(list(names.items()), "stationid bigint, district string")).collect()
    assert {(r["day"].day, r["from_stationid"], r["to_stationid"]): r["bikes"] for r in got} == dict(want)


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_only_moves_put_their_address_in_force(spark):
    rng = random.Random(3)
    address = lambda: (rng.choice(["Kerkstraat", "kerk straat", "Kerkstrat", "Krkstrat", "Dam", None]), rng.choice(["1", "1", "2"]),
                       "2000", rng.choice(["Gent", "gent ", "Gnt", None]), rng.choice(["BE", "BE", "be", "NL"]))
    riders = {u: address() for u in range(30)}
    changes = [(u, dt.datetime(2022, 1, rng.randint(1, 9)), *address()) for u in range(33) for _ in range(6)]
    plain = lambda a: ["".join((x or "").lower().split()) for x in a]
    none_first = lambda c: [(x is not None, x or "") for x in c[2:]]
    force, want = {u: plain(a) for u, a in riders.items()}, set()
    for c in sorted(set(changes), key=lambda c: (c[0], c[1], none_first(c))):
        if c[0] in force:
            old, new = force[c[0]], plain(c[2:])
            moved = old[1:3] != new[1:3] or old[4] != new[4] or _edits(old[0], new[0]) + _edits(old[3], new[3]) > 2
            force[c[0]] = new if moved else old
            want.add((*c, moved))
    text = ", ".join(f"{c} string" for c in ADDRESS)
    got = client_moves(spark.createDataFrame(changes, f"userid bigint, changed_at timestamp_ntz, {text}"),
                       spark.createDataFrame([(u, *a) for u, a in riders.items()], f"userid bigint, {text}")).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_no_published_row_stands_for_few_riders(spark):
    rng = random.Random(9)
    places = {i: (str(i), f"d{i % 3}") for i in range(1, 9)}
    rides = [(rng.choice([None, dt.datetime(2022, rng.randint(1, 3), 5)]) if i % 20 == 0 else dt.datetime(2022, 1 + (i % 40 == 1), 5),
              rng.choice([1, 1, 2, *range(1, 9), 99, None]), rng.choice([1, 2, 2, *range(1, 9), 99, None]), rng.randrange(25)) for i in range(500)]
    left, want = [r for r in rides if r[0] and r[3] != 0], set()
    for level in (1, 2, 3):
        groups = defaultdict(list)
        for r in left:
            ends = [places.get(x, (None, None))[level - 1] if level < 3 else None for x in r[1:3]]
            if level == 3 or None not in ends:
                groups[(f"{r[0]:%Y-%m}", *ends)].append(r)
        for key, held in groups.items():
            riders = {r[3] % 12 for r in held}
            if len(riders) >= 5:
                want.add((level, *key, len(held), len(riders)))
                for r in held:
                    left.remove(r)
    published, withheld = open_trips(
        spark.createDataFrame(rides, "starttime timestamp_ntz, startlockid bigint, endlockid bigint, subscriptionid bigint"),
        spark.createDataFrame([(i, i) for i in places] + [(98, None)], "lockid bigint, stationid bigint"),
        spark.createDataFrame([(i, d) for i, (_, d) in places.items()] + [(None, "Onbekend")], "lockid bigint, station_district string"),
        spark.createDataFrame([(i, i % 12 if i else None) for i in range(25)], "subscriptionid bigint, userid bigint"))
    assert {tuple(r) for r in published.collect()} == want and {x[0] for x in want} == {1, 2, 3}
    assert withheld.first()[0] == len(left)


def test_text_times_join_a_collection_of_real_ones(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    time = dt.datetime(2021, 3, 4, 8, 15, 0, 120000)
    add_text_documents(store, spark.createDataFrame([(1, time, None)], "rideid int, starttime timestamp_ntz, endtime timestamp_ntz"))
    texts = [(2, "2021-03-04T08:15:00.12", "onbekend"), (3, "2021-03-04 08:15:00.12", None), (4, None, "")]
    done = add_text_documents(store, spark.createDataFrame(texts, "rideid int, starttime string, endtime string"))
    got = {r["rideid"]: (r["starttime"], r["endtime"], r["unreadable"]) for r in done.collect()}
    assert got == {1: (time, None, False), 2: (time, None, True), 3: (time, None, False), 4: (None, None, True)}
    again = add_text_documents(SnapshotStore(spark, str(tmp_path / "again")), done)
    assert {r["rideid"]: (r["starttime"], r["endtime"], r["unreadable"]) for r in again.collect()} == got
