"""Periodic runs against a search of every period, on words made up for the test."""

from __future__ import annotations

import random

import pytest

from tripmart.llm.runs import collapse_runs, run_digests


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(6, 4 * p):
                found.setdefault((i, j + p), p)
            i = j + 1
    return sorted((a, p, b - a) for (a, b), p in found.items())


def _collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for a, p, n in runs for i in range(a + p, a + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("tile", [4, 1024])
def test_runs_equal_a_full_search(spark, tile):
    rng = random.Random(tile)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "A a " * 9]
    for _ in range(150):
        words: list[str] = []
        while len(words) < rng.choice([20, 60, 400]):
            phrase = rng.choices("abcd"[:rng.randint(1, 4)], k=rng.randint(1, 40))
            words += (phrase * rng.randint(1, 9))[:rng.randint(1, 200)]
        texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    phrase = [f"w{i}" for i in range(700)]
    texts += ["x y " * 3000, " ".join((phrase * 6)[:3500] + ["end"]), "lone word " * 7]
    rows = [(i if i % 5 else None, t, str(i), "x") for i, t in enumerate([*texts, *texts[-3:]])]
    docs = spark.createDataFrame(rows, "id int, text string, runs string, row string").repartition(3)
    got = collapse_runs(docs.withColumn("id", docs.runs.cast("int")), "id", tile=tile).collect()
    assert len(got) == len(rows)
    for r in got:
        words = (rows[r["id"]][1] or "").encode().split()
        words = [w.decode() for w in words]
        want = _runs(words)
        assert [tuple(x) for x in r["runs"]] == want, rows[r["id"]]
        assert r["collapsed"] == _collapsed(words, want)


def test_digests_name_the_longest_run(spark):
    text = "a b " * 5 + "c " * 10 + "d"
    docs = spark.createDataFrame([(1, text), (1, text), (None, "x"), (3, None)], "doc_id bigint, text string")
    got = [tuple(r)[:6] for r in run_digests(docs).collect()]
    assert sorted(got, key=str) == sorted([(1, 2, 0, 10, 2, 5000)] * 2 + [(None, 0, None, None, None, None),
                                                                          (3, 0, None, None, None, None)], key=str)
    assert run_digests(docs.limit(0)).collect() == []
