"""The prefix trie against one built in memory, on chat turns made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tripmart.llm.prefixes import prefix_trie


def _trie(convs: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for c, turns in sorted(convs.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    below = lambda node: [m for m in members if m[:len(node)] == node]
    children = lambda node: [m for m in members if len(m) == len(node) + 1 and m[:-1] == node]
    rows = []
    for node, held in members.items():
        ends = ",".join(str(c) for c in held if len(convs[c]) == len(node))
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode().split()) for m in below(node) if m)
        rows.append((held[0], len(node), members[node[:-1]][0] if node else None, len(held), len(children(node)),
                     sum(not children(m) for m in below(node)), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("most_cells", [2, 1 << 20])
def test_trie_equals_one_built_in_memory(spark, most_cells):
    rng = random.Random(4)
    convs = {c: [(rng.choice(["user", ""]), rng.choice(["a b", "", "c\td  e"])) for _ in range(rng.randint(0, 5))]
             for c in range(-20, 300)}
    convs |= {c: [("user", "a common start"), ("assistant", "x y")] for c in range(4000, 9000, 37)}
    convs[400] = convs[401] = [("user", str(i)) for i in range(40)]
    convs[402] = [("user", str(i)) for i in range(30)] + [("user", "other")] * 25
    rows = [(c, i or None, r or None, t or None, 0, 1) for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", 0, 1)],
                                  "conv_id bigint, turn int, role string, text string, depth int, k1 int").repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*convs, None]], "conv_id bigint")
    got = [tuple(r) for r in prefix_trie(turns, ids, most_cells).collect()]
    assert sorted(got, key=str) == sorted(_trie(convs), key=str)


def test_few_or_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    assert prefix_trie(turns).collect() == []
    alone = prefix_trie(turns, spark.createDataFrame([(7,), (7,)], "conv_id int")).collect()
    assert [tuple(r) for r in alone] == _trie({7: []})
