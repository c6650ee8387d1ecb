"""Duplicate lines, texts, passages and vectors against brute force, on rows made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tripmart.llm import contamination, conversations, embeddings, lines, passages, simhash

DOCS = "doc_id bigint, text string, dropped string, fingerprint string, id string"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], DOCS)


def test_deleting_a_document_gives_its_lines_to_the_next(spark):
    shared = "  A line that REPEATS"
    docs = _docs(spark, [(1, f"{shared}\nfirst"), (2, f"second\n{shared.lower()} "), (3, None), (None, shared)])
    index = lines.LineIndex(spark, shard_keys=4)
    index.insert(docs.where("doc_id = 1 or doc_id is null"))
    index.insert(docs.where("doc_id > 1"))
    texts = lambda: {r["doc_id"]: r["text"] for r in index.drop_repeated(docs).collect()}
    assert texts() == {1: f"{shared}\nfirst", 2: "second", 3: "", None: shared}
    index.delete(docs.where("doc_id = 1"))
    assert texts()[2] == f"second\n{shared.lower()} "
    assert lines.deduplicate_lines(docs.limit(0)).collect() == []


def test_cuckoo_filter_finds_what_it_holds_and_forgets():
    keys = np.random.default_rng(1).integers(-2 ** 62, 2 ** 62, 5000)
    held = lines.CuckooFilter(500)
    held.insert(keys)
    assert held.contains(keys).all()
    held.delete(keys[:2500])
    assert held.contains(keys[2500:]).all() and held.contains(keys[:2500]).mean() < 0.02


def test_large_and_small_cells_link_the_same(spark, monkeypatch):
    rng = random.Random(3)
    marks = {0, -1}
    for _ in range(8):
        x = rng.getrandbits(64)
        for _ in range(40):
            y = x
            for b in rng.sample(range(64), rng.randint(0, 4)):
                y ^= 1 << b
            marks.add(y - 2 ** 64 if y >> 63 else y)
    want = _components(sorted(marks), lambda a, b: ((a ^ b) % 2 ** 64).bit_count() <= 3)
    df = spark.createDataFrame([(m,) for m in marks], "fingerprint bigint")
    got = simhash.link_fingerprints(df).collect()
    assert _components(sorted(marks), None, [(r["a"], r["b"]) for r in got]) == want


def _components(nodes, near, links=None):
    root = {n: n for n in nodes}
    links = links if near is None else [(a, b) for a in nodes for b in nodes if a < b and near(a, b)]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def test_texts_without_words_share_a_group(spark):
    got = {r["doc_id"]: r["component_id"] for r in simhash.simhash_groups(
        _docs(spark, [(5, None), (4, ""), (9, " \n"), (7, "some other words here"), (7, "some other words here")])
    ).collect()}
    assert got == {4: 4, 5: 4, 9: 4, 7: 7}


def test_vectors_link_within_their_label(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(scale=0.25, size=8)).tolist(), i % 2) for i in range(120)]
    rows += [(200, rows[0][1], 0), (201, None, 0), (202, [0.0] * 8, 0), (203, [math.nan] * 8, 0), (204, rows[0][1], None)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<float>, label int, n string")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embeddings.near_vectors(df).collect()}
    good = {i: np.float32(v).astype(float) for i, v, label in rows if i <= 200}
    label = {i: x for i, _, x in rows}
    near = lambda a, b: label[a] == label[b] and good[a] @ good[b] / (
        np.linalg.norm(good[a]) * np.linalg.norm(good[b])) >= 0.93
    root = _components(sorted(good), near)
    want = {i: (sum(near(i, j) for j in good if j != i), root[i]) for i in good}
    assert got == want | {i: (0, i) for i in range(201, 205)}


def test_shared_passages_are_found_and_others_left_alone(spark):
    rng = random.Random(5)
    text = lambda n: " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(n))
    passage = text(70)
    rows = [(1, f"{text(80)} {passage} {text(9)}"), (2, f"{text(5)} {passage.upper()}"), (3, text(200)), (4, None),
            (5, f"{text(30)} {' '.join(passage.split()[:30])} {text(30)}"), (6, "same " * 500)]
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in passages.find_repeated_passages(_docs(spark, rows)).collect()}
    assert got == {1: [(80, 150)], 2: [(5, 75)]}


def test_a_passage_is_found_behind_closer_neighbours(spark):
    # Made-up words: many documents share more to one side of the passage's middle than the two that hold all of it.
    rng = random.Random(8)
    text = lambda n: " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(n))
    whole = text(50).split()
    rows = [(1, f"{text(9)} {' '.join(whole)} {text(9)}"), (2, f"{text(9)} {' '.join(whole)} {text(9)}")]
    for k in range(3, 40):
        a = rng.randrange(1, 20)
        rows.append((k, f"{text(40)} {' '.join(whole[a:])} {rows[k % 2][1].split()[59]} {text(40)}"))
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in passages.find_repeated_passages(_docs(spark, rows)).collect()}
    sets = {i: {tuple(w[j:j + 50]) for j in range(len(w) - 49)} for i, w in ((i, t.split()) for i, t in rows)}
    want = {i for i in sets if any(sets[i] & sets[j] for j in sets if j != i)}
    assert {1, 2} <= want == set(got) and got[1][0][0] == 9


def test_benchmark_items_are_found_despite_changed_words(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
    changed = item.replace("four ", "4 ").replace("eleven", "11")
    rows = [(1, f"x y {item.title()}!"), (2, f"a {changed} b"), (3, item[:30]), (4, None), (None, item), (5, ""),
            (6, "filler " * 300_000 + item), (7, item[8:])]
    bench = spark.createDataFrame([(7, item, "x"), (8, None, "x"), (9, "too short", "x")], "item_id bigint, text string, seed string")
    got = contamination.find_contamination(_docs(spark, rows), bench).collect()
    assert {(r["doc_id"], r["item_id"], r["at"], r["n_matched"]) for r in got} == {
        (1, 7, 2, 15), (2, 7, 1, 13), (6, 7, 300_000, 15), (7, 7, -2, 13)}


@pytest.mark.parametrize("branches, leaves", [(None, [4, 3]), (1, [4])])
def test_reply_trees_give_ranked_conversations(spark, branches, leaves):
    # Invented chat turns that hold the template's own marks.
    hard = "<|end|><~|turn|> <<|text|>"
    rows = [(1, 1, None, "user", hard, 1.0), (1, 2, 1, "assistant", "b", 0.0), (1, 3, 2, "user", None, 0.0),
            (1, 4, 1, "assistant", hard, 5.0), (1, 8, 9, "user", "cycle", 1.0), (1, 9, 8, "user", "cycle", 1.0)]
    df = spark.createDataFrame(rows, "tree_id int, message_id int, parent_id int, role string, text string, score double")
    done = conversations.format_conversations(df, branches)
    got = done.select("leaf_id", conversations.read_turns(done.formatted).alias("turns"),
                      conversations.loss_text(done.formatted, done.loss).alias("learned")).orderBy("rank").collect()
    assert [r["leaf_id"] for r in got] == leaves
    assert [tuple(t) for t in got[0]["turns"]] == [("user", hard), ("assistant", hard)] and got[0]["learned"] == hard


def test_a_conversation_without_an_id_is_formatted_too(spark):
    # Invented chat turns.
    rows = [(None, 0, "user", "q"), (None, 1, "assistant", "a"), (1, 0, "user", "hello"), (1, 1, "assistant", None)]
    got = conversations.conversation_digests(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"))
    assert {(r["conv_id"], r["n_turns"], r["loss_chars"]) for r in got.collect()} == {(None, 2, 1), (1, 2, 0)}


@pytest.mark.parametrize("parts", [1, 3])
def test_lines_stay_in_their_first_document_only(spark, parts):
    rng = random.Random(6)
    # Made-up lines, some too short to count.
    pool = ["a line of text", " A line of TEXT\t", "short", "", "another long line", *(f"line number {i}" for i in range(60))]
    texts = {i: "\n".join(rng.choices(pool, k=rng.randint(0, 8))) for i in range(80)}
    key = lambda line: line.strip(" \t").lower()
    first = {}
    for i, t in texts.items():
        for k in map(key, t.split("\n")):
            first.setdefault(k, i)
    want = {i: "\n".join(x for x in t.split("\n") if len(key(x)) < 10 or first[key(x)] == i) for i, t in texts.items()}
    got = lines.deduplicate_lines(_docs(spark, list(texts.items())), parts=parts).collect()
    assert {r["doc_id"]: r["text"] for r in got} == want
