"""The corpus pipeline on rows with NULL and repeated ids, made up for the tests."""

from __future__ import annotations

import hashlib
import random

import corpus_pipeline


def test_every_row_is_judged_by_its_own_text(spark, tmp_path):
    rng = random.Random(3)
    # Invented words.
    text = lambda: " ".join("".join(rng.choices("kalomirutanoselo", k=6)) for _ in range(80))
    item, a, b, c, d, e = (text() for _ in range(6))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, a, "x1"), (None, f"{b} {item}", "x2"), (1, c, "x3"), (1, d, "x4"), (1, f"{text()} {item}", "x5"),
            (2, e, "x6"), (2, e, "x6"), (3, e, "x7"), (None, e, "x8"), (4, "123 !", "x9"), (None, None, "x10")]
    # Columns named like those that the stages make for themselves.
    clashing = ["row", "text_key", "lang_pred", "n_lines", "key"]
    docs = spark.createDataFrame([(i, t, "aa", s, len(t or ""), *[s] * 5) for i, t, s in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint, "
                                 + ", ".join(f"{c} string" for c in clashing))
    columns = docs.columns
    sources = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, str(tmp_path)))
        assert docs.columns == columns and docs.where(" or ".join(f"{c} != source" for c in clashing)).isEmpty()
        sources.append(sorted(int(r["source"][1:]) for r in docs.collect()))
    assert sources[:2] == [[1, 2, 3, 4, 5, 6, 6, 7, 8]] * 2
    left = docs.collect()
    assert len(left) == 5 and {(r["doc_id"], r["text"], r["source"]) for r in left} == {
        (None, a, "x1"), (1, c, "x3"), (1, d, "x4"), (2, e, "x6"), (3, "", "x7")}
    coded = corpus_pipeline.encode(spark, docs, str(tmp_path)).collect()
    want = {hashlib.sha256((r["text"] or "").encode()).hexdigest() for r in left}
    assert len(coded) == 5 and {r["decoded_sha256"] for r in coded} == want
