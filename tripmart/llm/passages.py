"""Repeated passages by a sparse suffix array.

Of all suffixes of the texts, only those stay that begin at a minimiser: the
word k-gram with the smallest hash among a window of neighbouring ones. A
passage that repeats has its minimisers at the same words in every copy, and
any passage of ``least`` words holds one. The suffixes whose k-gram occurs in
several documents are sorted; equal passages then stand next to each other,
and each pair of neighbours is extended to the right and to the left.

The nearest neighbour is the longest match to the right. Where three or more
documents share a k-gram, another one may match more in all, to the left. The
runs of ``least`` words around such a k-gram are therefore compared as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.shared import map_columns, table, written

GRAM = 10
#: Odd multipliers of the hashes of bytes in words and of words in k-grams.
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


@lru_cache(maxsize=8)
def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse, modulo 2 ** 64."""
    up, down = (np.full(n, x, np.uint64) for x in (base, pow(base, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair, the same wherever the range stands."""
    up, down = _powers(base, 1 << int(len(values)).bit_length())
    sums = np.append(np.uint64(0), np.cumsum(values * up[:len(values)], dtype=np.uint64))
    x = (sums[ends] - sums[starts]) * down[starts]
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of every word: runs of ASCII letters (in lower case), digits and non-ASCII characters."""
    data = np.frombuffer((text or "").encode().lower(), np.uint8)
    inside = np.concatenate([[False], _IN_WORD[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return _range_hashes(data.astype(np.uint64) + np.uint64(1), edges[::2], edges[1::2], BYTE_BASE)


def minimisers(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the k-grams that are smallest in some run of ``least`` words; none in shorter texts."""
    if len(words) < least:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts = np.arange(len(words) - GRAM + 1)
    grams = _range_hashes(words, starts, starts + GRAM, WORD_BASE)
    runs = sliding_window_view(grams, least - GRAM + 1)
    at = np.unique(np.arange(len(runs)) + runs.argmin(1))
    return at, grams[at]


def _anchors(least: int):
    def find(ids: list, keys: list, texts: list) -> list:
        found = [minimisers(word_hashes(t), least) for t in texts]
        n = [len(at) for at, _ in found]
        at, grams = (np.concatenate([np.zeros(0, kind), *(f[i] for f in found)])
                     for i, kind in enumerate((np.int64, np.uint64)))
        rows = np.repeat(np.arange(len(ids)), n)
        return [pa.array(ids, pa.int64()).take(pa.array(rows)), pa.array(keys, pa.int64()).take(pa.array(rows)),
                pa.array(at.astype(np.int32)), pa.array(grams.view(np.int64))]

    return find


def _suffixes(reach: int):
    """Each chosen place with marks of the words from there on and, backwards, of those before it.

    A mark is 16 bits of a word's hash; shorter rows are filled up with zeros.
    """
    def cut(ids: list, texts: list, places: list) -> list:
        rows = []
        for i, text, found in zip(ids, texts, places):
            words = np.maximum(word_hashes(text) >> np.uint64(48), np.uint64(1)).astype("<u2")
            for at, several in sorted((p["at"], p["several"]) for p in found):
                rows.append((i, at, several, *(w.tobytes().ljust(2 * reach, b"\0") for w in (
                    words[at:at + reach], words[max(0, at - reach):at][::-1]))))
        return [list(x) for x in zip(*rows)] or [[], [], [], [], []]

    return cut


def _runs(least: int):
    """A hash of each run of ``least`` words that holds a suffix's k-gram, once for neighbouring suffixes."""
    def hashed(ids: list, ats: list, afters: list, befores: list) -> list:
        ids, ats = np.array(ids, np.int64), np.array(ats, np.int64)
        after, before = (np.frombuffer(b"".join(x), "<u2").reshape(len(ids), least) for x in (afters, befores))
        words = np.hstack([before[:, ::-1], after])
        left = np.arange(least - GRAM + 1)  # words of the run that stand before the suffix
        begins = np.arange(len(ids))[:, None] * 2 * least + least - left
        gaps = np.append(0, np.cumsum(words.ravel() == 0))
        start = ats[:, None] - left
        seen = np.where(np.diff(ids, prepend=ids[0] - 1) == 0, np.append(-1, ats[:-1]), -1)
        new = (gaps[begins + least] == gaps[begins]) & (start > seen[:, None])
        hashes = _range_hashes(words.ravel().astype(np.uint64), begins[new], begins[new] + least, WORD_BASE)
        return [pa.array(hashes.view(np.int64)), pa.array(np.broadcast_to(ids[:, None], new.shape)[new]),
                pa.array(start[new].astype(np.int32))]

    return hashed


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading words the rows of two tables share."""
    return np.logical_and.accumulate((a == b) & (a != 0), axis=1).sum(1)


SUFFIX = T.StructType([T.StructField("id", T.LongType()), T.StructField("at", T.IntegerType()),
                       T.StructField("after", T.BinaryType()), T.StructField("before", T.BinaryType())])
MARKED = T.StructType([*SUFFIX.fields[:2], T.StructField("several", T.BooleanType()), *SUFFIX.fields[2:]])
RUN = T.StructType([T.StructField("run", T.LongType()), T.StructField("id", T.LongType()),
                    T.StructField("start", T.IntegerType())])
SPAN = T.StructType([*SUFFIX.fields, T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])


def _extend(least: int):
    """Compare each suffix of a sorted partition with the nearest ones of other documents.

    Yields the spans of at least ``least`` words that both hold, and at last
    the suffixes at both ends of the partition, which may match beyond it.
    """
    fields = pa.schema({"id": pa.int64(), "at": pa.int32(), "after": pa.binary(), "before": pa.binary(),
                        "start": pa.int32(), "end": pa.int32()})

    def spans(rows: pa.Table) -> pa.RecordBatch:
        ids, ats = rows["id"].to_numpy(), rows["at"].to_numpy()
        after, before = (np.frombuffer(b"".join(rows[c].to_pylist()), "<u2").reshape(len(ids), -1)
                         for c in ("after", "before"))
        first = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1))  # where the next document's suffixes begin
        last = np.append(first[1:], len(ids))
        own = np.repeat(np.arange(len(first)), last - first)
        found = []
        for other in (first[own] - 1, last[own]):
            i = np.flatnonzero((other >= 0) & (other < len(ids)))
            right, left = _common(after[i], after[other[i]]), _common(before[i], before[other[i]])
            long = right + left >= least
            found.append((ids[i][long], (ats[i] - left)[long], (ats[i] + right)[long]))
        ids, start, end = (np.concatenate(c) for c in zip(*found))
        none = pa.nulls(len(ids))
        return pa.RecordBatch.from_arrays([
            pa.array(ids), none.cast(pa.int32()), none.cast(pa.binary()), none.cast(pa.binary()),
            pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))], schema=fields)

    def end_of(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        none = pa.nulls(rows.num_rows, pa.int32())
        yield from pa.Table.from_arrays([*rows.columns, none, none], schema=fields).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        begun = False
        for batch in batches:
            if not batch.num_rows:
                continue
            new = pa.Table.from_batches([batch])
            rows = new if held is None else pa.concat_tables([held, new])
            yield spans(rows)
            ids = rows["id"].to_numpy()
            if not begun:
                yield from end_of(rows.slice(0, int(np.argmax(ids != ids[0])) + 1))
                begun = True
            # The last document's suffixes, and the one before them, may still match what follows.
            other = np.flatnonzero(ids != ids[-1])
            held = rows.slice(int(other[-1]) if len(other) else 0)
        if held is not None:
            yield from end_of(held)

    return run


def _merge():
    def merge(ids: list, spans: list) -> list:
        out, total = [], []
        for each in spans:
            joined: list[dict] = []
            for s in sorted(each, key=lambda s: (s["start"], s["end"])):
                if joined and s["start"] <= joined[-1]["end"]:
                    joined[-1]["end"] = max(joined[-1]["end"], s["end"])
                else:
                    joined.append({"start": s["start"], "end": s["end"]})
            out.append(joined)
            total.append(sum(s["end"] - s["start"] for s in joined))
        return [ids, total, out]

    return merge


def find_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           least: int = 50) -> DataFrame:
    """``<id_col>, n_words, spans``: documents that share a passage of ``least`` words or more with another one.

    ``spans`` are the shared (start, end) words, from 0, ends exclusive, and
    ``n_words`` their number. Words are compared without case and punctuation.
    Only such documents are returned. A passage that a document repeats only
    within itself doesn't count; rows that repeat an id are one document, and
    rows with a NULL id or text take no part.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text_col).alias("key"),
                        F.col(text_col).alias("text")).dropna()
    anchors = written(map_columns(texts, lambda: _anchors(least), T.StructType([
        T.StructField("id", T.LongType()), T.StructField("key", T.LongType()), T.StructField("at", T.IntegerType()),
        T.StructField("gram", T.LongType())])))
    # Written, so that the join has a shuffle of its own, whose hot k-grams Spark can split.
    shared = written(anchors.groupBy("gram").agg(F.min("id").alias("a"), F.max("id").alias("b"),
                                                  (F.count("id") > 2).alias("several"))
                     .where("a < b").select("gram", "several"))
    places = anchors.join(shared, "gram").groupBy("id", "key").agg(
        F.collect_set(F.struct("at", "several")).alias("places"))
    suffixes = written(map_columns(texts.join(places, ["id", "key"]).select("id", "text", "places"),
                                   lambda: _suffixes(least), MARKED))
    order = ["after", "id", "at"]
    found = written(suffixes.select(*SUFFIX.names).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_extend(least), SPAN))
    # Suffixes at the ends of partitions: a few for each partition.
    ends = found.where("after is not null").select(*SUFFIX.names).repartition(1).sortWithinPartitions(*order)
    found = found.union(ends.mapInArrow(_extend(least), SPAN)).where("start is not null").select("id", "start", "end")
    runs = map_columns(suffixes.where("several").select(*SUFFIX.names), lambda: _runs(least), RUN)
    equal = written(runs.groupBy("run").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("run"))
    found = found.union(runs.join(equal, "run").select("id", "start", F.col("start") + least))
    spans = found.groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    schema = T.StructType([T.StructField(id_col, T.LongType()), T.StructField("n_words", T.LongType()),
                           T.StructField("spans", spans.schema["spans"].dataType)])
    return map_columns(spans, _merge, schema)


def passage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with a passage of at least fifty words that another document has too."""
    return find_repeated_passages(table(spark, source_dir, "documents"))
