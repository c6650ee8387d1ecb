"""Line deduplication that can be undone: cuckoo filters in shards over an exact table of references.

The exact table holds one row for each line key and document that has it; the
number of a key's rows is its reference count. A shard's cuckoo filter holds a
16-bit mark for each of its keys. New documents probe the filters, so only
keys that may be known are looked up in the exact table. Cuckoo filters can
forget: when a key's last document is deleted, so is its mark. What a document
loses always follows from the current references, so deleting the document
that kept a line gives the line back to the next one.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.shared import lower_ascii, map_columns, table, written

BLANK = " \t\n\x0b\x0c\r"
LEAST_LENGTH = 10
SLOTS = 4
KEY = ["k1", "k2"]


class CuckooFilter:
    """Marks of 64-bit keys in layers of buckets with four slots; a layer that is full gets another above it."""

    def __init__(self, buckets: int, data: bytes = b"") -> None:
        self.buckets = 1 << max(4, (buckets - 1).bit_length())
        self.slots = np.frombuffer(data, np.uint16).reshape(-1, self.buckets, SLOTS).copy()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = keys.astype(np.int64).view(np.uint64)
        marks = (keys >> np.uint64(48)).astype(np.uint16)
        return np.maximum(marks, 1), (keys & np.uint64(self.buckets - 1)).astype(np.int64)

    def _other(self, marks: np.ndarray, at: np.ndarray) -> np.ndarray:
        return at ^ ((marks.astype(np.int64) * 0x5BD1) & (self.buckets - 1))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, at = self._places(keys)
        found = np.zeros(len(keys), bool)
        for layer in self.slots:
            for place in (at, self._other(marks, at)):
                found |= (layer[place] == marks[:, None]).any(1)
        return found

    def insert(self, keys: np.ndarray) -> None:
        """Add each of ``keys`` once more."""
        marks, at = self._places(keys)
        layer = 0
        while len(marks):
            if layer == len(self.slots):
                self.slots = np.concatenate([self.slots, np.zeros((1, self.buckets, SLOTS), np.uint16)])
            marks, at = self._fill(self.slots[layer], marks, at)
            layer += 1

    def _fill(self, layer: np.ndarray, marks: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place marks, then move earlier ones to their other bucket to make room; returns those left homeless."""
        for turn in range(64):
            if not len(marks):
                break
            order = np.argsort(at, kind="stable")
            marks, at = marks[order], at[order]
            rank = np.arange(len(at)) - np.searchsorted(at, at)
            free = layer[at] == 0
            fits = rank < free.sum(1)
            slot = np.argsort(~free, axis=1, kind="stable")[np.arange(len(at)), np.minimum(rank, SLOTS - 1)]
            layer[at[fits], slot[fits]] = marks[fits]
            marks, at, rank = marks[~fits], at[~fits], rank[~fits]
            if turn:
                first = np.flatnonzero(np.diff(at, prepend=-1))  # one move for each full bucket
                out = (turn + at[first]) % SLOTS
                moved = layer[at[first], out]
                layer[at[first], out] = marks[first]
                marks[first] = moved
            at = self._other(marks, at)
        return marks, at

    def delete(self, keys: np.ndarray) -> None:
        """Take one mark away for each of ``keys``, all of which must have been inserted."""
        for mark, at in zip(*self._places(keys)):
            other = int(self._other(np.array([mark]), np.array([at]))[0])
            layer, place, slot = next((i, p, s) for i in range(len(self.slots)) for p in (int(at), other)
                                      for s in range(SLOTS) if self.slots[i, p, s] == mark)
            self.slots[layer, place, slot] = 0

    def data(self) -> bytes:
        return self.slots.tobytes()


def line_key(line: str) -> str:
    """What makes lines equal: no white space at the ends, A-Z in lower case."""
    return lower_ascii(line.strip(BLANK))


def _hashes(text: str | None) -> list[tuple[int, int] | None]:
    """The 128-bit hash of each line's key as two integers; None for keys too short to count."""
    keys = [k.strip(BLANK) for k in lower_ascii(text or "").split("\n")]
    data = b"".join(xxhash.xxh3_128_digest(k.encode()) for k in keys)
    pairs = np.frombuffer(data, "<i8").reshape(-1, 2).tolist()
    return [(a, b) if len(k) >= LEAST_LENGTH else None for k, (a, b) in zip(keys, pairs)]


def _referrer():
    def refer(ids: list, texts: list) -> list:
        rows = [(i, *h) for i, t in zip(ids, texts) for h in {*_hashes(t)} - {None}]
        return [list(x) for x in zip(*rows)] or [[], [], []]

    return refer


def _dropper():
    def drop(*columns: list) -> list:
        *rest, texts, dropped = columns
        kept, total, gone = [], [], []
        for text, keys in zip(texts, dropped):
            lines = (text or "").split("\n")
            if keys:
                keys = {(k["k1"], k["k2"]) for k in keys}
                left = [line for line, h in zip(lines, _hashes(text)) if h not in keys]
            else:
                left = lines
            kept.append("\n".join(left))
            total.append(len(lines))
            gone.append(len(lines) - len(left))
        return [*rest, kept, total, gone]

    return drop


class LineIndex:
    """Which documents hold which lines, kept up to date as documents come and go.

    Each filter, held by one task at a time, is laid out for ``shard_keys``
    keys; there are as many as the keys need, and more when the index
    outgrows them. Rows with a NULL id aren't indexed and keep all their
    lines; rows that repeat an id are one document.
    """

    def __init__(self, spark: SparkSession, shard_keys: int = 1 << 16) -> None:
        self.shard_keys, self.shards, self.n_keys = shard_keys, 0, 0
        self.references = spark.createDataFrame([], "k1 bigint, k2 bigint, doc_id bigint")
        self.filters = spark.createDataFrame([], "shard int, data binary")
        self.repeated = spark.createDataFrame([], "k1 bigint, k2 bigint")

    def _filter_pass(self, keys: DataFrame, change: str) -> DataFrame:
        """Probe, insert or delete distinct ``keys`` shard by shard; probing returns the keys that may be known."""
        buckets = self.shard_keys // 2

        def probe(keys: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
            known = CuckooFilter(buckets, b"".join(old["data"])).contains(keys["k1"].to_numpy())
            return keys.loc[known, KEY]

        def update(keys: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
            changed = CuckooFilter(buckets, b"".join(old["data"]))
            if len(keys):
                getattr(changed, change)(keys["k1"].to_numpy())
            shard = (keys if len(keys) else old)["shard"].iloc[0]
            return pd.DataFrame({"shard": [shard], "data": [changed.data()]})

        sharded = keys.select(F.pmod("k2", F.lit(self.shards)).cast("int").alias("shard"), *KEY)
        grouped = sharded.groupBy("shard").cogroup(self.filters.groupBy("shard"))
        return (grouped.applyInPandas(probe, "k1 bigint, k2 bigint") if change == "probe"
                else grouped.applyInPandas(update, self.filters.schema))

    def insert(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Add documents; ids that are in the index already must be deleted first."""
        rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), text_col).where("doc_id is not null")
        schema = T.StructType([T.StructField(c, T.LongType()) for c in ("doc_id", "k1", "k2")])
        new = written(map_columns(rows, _referrer, schema).select(*KEY, "doc_id").distinct())
        counted = written(new.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n")))
        repeated, fresh = counted.where("n > 1").select(*KEY), counted
        if self.n_keys:
            maybe = self._filter_pass(counted, "probe")
            known = written(maybe.join(self.references, KEY, "left_semi"))
            repeated, fresh = repeated.union(known).distinct(), counted.join(known, KEY, "left_anti")
        self.references = self.references.union(new)
        self.repeated = written(self.repeated.union(repeated).distinct())
        self.n_keys += fresh.count()
        if self.n_keys > self.shards * self.shard_keys:
            self.shards = 2 * -(-self.n_keys // self.shard_keys)
            self.filters = self.filters.limit(0)
            fresh = self.references.select(*KEY).distinct()
        if self.n_keys:
            self.filters = written(self._filter_pass(fresh, "insert"))

    def delete(self, ids: DataFrame) -> None:
        """Forget the documents in ``ids`` (column ``doc_id``)."""
        gone = written(self.references.join(ids.select("doc_id").distinct(), "doc_id", "left_semi"))
        self.references = written(self.references.join(gone, [*KEY, "doc_id"], "left_anti"))
        lost = written(gone.select(*KEY).distinct().join(self.references, KEY, "left_anti"))
        if self.shards:
            self.filters = written(self._filter_pass(lost, "delete"))
            self.n_keys -= lost.count()

    def surplus(self) -> DataFrame:
        """``doc_id, dropped``: the keys whose lines each document loses, because a smaller id holds them."""
        held = self.references.join(self.repeated, KEY, "left_semi")
        first = held.groupBy(*KEY).agg(F.min("doc_id").alias("first_id"))
        return (held.join(first, KEY).where("doc_id > first_id")
                .groupBy("doc_id").agg(F.collect_list(F.struct("k1", "k2")).alias("dropped")))

    def drop_repeated(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      others: Sequence[str] = ()) -> DataFrame:
        """``docs`` without the lines that each document loses, and ``n_lines``, ``n_dropped`` at the end.

        Only ``id_col``, ``others`` and ``text_col`` are read and returned. Each row gives one row.
        """
        surplus = self.surplus().select(F.col("doc_id").alias("_id"), F.col("dropped").alias("_dropped"))
        rest = [id_col, *others]
        rows = docs.select(*rest, F.col(text_col).alias("_text"))
        rows = rows.join(surplus, rows[id_col] == surplus._id, "left").select(*rest, "_text", "_dropped")
        schema = T.StructType([*[docs.schema[c] for c in rest], T.StructField(text_col, T.StringType()),
                               T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
        return map_columns(rows, _dropper, schema)


def deduplicate_lines(docs: DataFrame, others: Sequence[str] = (), parts: int = 2) -> DataFrame:
    """``doc_id, <others>, text, n_lines, n_dropped``: each line stays only in the smallest id that holds it.

    Lines are equal by ``line_key``; those with keys under ten characters
    stay. A NULL or empty text is one empty line.

    Documents enter the index in ``parts``. The filters then tell which lines of
    a later part may be known, and only those are looked up among the earlier
    ones.
    """
    index = LineIndex(docs.sparkSession)
    for part in range(parts):
        index.insert(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == part))
    return index.drop_repeated(docs, others=others)


def line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of every document, lines dropped as repeats, and a digest of the text that stays."""
    kept = deduplicate_lines(table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
