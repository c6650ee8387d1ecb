"""Periodic runs: stretches of words that repeat one phrase at least four times on end.

A text is cut into overlapping tiles, for each octave of periods (1, 2-3, 4-7,
...) anew, with tiles that grow with the period. Tiles go to whichever task is
free, so one very long text doesn't wait for one task. Inside a tile, Z-functions
on both sides of a boundary tell how far the words there agree with those a
period further on. The fragments found are dealt out by text and period, and
those that meet are stitched into whole runs.

Every run covers two octave lengths after some multiple of the octave's
shortest period. Only boundaries whose next words recur between one and two
lengths further on can have such a run, so other tiles are never sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.shared import map_columns, written

LEAST_WORDS = 6
LEAST_REPEATS = 4
#: Words between the tiles of short periods; longer periods have tiles of four times their octave.
TILE = 1024
#: Words compared at once to tell whether a boundary's next words recur.
GRAM = 8
MIX = 0x9E3779B97F4A7C15

RUNS = T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("start", "period", "length")]))


def split_words(text: str | None) -> list[bytes]:
    """The words of a text: whatever ASCII white space parts."""
    return (text or "").encode().split()


def boundaries(words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each octave (its shortest period) the boundaries that a run may cover; none that one covers is left out."""
    grams, width, octave = words.astype(np.uint64), 1, 1
    while LEAST_REPEATS * octave <= len(words):
        if width < GRAM:
            grams = grams[:-width] * np.uint64(MIX + 2 * width) + grams[width:]
            width *= 2
        # A last block that isn't full ends in zeros, which at worst send a tile too many.
        blocks = np.append(grams, np.zeros(-len(grams) % octave, np.uint64)).reshape(-1, octave)
        recurs = (blocks[1:] == blocks[:-1, :1]).any(1)
        if recurs.any():
            yield octave, np.flatnonzero(recurs) * octave
        octave *= 2


def z_function(x: list) -> list[int]:
    """For each place of ``x``, how many items from there on agree with the beginning of ``x``."""
    n = len(x)
    z, left, right = [n] + [0] * (n - 1), 0, 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and x[k] == x[i + k]:
            k += 1
        if i + k > right:
            left, right = i, i + k
        z[i] = k
    return z


def fragments(words: list[int], at: int, octave: int) -> list[tuple[int, int, int]]:
    """``period, start, end``: places around the boundary ``at`` whose word recurs a period later.

    Only periods of this octave that hold for two octaves after the boundary,
    and aren't made of a shorter one, count. The end is at most three octaves
    away, the start one: the next boundaries see the rest.
    """
    ahead = z_function(words[at:at + 5 * octave])
    found, reach = [], 0
    for period in range(1, min(2 * octave, len(ahead))):
        end = period + ahead[period]
        if period >= octave and ahead[period] >= 2 * octave and end > reach:
            found.append(period)
        # A shorter period that holds as far makes the longer one a multiple of a common part.
        reach = max(reach, end)
    if not found:
        return []
    before = words[max(0, at - octave):at][::-1]
    behind = z_function([*before, -1, *words[at:at + 2 * octave][::-1]])
    return [(p, at - behind[len(before) + 1 + 2 * octave - p], at + ahead[p]) for p in found]


def _numbered(words: list[bytes]) -> np.ndarray:
    numbers: dict[bytes, int] = {}
    return np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int32)


def _without_boundaries():
    def settle(ids: list, texts: list) -> list:
        split = [split_words(t) for t in texts]
        plain = [i for i, w in enumerate(split) if next(boundaries(_numbered(w)), None) is None]
        return [[ids[i] for i in plain], [[] for _ in plain], [b" ".join(split[i]).decode() for i in plain]]

    return settle


def _with_boundaries():
    def keep(ids: list, texts: list) -> list:
        left = [i for i, t in enumerate(texts) if next(boundaries(_numbered(split_words(t))), None) is not None]
        return [[ids[i] for i in left], [texts[i] for i in left]]

    return keep


def _tiler(tile: int):
    def cut(rows: list, texts: list) -> list:
        out: list[tuple] = []
        for row, text in zip(rows, texts):
            words = _numbered(split_words(text))
            for octave, places in boundaries(words):
                step = max(tile, 4 * octave)
                for group in np.split(places, np.flatnonzero(np.diff(places // step)) + 1):
                    start = max(0, int(group[0]) - octave)
                    out.append((row, octave, start, (group - start).tolist(),
                                words[start:int(group[-1]) + 5 * octave].tobytes()))
        return [list(x) for x in zip(*out)] or [[] for _ in range(5)]

    return cut


def _solver():
    def solve(rows: list, octaves: list, starts: list, places: list, words: list) -> list:
        out: list[tuple] = []
        for row, octave, start, ats, data in zip(rows, octaves, starts, places, words):
            tile, last = np.frombuffer(data, np.int32).tolist(), {}
            for at in ats:
                for period, a, b in fragments(tile, at, octave):
                    if period in last and a <= last[period][1]:
                        last[period][1] = max(b, last[period][1])
                        continue
                    if period in last:
                        out.append((row, period, *(start + x for x in last[period])))
                    last[period] = [a, b]
            out += [(row, period, start + a, start + b) for period, (a, b) in last.items()]
        return [list(x) for x in zip(*out)] or [[] for _ in range(4)]

    return solve


def _collapser():
    def collapse(ids: list, runs: list, texts: list) -> list:
        out = []
        for found, text in zip(runs, texts):
            words = split_words(text)
            if found:
                change = np.zeros(len(words) + 1, np.int64)
                for r in found:
                    change[r["start"] + r["period"]] += 1
                    change[r["start"] + r["length"]] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            out.append(b" ".join(words).decode())
        return [ids, [r or [] for r in runs], out]

    return collapse


def stitch(parts: DataFrame) -> DataFrame:
    """``row, runs`` from fragments (``row, period, start, end``): those of one period that meet are one run."""
    order = Window.partitionBy("row", "period").orderBy("start", "end")
    so_far = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(so_far >= F.col("start"), 0).otherwise(1)
    whole = (parts.withColumn("apart", apart).withColumn("run", F.sum("apart").over(order))
             .groupBy("row", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
             .withColumn("length", F.col("end") - F.col("start") + F.col("period"))
             .where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_REPEATS * F.col("period"))))
    return whole.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tile: int = TILE) -> DataFrame:
    """``<id_col>, runs, collapsed``: the periodic runs of every text, and the text with each phrase once.

    A run is a stretch of words with smallest period ``p`` and at least six and
    ``4 * p`` words that no neighbouring word extends; ``runs`` has (start,
    period, length) in words, by start. ``collapsed`` lacks the words that a run
    holds after its first ``p``, and joins the others by one space. A NULL text
    is like an empty one. Each row gives one row, whatever its id.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("runs", RUNS),
                           T.StructField("collapsed", T.StringType())])
    plain = map_columns(rows, _without_boundaries, schema)
    # Few texts are left. They are written with a number each, as ids may repeat.
    left = written(map_columns(rows, _with_boundaries, rows.schema).withColumn("row", F.monotonically_increasing_id()))
    tiles = map_columns(left.select("row", "text"), lambda: _tiler(tile), T.StructType([
        T.StructField("row", T.LongType()), T.StructField("octave", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("places", T.ArrayType(T.IntegerType())),
        T.StructField("words", T.BinaryType())]))
    parts = map_columns(tiles.repartition("row", "octave", "start"), _solver, T.StructType([
        T.StructField(c, T.LongType()) for c in ("row", "period", "start", "end")]))
    joined = left.join(stitch(parts), "row", "left").select("id", "runs", "text")
    return plain.union(map_columns(joined, _collapser, schema)).withColumnRenamed("id", id_col)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the longest one, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs)
    best = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period)))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    found = found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), best.alias("best"),
                         F.sha2(F.array_join(listed, "").cast("binary"), 256).alias("runs_sha256"),
                         F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
    length, start, period = F.col("best.length"), -F.col("best.col2"), -F.col("best.col3")
    return found.select("doc_id", "n_runs", start.alias("start"), length.alias("length"), period.alias("period"),
                        F.floor(1000 * length / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
