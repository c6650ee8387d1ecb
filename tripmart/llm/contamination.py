"""Benchmark decontamination by spaced seeds, tolerant of substituted words.

A seed hashes the words under a mask that skips some of them, so a passage
with a changed word still shares seeds with the benchmark item it came from.
Where a document and an item share a seed, the item is laid over the document
at that place and compared word by word. Words added or left out shift the rest
of a copy, so runs of words from the item that stand around any of its places
count too, each word of the item once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.shared import table, written

#: Words that count under each mask (1) and words it skips (0).
MASKS = ("11111", "110111", "1101011")
#: More masks for items of up to ``SHORT`` words, where one changed word can leave no room for the others.
SHORT_MASKS = ("1111", "10111", "11011", "11101")
SHORT = 10
LEAST_WORDS = 5
#: Seeds of benchmark items that are sent to every task (24 bytes each); more are joined by a shuffle.
BROADCAST_SEEDS = 1_000_000
#: Words whose seeds are made together.
BLOCK = 256
#: Words in a row that count wherever they stand around a place of the item.
RUN = 3


def words(text: Column) -> Column:
    """Lower-case words: runs of anything but ASCII punctuation, white space and controls."""
    found = F.split(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.filter(found, lambda w: w != "")


def _seeds(texts: DataFrame, keep: str, masks: tuple[str, ...] = MASKS) -> DataFrame:
    """``keep, at, seed``: every mask's hash at every word of ``w`` where the mask fits.

    The same words have the same hash under any mask, so texts also share seeds across a word that only one has.
    Words are taken in blocks, so that the work grows evenly with a text's length.
    """
    shortest = min(map(len, masks))
    blocks = F.transform(F.sequence(F.lit(0), F.size("w"), F.lit(BLOCK)), lambda start: F.struct(
        start.alias("start"), F.slice("w", start + 1, BLOCK + max(map(len, masks)) - 1).alias("w")))
    blocks = texts.select(keep, F.inline(blocks)).where(F.size("w") >= shortest)
    begins = F.sequence(F.lit(0), F.least(F.size("w") - shortest, F.lit(BLOCK - 1)))
    places = blocks.select(keep, "start", "w", F.explode(begins).alias("at"))
    word = lambda k: F.get("w", F.col("at") + k)
    seeds = [F.when(F.col("at") + len(mask) <= F.size("w"),
                    F.xxhash64(*[word(k) for k, used in enumerate(mask) if used == "1"]))
             for mask in masks]
    return (places.select(keep, (F.col("start") + F.col("at")).alias("at"), F.explode(F.array(*seeds)).alias("seed"))
            .where("seed is not null"))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _laid_over(place: Column) -> Column:
    """Words of ``item_w`` that equal those of ``w`` when the item begins at ``place``, which may lie before ``w``."""
    passage = F.slice("w", F.greatest(place, F.lit(0)) + 1, F.size("item_w"))
    item = F.slice("item_w", F.greatest(-place, F.lit(0)) + 1, F.size("item_w"))
    return F.size(F.filter(F.zip_with(passage, item, lambda a, b: a == b), lambda same: same)).cast("bigint")


def _runs(name: str) -> Column:
    """The hash of the ``RUN`` words from each word of the column ``name`` on."""
    last = F.size(name) - RUN
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda at: F.xxhash64(
        *[F.get(name, at + k) for k in range(RUN)]))).otherwise(F.array().cast("array<bigint>"))


def _covered(place: Column) -> Column:
    """Words of ``item_w`` that stand in ``w`` when the item begins at ``place``, or in a run around any of ``places``.

    Around a place are as many words before and after the item as it has.
    """
    n = F.size("item_w")
    parts = F.array_distinct(F.transform("places", lambda p: F.floor(p / n).cast("int")))
    around = _bound(_runs("w"), lambda runs: F.flatten(F.transform(parts, lambda part: F.slice(
        runs, F.greatest((part - 1) * n, F.lit(0)) + 1, F.greatest(F.least(part + 3, F.lit(4)) * n, F.lit(0))))))

    def count(runs: Column, missing: Column) -> Column:
        stands = lambda at: F.coalesce(~F.array_contains(missing, F.get(runs, at)), F.lit(False))
        same = lambda word, at: F.coalesce(word == F.get("w", place + at), F.lit(False))
        held = F.transform("item_w", lambda word, at: reduce(or_, [stands(at - k) for k in range(RUN)], same(word, at)))
        return F.size(F.filter(held, lambda x: x)).cast("bigint")

    return _bound(_runs("item_w"), lambda runs: _bound(F.array_except(runs, around), lambda gone: count(runs, gone)))


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", least_share: float = 0.8) -> DataFrame:
    """``<id_col>, item_id, at, n_matched, share``: documents that hold a benchmark item, with the best place.

    An item is held where at least ``least_share`` of its words stand in the
    document: in the same order and distance at its best place, or in runs of
    three or more words around any place where a part of it was found. Each
    word of the item counts once (``n_matched``). ``at`` is the word (from 0)
    where the item would begin at its best place. Items under five words can't be told from chance and
    match nothing; NULL and empty texts neither. Documents that repeat an id
    are one; rows with a NULL id aren't reported.
    """
    items = written(benchmark.select(F.col(item_col).alias("item_id"), words(F.col(item_text_col)).alias("item_w"))
                    .where(F.size("item_w") >= LEAST_WORDS))
    seeds, masks = _seeds(items.withColumnRenamed("item_w", "w"), "item_id"), MASKS
    short = items.where(F.size("item_w") <= SHORT).withColumnRenamed("item_w", "w")
    if short.take(1):
        seeds, masks = seeds.union(_seeds(short, "item_id", SHORT_MASKS)), MASKS + SHORT_MASKS
    known = written(seeds.select("seed", "item_id", F.col("at").alias("item_at")).distinct())
    if known.count() <= BROADCAST_SEEDS:
        known = F.broadcast(known)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    # Written, so that Spark knows how few documents there are to look at again.
    hits = written(_seeds(texts.select("id", words(F.col("text")).alias("w")), "id", masks).join(known, "seed")
                   .groupBy("id", "item_id").agg(F.collect_set(F.col("at") - F.col("item_at")).alias("places")))
    laid = (texts.join(hits, "id").select("id", "item_id", "places", words(F.col("text")).alias("w"))
            .join(items, "item_id"))
    best = F.array_max(F.transform("places", lambda p: F.struct(_laid_over(p).alias("n_matched"), (-p).alias("before"))))
    best = _bound(best, lambda b: F.struct(_covered((-b.before).cast("int")).alias("n_matched"), b.before.alias("before")))
    return (laid.select("id", "item_id", F.size("item_w").alias("n"), best.alias("best"))
            .where(F.col("best.n_matched") / F.col("n") >= least_share)
            .groupBy("id", "item_id").agg(F.max(F.struct("best.n_matched", "best.before", "n")).alias("best"))
            .select(F.col("id").alias(id_col), "item_id", (-F.col("best.before")).alias("at"), "best.n_matched",
                    (F.col("best.n_matched") / F.col("best.n")).alias("share")))


def contamination_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it is there."""
    return find_contamination(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
