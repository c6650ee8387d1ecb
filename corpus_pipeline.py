"""The corpus pipeline: from raw documents to token ids.

``STAGES`` names the stages in order. Each takes (spark, docs, sf_dir) and
returns a DataFrame, which ``run`` writes and reads again before the next one,
so that a lost executor never repeats more than its stage. All but the last
return the columns of ``docs``.

Each row of ``docs`` is judged by its own text, whether its ``doc_id`` is
NULL, repeated or neither, and no row is ever returned twice. Columns that a
stage doesn't know come back as they were, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.bpe import default_ranks, token_digests
from tripmart.llm.contamination import find_contamination
from tripmart.llm.languages import UNKNOWN, identify_languages, learn_languages
from tripmart.llm.lines import deduplicate_lines
from tripmart.llm.shared import table, written
from tripmart.llm.simhash import simhash_groups

KNOWN = ("doc_id", "text", "lang", "n_chars")


def _apart(docs: DataFrame) -> DataFrame:
    """``docs`` with numbers for the names of columns that no stage knows, so that none clashes with a stage's own."""
    return docs.toDF(*[c if c in KNOWN else f"column {i}" for i, c in enumerate(docs.columns)])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language, and label those that have no ``lang``."""
    rows = _apart(docs)
    found = identify_languages(rows, learn_languages(docs), others=[c for c in rows.columns if c != "doc_id"])
    return (found.where(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.coalesce("lang", "lang_pred"))
            .select(rows.columns).toDF(*docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line only in the first document that has it.

    Rows that repeat an id count as one document here: they lose what documents
    with smaller ids hold, not what they share. Rows with a NULL id keep all
    their lines, and no other document loses a line because of them.
    """
    rows = _apart(docs)
    others = [c for c in rows.columns if c not in ("doc_id", "text", "n_chars")]
    return (deduplicate_lines(rows, others).withColumn("n_chars", F.char_length("text").cast("bigint"))
            .select(rows.columns).toDF(*docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id, or any if all ids are NULL.

    Of rows that repeat the smallest id, one stays.
    """
    # Written, so that each row keeps its number.
    rows = written(_apart(docs).withColumn("row", F.monotonically_increasing_id()))
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    first = simhash_groups(rows.select(key.alias("key"), "text"), "key").where("key = component_id").select("key.row")
    return rows.join(first, "row", "left_semi").drop("row").toDF(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    # Equal texts hold the same items.
    key = F.unhex(F.md5(docs["text"].cast("binary")))
    found = find_contamination(docs.select(key.alias("key"), "text"), table(spark, sf_dir, "benchmark"), "key")
    leaks = written(found.select("key").distinct())
    return docs.join(leaks, key == leaks["key"], "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, counted and digested, with a digest of the text decoded from them."""
    return token_digests(docs, default_ranks())


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns what the last one makes."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
