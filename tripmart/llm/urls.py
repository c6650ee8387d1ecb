"""URL filters: stated rules first, then a model of hashed character n-grams.

A rule names a host and a path prefix and holds for the host's subdomains too.
URLs that no rule decides are judged by a logistic regression on the hashed
character n-grams of host and path, trained from a small table of labelled
URLs. Everything runs in the JVM, row by row, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.labelled_urls import UNWANTED, WANTED
from tripmart.llm.shared import table

ALLOW, BLOCK = "allow", "block"
#: First the host up to a path, query or fragment, then the path.
URL_PATTERN = r"(?s)^.*?://([^/?#]*)([^?#]*)"
GRAM_SIZES = (3, 4, 5)
BINS = 1 << 16
#: Labelled URLs that a model is trained from at most.
MOST_LABELLED = 20_000


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


#: The rules of this crawl.
CRAWL_RULES = (
    Rule("com", "/", ALLOW), Rule("example.com", "/en/", BLOCK), Rule("www.example.com", "/en/", ALLOW),
    Rule("net", "/es/", BLOCK), Rule("net", "/fr/", BLOCK))


def url_host(url: Column) -> Column:
    """The host in lower case (A-Z); empty for a NULL and for a text without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL_PATTERN, 1), ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """The path from its slash on; empty for a NULL and for a text without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL_PATTERN, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``name, verdict`` of the longest rule that fits, NULL if none does."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("name"), F.lit(rule.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def _grams(text: Column, mark: str) -> Column:
    """Character n-grams of a text, its ends marked, told apart from those of other texts by ``mark``."""
    ended = F.concat(F.lit("^"), text, F.lit("$"))
    starts = lambda n: F.sequence(F.lit(1), F.greatest(F.char_length(ended) - (n - 1), F.lit(1)))
    return F.flatten(F.array(*[
        F.transform(starts(n), lambda i: F.concat(F.lit(mark), F.substring(ended, i, F.lit(n)))) for n in GRAM_SIZES]))


def _with_grams(urls: DataFrame) -> DataFrame:
    return urls.withColumn("grams", F.concat(_grams(F.col("host"), "h"), _grams(F.col("path"), "p")))


def train_url_model(labelled: DataFrame, most: int = MOST_LABELLED) -> PipelineModel | None:
    """A model of ``labelled`` (``host, path, blocked``); None without rows.

    Blocked and allowed rows weigh the same in total. Of more than ``most``
    distinct rows, those with the smallest hashes count. NULLs teach nothing.
    """
    order = F.xxhash64("host", "path")
    rows = labelled.select("host", "path", F.col("blocked").cast("double").alias("label")).dropna().distinct()
    # Few rows, by the bound above: in one partition their order, and so the model, is always the same.
    rows = rows.orderBy(order, "host", "path", "label").limit(most).coalesce(1).persist()
    try:
        blocked = rows.agg(F.avg("label")).first()[0]
        if blocked is None:
            return None
        weight = F.when(F.col("label") == 1, 1 - blocked).otherwise(blocked) if 0 < blocked < 1 else F.lit(1.0)
        hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=BINS, binary=True)
        learner = LogisticRegression(regParam=0.01, maxIter=25, standardization=False, weightCol="weight")
        model = learner.fit(hashed.transform(_with_grams(rows)).select("features", "label", weight.alias("weight")))
    finally:
        rows.unpersist()
    return PipelineModel([hashed, model])


def judge_urls(urls: DataFrame, rules: Sequence[Rule], model: PipelineModel | None, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """``<id_col>, host, path, rule, verdict, blocked_by_model`` of every URL.

    The longest fitting rule decides, else ``model``, else (without a model)
    the URL is allowed. ``blocked_by_model`` is the model's own opinion, also
    where a rule decides; NULL without a model. Each row gives one row; a NULL
    URL has an empty host and path, which the model judges.
    """
    rows = urls.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"),
                       url_path(F.col(url_col)).alias("path"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    if model is None:
        rows = rows.withColumn("opinion", F.lit(None).cast("boolean"))
    else:
        rows = model.transform(_with_grams(rows)).withColumn("opinion", F.col("prediction") > 0.5)
    verdict = F.coalesce("rule.verdict", F.when(F.col("opinion"), BLOCK).otherwise(ALLOW))
    return rows.select(F.col("id").alias(id_col), "host", "path", F.col("rule.name").alias("rule"),
                       verdict.alias("verdict"), F.col("opinion").alias("blocked_by_model"))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """``host, path, blocked``: the labelled URL table that comes with the filter."""
    rows = spark.createDataFrame([(u, u in UNWANTED) for u in WANTED + UNWANTED], "url string, blocked boolean")
    return rows.select(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "blocked")


def url_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether to keep each page by its URL: by the crawl's rules, else by the model of the labelled table."""
    return judge_urls(table(spark, source_dir, "pages"), CRAWL_RULES, train_url_model(labelled_urls(spark)))
