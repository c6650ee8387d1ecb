"""URL rules on odd URLs made up for the test, and the model's accuracy on held-out URLs."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripmart.llm.urls import CRAWL_RULES, judge_urls, labelled_urls, train_url_model


def test_the_longest_rule_decides(spark):
    want = {
        "http://Blog.Example.COM/en/1?x=/fr/": ("blog.example.com", "/en/1", "example.com/en/", "block"),
        "http://a.www.example.com/en/#top": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com?u=http://x.net/es/": ("example.com", "", None, "allow"),
        "x://y.net/es/a\nb://": ("y.net", "/es/a\nb://", "net/es/", "block"),
        "https://telecom/": ("telecom", "/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    # Columns named like those that the filter makes.
    urls = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate([*want, None])],
                                 "id int, url string, host string, rule string")
    got = judge_urls(urls, CRAWL_RULES, None, "id").orderBy("id").collect()
    assert [tuple(r)[1:5] for r in got] == [*want.values(), want[None]]
    assert judge_urls(urls.limit(0), CRAWL_RULES, None, "id").collect() == []


def test_the_model_judges_urls_that_it_has_not_seen(spark):
    labelled = labelled_urls(spark)
    part = F.crc32(F.concat("host", "path").cast("binary")) % 5
    right = total = 0
    for k in range(5):
        model = train_url_model(labelled.where(part != k))
        urls = labelled.where(part == k).select("blocked", F.concat(F.lit("x://"), "host", "path").alias("url"))
        got = judge_urls(urls, (), model, "blocked").collect()
        right += sum(r["blocked"] == (r["verdict"] == "block") for r in got)
        total += len(got)
    assert total == labelled.count() and right >= 0.85 * total
    odd = judge_urls(spark.createDataFrame([(1, None), (1, None), (None, "x")], "page_id int, url string"), (), model)
    assert {r["verdict"] for r in odd.collect()} <= {"allow", "block"} and odd.count() == 3


def test_a_model_of_few_rows(spark):
    labelled = labelled_urls(spark)
    assert train_url_model(labelled.limit(0)) is None
    only = train_url_model(labelled.where("blocked"))
    assert judge_urls(spark.createDataFrame([(1, "x://y/")], "page_id int, url string"), (), only).first()["verdict"] == "block"
