import os
from collections import Counter
from itertools import product

import duckdb
import pytest

from oracle import data_dir
from starmart.llm.url_rules import PAGE_VERDICTS_SQL, judge_urls, page_verdicts

RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("NET", "/en/deep/", "allow"), ("a.example.net", "/", "allow"), ("a.example.net", "/en/de", "block"),
    ("org", "", "block"), ("", "/login", "block"), ("com", "/x", "allow"), ("com", "/x", "block"), ("ample.net", "/", "allow"), (None, "/", "block"), ("fr", None, "block"),
]


def expected(url):
    """Every rule tried on one URL."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = [
        (len(h + p), len(h), h.lower() + p, v)
        for h, p, v in RULES
        if None not in (h, p) and (not h or host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)
    ]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_verdicts_equal_trying_every_rule(spark):
    hosts = ["net", "example.net", "a.example.net", "b.A.Example.NET", "sample.net", "xnet", "org", "x.org", "com", "é.com", "", "net:80", "net.", "org.net"]
    paths = ["", "/", "/en", "/en/", "/en/deep/1", "/en/de?x=/fr/", "/login#://org/", "/x/y", "/ÿ", "?/en/", "#", "\n/en/"]
    urls = [f"https://{h}{p}" for h, p in product(hosts, paths)] + [None, "", "net/en/", "://", "a\n://net/x", "http://net/" + "long/" * 50_000]
    urls += ["http://net/en/"] * 500
    rows = [(i, u, "kept", "rule") for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, `odd name` string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = judge_urls(pages, rules, keep=["page_id", "odd name", "rule"])
    assert found.columns == ["page_id", "odd name", "host", "path", "rule", "verdict"]
    assert {r[0]: tuple(r[2:]) for r in found.collect()} == {i: expected(u) for i, u in enumerate(urls)}
    assert judge_urls(pages.where("false"), rules).count() == 0
    assert judge_urls(pages, rules.where("false")).where("verdict = 'allow' and rule is null").count() == len(urls)


def test_stack_is_carried_from_task_to_task(spark):
    """A rule that opens in the first task still holds in the last, with other rules opening and closing between."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pages = spark.range(3000).selectExpr("id page_id", "concat('http://h', id, '.net/p', id % 7, '/q') url")
        rules = spark.sql("select 'net' host, '/' path, 'block' verdict union all select concat('h', id * 10, '.net'), '/p3/', 'allow' from range(300)")
        found = judge_urls(pages, rules)
        assert found.where("rule = if(page_id % 10 = 0 and page_id % 7 = 3, concat('h', page_id, '.net/p3/'), 'net/')").count() == 3000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_page_verdicts_equal_sql(spark, scale):
    root = data_dir(scale)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM '{root}/pages.parquet'")
    assert Counter(map(tuple, page_verdicts(spark, root).collect())) == Counter(con.sql(PAGE_VERDICTS_SQL).fetchall())
