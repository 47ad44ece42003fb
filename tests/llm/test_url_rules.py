import hashlib

import pytest

from lodgeprep.llm import url_rules

URLS = {  # url: host, path, rule, verdict
    "https://WWW.Example.com/en/a?x#y": ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
    "http://blog.example.com/en/": ("blog.example.com", "/en/", "example.com/en/", "block"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://a.net/fr/b": ("a.net", "/fr/b", "net/fr/", "block"),
    "http://a.net/fr": ("a.net", "/fr", None, "allow"),
    "http://x.com": ("x.com", "", None, "allow"),
    "http://x.com?u=://y.net/fr/": ("x.com", "", None, "allow"),
    "x.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "http://" + "a." * 5000 + "net/es/": ("a." * 5000 + "net", "/es/", "net/es/", "block"),
}


@pytest.fixture
def rules(spark):
    return spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")


def test_urls(spark, rules):
    rows = [(u, "old") for u in URLS] * 2  # repeated rows, and a column with a clashing name
    found = url_rules.judge_urls(spark.createDataFrame(rows, "url string, verdict string"), rules)
    assert found.count() == len(rows)
    got = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found.collect()}
    assert got == URLS


def test_without_rules_or_rows(spark, rules):
    pages = spark.createDataFrame([("http://x.com/",)], "url string")
    row = url_rules.judge_urls(pages, rules.limit(0), default="block").first()
    assert (row["rule"], row["verdict"]) == (None, "block")
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_ties_block(spark):
    rules = spark.createDataFrame([("a.com", "/", "allow"), ("A.com", "/", "block"), (None, "/", "allow")],
                                  "host string, path string, verdict string")
    pages = spark.createDataFrame([("http://a.com/",)], "url string")
    assert url_rules.judge_urls(pages, rules).first()["verdict"] == "block"


def test_rules_with_one_hash_prefix(spark):
    seen = {}
    for i in range(10**6):
        host = f"h{i}.org"
        other = seen.setdefault(hashlib.sha256(f"{host}/".encode()).hexdigest()[:8], host)
        if other != host:
            break
    assert other != host
    pages = spark.createDataFrame([(f"http://{host}/",), (f"http://{other}/",)], "url string")
    rules = [(host, "/", "block"), (other, "/", "allow")]
    for n in (1, 2):
        found = url_rules.judge_urls(pages, spark.createDataFrame(rules[:n], "host string, path string, verdict string"))
        assert {r["host"]: r["rule"] for r in found.collect()} == {
            host: f"{host}/", other: f"{other}/" if n == 2 else None}
