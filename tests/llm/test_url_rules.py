from riverbed.llm import url_rules
from tests.oracle import assert_same_rows


def link(to):
    return f'<html><head><link href="{to}" rel="canonical"></head>'


PAGES = [(1, "http://a.example.net/x", None), (2, "https://b.example.org/1", link("http://A.example.net/x#top")), (3, "http://c.example.org/2", link("//b.example.org/1/")),
         (4, "http://d.example.org/fr/3", link("http://c.example.org/2")), (5, "http://e.example.org/4", "<meta http-equiv='refresh' content='0; url=/5'>"),
         (6, "http://e.example.org/5", link("http://example.com/de/")), (7, "http://f.example.org/6", "no links"), (8, None, link("http://x.net/")),
         (9, "no scheme", None), (9, "HTTP://EXAMPLE.NET", ""), (10, "http://a.example.net/en/?q", ""), (11, "http://notexample.com/de/", "")]


def test_blocks_spread_over_links_and_allow_stands(spark):
    pages = spark.createDataFrame([(*p, "own") for p in PAGES], "page_id long, url string, html string, rule string")
    got = {(r["page_id"], r["host"]): (r["rule"], r["verdict"]) for r in url_rules.judge_pages(pages, url_rules.rule_table(spark)).collect()}
    assert got == {(1, "a.example.net"): ("net/", "block"), (2, "b.example.org"): (None, "block"), (3, "c.example.org"): (None, "block"),
                   (4, "d.example.org"): ("org/fr/", "allow"), (5, "e.example.org"): (None, "block"), (6, "e.example.org"): (None, "block"),
                   (7, "f.example.org"): (None, "allow"), (8, ""): (None, "allow"), (9, ""): (None, "allow"), (9, "example.net"): (None, "allow"),
                   (10, "a.example.net"): ("example.net/en/", "allow"), (11, "notexample.com"): (None, "allow")}


def test_matches_sql(spark, medium):
    assert_same_rows(url_rules.url_verdicts_job(spark, medium).drop("verdict", "address"), medium, url_rules.URL_RULES_SQL)


def test_empty_table(spark):
    assert url_rules.judge_pages(spark.createDataFrame([], "page_id long, url string, html string"), url_rules.rule_table(spark)).isEmpty()
