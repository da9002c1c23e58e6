"""Block and allow decisions for page addresses, spread over redirects.

Rules name a host and the beginning of a path. Addresses that redirect to one another, or
name one another as canonical, are one resource: a block of any of them holds for all the
others that no rule mentions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.graph import connected_components
from riverbed.llm.storage import read_table, stored

#: Action, host, path. A rule covers the host's subdomains.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""

URL_RULES_SQL = r"""
WITH u AS (SELECT page_id, coalesce(url, '') AS url, instr(coalesce(url, ''), '://') AS spot FROM pages),
r AS (SELECT page_id, CASE WHEN spot > 0 THEN substr(url, spot + 3) ELSE '' END AS rest FROM u),
p AS (SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
             'abcdefghijklmnopqrstuvwxyz') AS host, regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path FROM r)
SELECT page_id, host, path,
       CASE WHEN (host = 'example.net' OR host LIKE '%.example.net') AND path LIKE '/en/%' THEN 'example.net/en/'
            WHEN (host = 'example.com' OR host LIKE '%.example.com') AND path LIKE '/de/%' THEN 'example.com/de/'
            WHEN (host = 'org' OR host LIKE '%.org') AND path LIKE '/fr/%' THEN 'org/fr/'
            WHEN (host = 'net' OR host LIKE '%.net') AND path LIKE '/%' THEN 'net/' END AS rule
FROM p
"""


def host_of(url: Column) -> Column:
    """Host in lower case; empty for a null or an address without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def address_of(url: Column) -> Column:
    """Name of the resource: scheme, fragment and a last slash don't tell resources apart."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.concat(host_of(url), F.regexp_replace(path_of(url), "/$", ""), query)


def rule_table(spark: SparkSession, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    return spark.createDataFrame(rules, "action string, rule_host string, rule_path string")


def matched_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, path, rule, action`` for each distinct host and path that a rule fits; the longest rule wins.

    Every ending of the host is looked up in the rules by equality, so block lists may be as
    long as the page table. Of equal rules with both actions, allow wins.
    """
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))
    name = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(name).alias("length"), (F.col("action") == "allow").alias("allow"),
                          name.alias("rule"), F.col("action").alias("action")))
    return (pages.select("host", "path").distinct().withColumn("rule_host", F.explode(endings))
            .join(rules, "rule_host").where(F.col("path").startswith(F.col("rule_path")))
            .groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.action"))


def alias_links(pages: DataFrame) -> DataFrame:
    """``a, b, url``: addresses that a page's redirect or canonical link makes one resource, and where it leads."""
    target = F.explode(F.array(F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REFRESH, 1)))
    links = pages.where(F.col("html").rlike("(?i)canonical|refresh")).select("url", target.alias("to")).where("to != ''")
    site = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*(?:/[^?#]*(?=/)|))", 1)
    to = (F.when(F.col("to").contains("://"), F.col("to")).when(F.col("to").startswith("//"), F.concat(F.lit("http:"), "to"))
          .when(F.col("to").startswith("/"), F.concat(site, "to")).otherwise(F.concat(folder, F.lit("/"), "to")))
    return links.select(address_of(F.col("url")).alias("a"), address_of(to).alias("b"), to.alias("url")).where("a != b AND a != '' AND b != ''")


def parts_of(urls: DataFrame, *columns: str) -> DataFrame:
    url = F.col("url")
    return urls.select(*columns, host_of(url).alias("host"), path_of(url).alias("path"), address_of(url).alias("address"))


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict, address`` for every row of ``pages``.

    A fitting rule decides. A page without one is blocked if a rule blocks any address it is
    linked to by redirects and canonical links, over any number of steps, whether that is in
    the table or not; a page that a rule allows stays allowed. All others are allowed, null
    and malformed addresses among them.
    """
    links = stored(alias_links(pages), "links")
    judged = parts_of(pages, "page_id")
    judged = judged.join(matched_rules(judged, rules), ["host", "path"], "left")
    linked = parts_of(links.select("url").union(pages.select("url")))
    groups = connected_components(links).withColumnRenamed("node", "address")
    blocked = linked.join(groups, "address").join(
        matched_rules(linked, rules).where("action = 'block'"), ["host", "path"], "left_semi").select("component").distinct()
    spread = groups.join(blocked, "component").select("address", F.lit("block").alias("spread"))
    return judged.join(spread, "address", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("action", "spread", F.lit("allow")).alias("verdict"), "address")


def url_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts for the whole ``pages`` table."""
    return judge_pages(read_table(spark, folder, "pages"), rule_table(spark))
