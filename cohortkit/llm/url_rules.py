"""Judging urls by allow and block rules for hosts and paths.

A rule covers its host and all subdomains. With the host's labels reversed
(``news.example.net`` becomes ``net.example.news.``) these are the keys that
begin with the rule's key: an interval in sorted order. Such intervals nest
or lie apart. So the rules' hosts are laid out in order, each with the stack
of rules that hold there, and one sorted sweep over urls and rule hosts
carries the latest stack to every url.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.sources.tables import load_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# The rules that pages are judged by: verdict, host, path.
PAGE_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels from last to first, each with a dot behind it; subdomains begin with their domain's key."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def nested_rules(rules: DataFrame) -> DataFrame:
    """(key, stack) per host of ``rules(verdict, host, path)``: its own rules and those of the domains around it.

    Every host is matched with its parent domains by equal keys. Rules
    without a host, path or verdict are ignored; of rules that differ only in the
    verdict, the one to block holds.
    """
    clean = (rules.where("host <> '' and path is not null and verdict is not null")
             .groupBy(F.translate("host", _UPPER, _LOWER).alias("host"), "path").agg(F.max("verdict").alias("verdict"))
             .withColumn("key", host_key(F.col("host"))))
    labels = F.split(F.expr("substring(key, 1, length(key) - 1)"), r"\.")
    parents = clean.select("key").distinct().withColumn("labels", labels).select(
        "key", F.explode(F.expr(
            "transform(sequence(1, size(labels)), n -> concat(array_join(slice(labels, 1, n), '.'), '.'))"
        )).alias("parent"))
    text = F.concat("host", "path")
    rule = F.struct(F.length(text).alias("length"), F.length("host").alias("host_length"), text.alias("rule"),
                    F.col("key").alias("host_key"), F.col("path").alias("rule_path"), "verdict")
    return (parents.join(clean.select(F.col("key").alias("parent"), rule.alias("rule")), "parent")
            .groupBy("key").agg(F.sort_array(F.collect_list("rule"), asc=False).alias("stack")))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow",
               lanes: int | None = None) -> DataFrame:
    """``pages`` as a struct ``page`` with ``host``, ``path``, ``rule`` and ``verdict``.

    A rule fits if the url's path begins with the rule's; the longest one
    decides, and ``default`` where none fits. The urls are dealt out evenly
    over ``lanes`` (as many as shuffle partitions), each sorted and swept by
    itself with the rules' hosts, so a host that most urls share is no
    burden. Null urls and those without ``://`` have an empty host and path
    and fit no rule. Repeated rows each get their verdict.
    """
    lanes = lanes or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    url = F.col(url_col)
    urls = pages.select(
        F.struct(*pages.columns).alias("page"), url_host(url).alias("host"), url_path(url).alias("path"),
        host_key(url_host(url)).alias("key"), F.pmod(F.monotonically_increasing_id(), F.lit(lanes)).alias("lane"))
    hosts = nested_rules(rules).select(
        "key", "stack", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))).alias("lane"))
    # at equal keys the rules' host comes first: its page is null
    sweep = (Window.partitionBy("lane").orderBy("key", F.col("page").isNotNull())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    swept = (urls.unionByName(hosts, allowMissingColumns=True)
             .withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).where("page is not null"))
    fitting = F.filter("stack", lambda r: F.startswith(F.col("key"), r.host_key) & F.startswith(F.col("path"), r.rule_path))
    return swept.withColumn("best", F.get(fitting, F.lit(0))).select(
        "page", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's url judged by ``PAGE_RULES``."""
    rules = spark.createDataFrame(PAGE_RULES, "verdict string, host string, path string")
    judged = judge_urls(load_table(spark, root, "pages").select("page_id", "url"), rules)
    return judged.select("page.page_id", "host", "path", "rule", "verdict")


JUDGE_PAGES_SQL = r"""
WITH urls AS (
  SELECT page_id,
    coalesce(translate(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'),
      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
    coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path
  FROM pages),
rules(verdict, rule_host, rule_path) AS (VALUES
  ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/'))
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules
  ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id, host, path ORDER BY length(rule_host || rule_path) DESC) = 1
"""
