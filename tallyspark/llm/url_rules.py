"""Allow and block rules for URLs, looked up by hash.

A rule `host/path` fits its host and every subdomain when the URL's path
starts with the rule's. Each URL is expanded into the host suffixes and path
prefixes whose shape some rule has; their short hash prefixes meet the rules
in an equi-join, full digests confirm, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources.tables import read_table

RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)


def url_parts(pages: DataFrame) -> DataFrame:
    """`page_id` with `host` and `path` of `url`; both empty for null or no `://`."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract("rest", r"^[^/?#]*", 0)
    lower = F.translate("host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.select("page_id", F.coalesce(rest, F.lit("")).alias("rest")).select("page_id", "rest", host.alias("host")).select(
        "page_id", lower.alias("host"), F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Verdict on every page: page_id, host, path, rule, verdict.

    `rules` has `rule` and `verdict`. A URL that no rule fits gets `default`
    and a null rule. Of rules of equal length, block wins. Repeated pages are
    judged each; distinct host and path pairs are looked up once.
    """
    parts = url_parts(pages)
    digest = lambda e: F.sha2(e, 256)
    listed = (
        rules.withColumn("host", F.substring_index("rule", "/", 1))
        .withColumn("start", F.expr("substring(rule, length(host) + 1)"))
        .select("rule", "verdict", F.size(F.split("host", r"\.")).alias("labels"), F.length("start").alias("chars"), digest(F.col("rule")).alias("digest"))
        .withColumn("short", F.substring("digest", 1, 8))
    )
    # Host labels and path characters that rules have: a few pairs, however many rules there are.
    shapes = listed.agg(F.collect_set(F.struct("labels", "chars")).alias("shapes"))
    expressions = (
        parts.select("host", "path")
        .distinct()
        .crossJoin(F.broadcast(shapes))
        .select("host", "path", F.explode("shapes").alias("shape"))
        .where((F.size(F.split("host", r"\.")) >= F.col("shape.labels")) & (F.length("path") >= F.col("shape.chars")))
        .select("host", "path", digest(F.expr("concat(substring_index(host, '.', -shape.labels), substring(path, 1, shape.chars))")).alias("full"))
        .withColumn("short", F.substring("full", 1, 8))
    )
    order = F.struct(F.length("rule").alias("size"), (F.col("verdict") == "block").alias("block"), "rule", "verdict")
    found = (
        expressions.join(listed, "short")
        .where(F.col("full") == F.col("digest"))
        .groupBy("host", "path")
        .agg(F.max(order).alias("best"))
    )
    return parts.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )


def filter_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of `RULES` on every crawled page."""
    rules = spark.createDataFrame(list(RULES), "rule string, verdict string")
    return judge_urls(read_table(spark, folder, "pages"), rules)
