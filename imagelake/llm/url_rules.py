"""Allow and block rules for URLs, found by hashed host and path expressions.

A rule names a host, which stands for its subdomains too, and the start of a
path. Each host and path is expanded into its host suffixes joined with its
path prefixes up to each slash. An expression meets a rule through the first
four bytes of its SHA-256 digest; the whole digest and the rest of the rule's
path then confirm the match. The longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imagelake.llm.tables import keep, read_pages

#: (host, start of the path, verdict)
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: Verdict where no rule matches.
OTHERWISE = "allow"


def rule_table(spark: SparkSession, rules=RULES) -> DataFrame:
    """The rules as rows (host, path, verdict)."""
    rows = [F.struct(*[F.lit(v).alias(n) for n, v in zip(("host", "path", "verdict"), rule, strict=True)]) for rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def host_and_path(url: str):
    """Host (A-Z lower-cased) and path of a URL; both are empty without ``://`` or for null."""
    rest = F.when(F.col(url).contains("://"), F.regexp_extract(url, r"(?s)^.*?://([^?#]*)", 1)).otherwise("")
    host = F.substring_index(rest, "/", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower).alias("host"), F.substring(rest, F.length(host) + 1, F.length(rest)).alias("path")


def _digested(expression: str):
    return F.unhex(F.sha2(expression, 256)).alias("digest")


def match_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule for each distinct (host, path) that has one: (host, path, rule, verdict).

    Of equal rules with different verdicts, ``block`` wins.
    """
    hashed = rules.withColumn("folder", F.regexp_extract("path", r"(?s)^(.*/)?", 1)).select(
        F.concat("host", "path").alias("rule"), F.col("path").alias("start"), "verdict",
        _digested(F.concat("host", F.lit(" "), "folder")), (F.length("folder") > 0).cast("int").alias("deep"),
        F.size(F.split("host", r"\.")).alias("labels"), F.regexp_count("folder", F.lit("/")).alias("slashes"),
    )
    hashed = keep(hashed.withColumn("short", F.substring("digest", 1, 4)), "rules")
    most = hashed.agg(F.max("labels"), F.max("slashes")).first()
    labels, slashes = (most[0] or 0), (most[1] or 0)
    # Expressions with more labels or slashes than any rule has cannot match one.
    expanded = (
        places.select("host", "path").distinct().where("host <> ''")
        .select("host", "path", F.explode(F.expr(f"transform(sequence(1, {max(labels, 1)}), n -> substring_index(host, '.', -n))")).alias("suffix"))
        .distinct()
        .select("host", "path", "suffix", F.explode(F.expr(
            f"array_distinct(transform(sequence(0, {slashes}), n -> regexp_extract(path, concat('(?s)^((?:[^/]*/){{', n, '}})'), 1)))"
        )).alias("folder"))
        .select("host", "path", _digested(F.concat("suffix", F.lit(" "), "folder")))
        .withColumn("short", F.substring("digest", 1, 4))
    )
    met = expanded.alias("e").join(hashed.alias("r"), "short").where("e.digest = r.digest AND startswith(path, start)")
    best = F.max(F.struct(F.length("rule"), F.col("verdict"), F.col("rule"))).alias("best")
    return met.groupBy("host", "path").agg(best).select("host", "path", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = OTHERWISE) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages`` (page_id, url).

    A null URL, or one without a host, matches no rule. Repeated rows are
    judged each, other columns are ignored, and with no rules every URL gets
    the verdict ``otherwise``.
    """
    placed = pages.select("page_id", *host_and_path("url"))
    found = match_rules(placed, rules)
    return placed.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict for the URL of every crawled page."""
    return judge_urls(read_pages(spark, tables_dir), rule_table(spark))
