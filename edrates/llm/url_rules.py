"""Allow and block rules for URLs, matched through hashed host and path expressions.

A rule names a host, with all its subdomains, and the beginning of a path.  Each
URL is expanded into the host suffixes and path beginnings that some rule could
have; those meet the rules in an equality join on the first digits of a SHA-256
digest, and the whole digest confirms the match.  The longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edrates.llm.tables import free_name, quoted, read_table

#: Rules of the page crawl: host, beginning of the path, verdict.
CRAWL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
DEFAULT_VERDICT = "allow"
_PREFIX_DIGITS = 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\.", -1))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def rule_table(spark: SparkSession, rules: tuple[tuple[str, str, str], ...]) -> DataFrame:
    """Rules as a table: host, path, verdict."""
    return spark.createDataFrame(list(rules), "host string, path string, verdict string")


def apply_rules(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = DEFAULT_VERDICT) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    A column that ``pages`` already has keeps its name and the new one gets a
    number.  Of equally long rules the one that sorts first decides.  A null URL, or
    one without ``://``, has an empty host and path, which no rule with a host fits.
    """
    rules = rules.select("host", "path", "verdict").where("host is not null and path is not null")
    # how many labels and path characters rules have: at most some thousand pairs, since URLs are short
    shapes = [(r[0], r[1]) for r in rules.select(_labels(F.col("host")), F.length("path")).distinct().collect()]
    names = {n: free_name(pages, n) for n in ("host", "path", "rule", "verdict")}
    placed = pages.withColumns({names["host"]: host_of(F.col(quoted(url_col))),
                                names["path"]: path_of(F.col(quoted(url_col)))})
    if not shapes:
        return placed.withColumns({names["rule"]: F.lit(None).cast("string"), names["verdict"]: F.lit(default)})

    digest = _digest(F.col("host"), F.col("path"))
    known = rules.select(digest.alias("rule_digest"), F.substring(digest, 1, _PREFIX_DIGITS).alias("prefix"),
                         F.concat("host", "path").alias("rule"), F.col("verdict"))
    host, path = F.col("host"), F.col("path")
    forms = F.array(*[
        F.when((_labels(host) >= labels) & (F.length(path) >= length),
               _digest(F.substring_index(host, ".", -labels), F.substring(path, 1, length)))
        for labels, length in shapes])
    urls = placed.select(F.col(names["host"]).alias("host"), F.col(names["path"]).alias("path")).distinct()
    found = (urls.withColumn("digest", F.explode(F.array_compact(forms)))
             .withColumn("prefix", F.substring("digest", 1, _PREFIX_DIGITS))
             .join(known, "prefix").where("digest = rule_digest")
             .groupBy("host", "path")
             .agg(F.min(F.struct((-F.length("rule")).alias("n"), "rule", "verdict")).alias("best"))
             .select(F.col("host").alias("_h"), F.col("path").alias("_p"), "best"))
    hit = free_name(placed, "_best")
    found = found.withColumnRenamed("best", hit)
    return (placed.join(found, (F.col(quoted(names["host"])) == F.col("_h")) & (F.col(quoted(names["path"])) == F.col("_p")), "left")
            .withColumns({names["rule"]: F.col(hit)["rule"],
                          names["verdict"]: F.coalesce(F.col(hit)["verdict"], F.lit(default))})
            .drop("_h", "_p", hit))


def url_verdicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return apply_rules(pages, rule_table(spark, CRAWL_RULES)).drop("url")
