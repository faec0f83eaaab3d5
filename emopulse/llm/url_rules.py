"""Allow and block rules for urls, found by a sorted sweep over nested prefixes.

A rule holds for a host with all its subdomains and for the paths that start with its
own.  Written with the labels reversed (``org.example``), every domain level above a
host is a key, and under one key a rule covers an interval of the sorted paths: all
that begin with its prefix.  Such intervals lie inside each other or apart.  So each
rule carries the stack of rules around it, and a sweep over the sorted rules and paths
hands every path the stack that was opened last; the innermost entry that still
contains the path is the longest rule.  All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALTS = 64
"""Parts into which the urls below one domain are dealt, each with its own copy of the rules."""

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z lower-cased; empty without ``://``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """The path, without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _with_stacks(rules: DataFrame) -> DataFrame:
    """Each rule as ``(domain, at, stack)``; ``stack`` lists the rules that contain it, itself included, shortest first."""
    own = (rules.where("host is not null and path is not null and verdict is not null")
           .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
           .select(F.concat_ws(".", _labels(F.col("host"))).alias("domain"), "host", "path", "verdict"))
    prefixes = own.select("domain", F.col("path").alias("at"), F.explode(F.sequence(F.lit(0), F.length("path"))).alias("n"))
    prefixes = prefixes.select("domain", "at", F.expr("substring(at, 1, n)").alias("path"))
    entry = F.struct(F.length("path").alias("size"), "path", "host", "verdict")
    return prefixes.join(own, ["domain", "path"]).groupBy("domain", "at").agg(F.sort_array(F.collect_list(entry)).alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow", salts: int = SALTS) -> DataFrame:
    """``pages`` with ``host``, ``path``, the longest fitting ``rule`` and its ``verdict`` (columns of these names are replaced).

    ``rules`` has ``host``, ``path`` and ``verdict``.  Where no rule fits, ``rule`` is null
    and the verdict is ``default``; so it is for null urls and urls without ``://``.
    Length counts host and path together; of equal lengths the longer host wins, and
    of two verdicts for one rule the later in the alphabet (``block`` before ``allow``).
    Rules with a null in any column are ignored.
    """
    pages = pages.drop(*[c for c in ("host", "path", "rule", "verdict") if c != url_col])
    pages = pages.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    stacks = _with_stacks(rules)
    depth = stacks.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 0

    urls = pages.select("host", "path").distinct()
    labels = _labels(F.col("host"))
    levels = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(depth, 1)))), lambda n: F.concat_ws(".", F.slice(labels, 1, n)))
    salt = F.pmod(F.xxhash64("host", "path"), F.lit(salts)).cast("int")
    swept = urls.select(F.explode(levels).alias("domain"), salt.alias("salt"), F.col("path").alias("at"), "host", "path", F.lit(None).cast(stacks.schema["stack"].dataType).alias("stack"))
    dealt = stacks.select("domain", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"), "at",
                          F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path"), "stack")
    # Rules come before the paths that equal their prefix.
    sweep = Window.partitionBy("domain", "salt").orderBy("at", F.col("host").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    opened = swept.union(dealt).withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).where("host is not null")
    fitting = F.filter("stack", lambda rule: F.startswith(F.col("path"), rule["path"]))
    best = opened.select("host", "path", F.element_at(F.when(F.size(fitting) > 0, fitting), -1).alias("found")).where("found is not null")
    size = F.struct((F.length("found.host") + F.length("found.path")), F.length("found.host"))
    best = (best.groupBy("host", "path").agg(F.max_by("found", size).alias("found"))
            .select("host", "path", F.concat("found.host", "found.path").alias("rule"), F.col("found.verdict").alias("verdict")))
    out = pages.join(best, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))
    return out.select(*pages.columns, "rule", "verdict")
