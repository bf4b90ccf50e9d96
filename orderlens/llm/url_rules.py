"""Allow and block urls by host and path rules, as a sorted sweep over nested prefix rules.

A rule (host, path, verdict) fits its host and every subdomain when the url's path starts with the
rule's path; the longest fitting rule decides. Read as text, the paths that start with a rule's path
are one interval, and two such intervals are either nested or apart. So it is enough to sort urls
and rules together: the last rule before a url, or a rule around that one, is the innermost fit.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.common import deal_out


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty for NULL or a text without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def reversed_host(host: Column) -> Column:
    """``www.example.org`` as ``org.example.www``: a host's subdomains follow it in sorted order."""
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def nested_rules(rules: DataFrame) -> DataFrame:
    """Each rule's key (reversed host, path) with the stack of rules active there, outermost first.

    Of rules with the same host and path, blocking wins.
    """
    one = (
        rules.where(F.col("host").isNotNull() & F.col("path").isNotNull())
        .groupBy(reversed_host(F.col("host")).alias("site"), "path")
        .agg(F.min("host").alias("host"), F.max(F.col("verdict") == "block").alias("block"))
    )
    outer = one.select("site", F.col("path").alias("prefix"),
                       F.struct(F.length("path").alias("length"), "path", "host", "block").alias("rule"))
    prefixes = one.select("site", "path", F.explode(F.transform(
        F.sequence(F.lit(0), F.length("path")), lambda n: F.substring("path", F.lit(1), n))).alias("prefix"))
    return prefixes.join(outer, ["site", "prefix"]).groupBy("site", "path").agg(
        F.sort_array(F.collect_list("rule")).alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Return page_id, host, path, rule and verdict for every row of ``pages`` (page_id, url).

    ``rule`` is host and path of the longest fitting rule (of two equally long ones, that with the
    longer host), or NULL, when ``verdict`` is ``default``. A NULL url or one without a host gets
    ``default``; repeated rows come back as often; other columns are ignored; an empty rule table
    fits nothing.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    stacks = nested_rules(rules)
    labels = rules.agg(F.coalesce(F.max(F.size(F.split("host", r"\."))), F.lit(0))).first()[0]

    # A url is looked up under its host and each parent domain, as far as rules reach.
    names = F.reverse(F.split("host", r"\."))
    sites = F.transform(F.sequence(F.lit(1), F.least(F.size(names), F.lit(max(labels, 1)))),
                        lambda n: F.array_join(F.slice(names, 1, n), "."))
    places = urls.distinct().withColumn("site", F.explode(sites))
    ruled = places.groupBy("site").agg(F.count("*").alias("n_urls")).join(
        stacks.select("site").distinct(), "site", "left_semi")
    many, groups = deal_out(places, ruled, "site", "n_urls", "page_id")

    # Rules sort before urls of the same path, so a rule is active from its own path on.
    events = many.join(groups.select("site", "piece"), ["site", "piece"]).select(
        "site", "piece", "path", F.lit(1).alias("is_url"), "page_id", "host",
        F.lit(None).cast(stacks.schema["stack"].dataType).alias("stack"),
    ).unionByName(groups.select("site", "piece").join(stacks, "site").select(
        "site", "piece", "path", F.lit(0).alias("is_url"), F.lit(None).cast(pages.schema["page_id"].dataType).alias("page_id"),
        F.lit(None).cast("string").alias("host"), "stack"))
    sweep = Window.partitionBy("site", "piece").orderBy("path", "is_url").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    active = events.withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).where("is_url = 1")
    inner = F.try_element_at(F.filter("stack", lambda r: F.startswith("path", r["path"])), F.lit(-1))
    best = (
        active.select("page_id", "host", "path", inner.alias("r")).where("r is not null")
        .groupBy("page_id", "host", "path")
        .agg(F.max(F.struct((F.length("r.host") + F.length("r.path")).alias("length"),
                            F.length("r.host").alias("labels"), "r.host", "r.path", "r.block")).alias("r"))
    )
    u, b = urls.alias("u"), best.alias("b")
    same = [F.col(f"u.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("page_id", "host", "path")]
    return u.join(b, same, "left").select(
        "u.page_id", "u.host", "u.path",
        F.concat("b.r.host", "b.r.path").alias("rule"),
        F.when(F.col("b.r").isNull(), default).when(F.col("b.r.block"), "block").otherwise("allow").alias("verdict"),
    )
