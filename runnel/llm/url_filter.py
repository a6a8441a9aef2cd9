"""URL filtering by path templates learned per host, with DataFrame functions only.

Hand-written rules decide the URLs they fit. From these decisions the others are judged: the
paths of a host form a tree, branch by branch from its root. A segment whose share of blocked URLs
does not differ from that of its siblings, clearly so if it is rare, becomes a wildcard, so
similar branches merge. A template is rejected when its share of blocked URLs, smoothed by that
of the same path on other hosts and by that of all URLs, exceeds a limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runnel.llm.columns import unused
from runnel.session import stored

WILDCARD, TAIL = "*", "**"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in
    lower case; empty for null and where there is no ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for null and where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules`` (verdict, host and path prefix) that fits, as struct (rule,
    verdict), or null. A rule fits its host and all subdomains. The list should be short: every
    URL is held against each rule."""
    longest_first = sorted(rules, key=lambda r: (-len(r[1]), r[1]))
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in reversed(longest_first):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit(f".{domain}"))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def path_templates(urls: DataFrame, depth: int = 3, least_share: float = 0.02, least_urls: int = 20, z: float = 2.0) -> DataFrame:
    """(host, path, template, blocked, labelled) for each distinct (host, path) of ``urls``.

    ``urls`` has columns ``host``, ``path``, ``n``, ``labelled`` and ``blocked`` (counts). A
    template is an array of segments, kept or made wildcards, and ``**`` for any that follow. It
    has the first ``depth`` segments of the path and goes on below them, level by level, as long
    as a branch of ``least_urls`` URLs or more holds both blocked and other labelled ones.
    """
    segments, ended, level = F.filter(F.split("path", "/"), lambda s: s != ""), [], 0
    tree = urls.withColumns({"segments": segments, "template": F.array().cast("array<string>")})
    while True:
        if level >= depth:
            mixed = tree.groupBy("host", "template").agg(
                *[F.sum(c).alias(c) for c in ("n", "labelled", "blocked")], F.max(F.size("segments")).alias("longest")
            )
            mixed = mixed.where((F.col("n") >= least_urls) & (F.col("blocked") > 0) & (F.col("blocked") < F.col("labelled")) & (F.col("longest") > level))
            mixed = stored(mixed.select("host", "template"), "url_templates")
            ended.append(tree.join(mixed, ["host", "template"], "left_anti"))
            if mixed.isEmpty():
                break
            tree = tree.join(mixed, ["host", "template"], "left_semi")
        here = tree.withColumn("segment", F.get("segments", F.lit(level)))
        branches = here.where("segment IS NOT NULL").groupBy("host", "template", "segment").agg(*[F.sum(c).alias(c) for c in ("n", "labelled", "blocked")])
        parents = branches.groupBy("host", "template").agg(*[F.sum(c).alias(f"all_{c}") for c in ("n", "labelled", "blocked")])
        share = (F.col("all_blocked") + 1) / (F.col("all_labelled") + 2)
        off = F.abs(F.col("blocked") - F.col("labelled") * share)
        differs = off > z * F.sqrt(F.col("labelled") * share * (1 - share)) + 0.5
        clearly = (F.col("labelled") >= least_urls) & (off > 2 * z * F.sqrt(F.col("labelled") * share * (1 - share)) + 0.5)
        common = (F.col("n") >= least_urls) & ((F.col("n") >= least_share * F.col("all_n")) | clearly)
        kept = branches.join(parents, ["host", "template"]).where(common & differs).select("host", "template", "segment", F.lit(True).alias("kept"))
        part = F.when(F.col("segment").isNull(), F.array().cast("array<string>")).otherwise(F.array(F.when(F.col("kept"), F.col("segment")).otherwise(WILDCARD)))
        tree = stored(
            here.join(kept, ["host", "template", "segment"], "left").withColumn("template", F.concat("template", part)).drop("segment", "kept"),
            "url_templates",
        )
        level += 1
    longer = F.when(F.size("segments") > F.size("template"), F.array(F.lit(TAIL))).otherwise(F.array().cast("array<string>"))
    return reduce(DataFrame.unionByName, ended).select("host", "path", F.concat("template", longer).alias("template"), "blocked", "labelled")


def rejected_paths(templates: DataFrame, limit: float = 0.5, weight: float = 5.0) -> DataFrame:
    """(host, path) of the paths whose template has a smoothed blocked share over ``limit``.

    The share of a template on its host is smoothed by ``weight`` URLs with the share of the
    same template on all hosts, which in turn is smoothed by the share of all URLs.
    """
    counts = [F.sum("blocked").alias("blocked"), F.sum("labelled").alias("labelled")]
    own = templates.groupBy("host", "template").agg(*counts)
    anywhere = own.groupBy("template").agg(F.sum("blocked").alias("any_blocked"), F.sum("labelled").alias("any_labelled"))
    total = own.agg(*counts).first()
    base = (total.blocked or 0) / max(total.labelled or 0, 1)
    shape = (F.col("any_blocked") + weight * base) / (F.col("any_labelled") + weight)
    purity = (F.col("blocked") + weight * shape) / (F.col("labelled") + weight)
    bad = own.join(anywhere, "template").where(purity > limit).select("host", "template")
    return templates.join(bad, ["host", "template"], "left_semi").select("host", "path")


def judged_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url") -> DataFrame:
    """``pages`` with a column ``judged``: struct (host, path, rule, verdict).

    ``verdict`` is that of the longest fitting rule, else ``block`` where the URL's template is
    rejected and ``allow`` otherwise. ``rule`` is null where none fits.
    """
    address, rejected = unused(pages, "address"), unused(pages, "rejected")
    split = pages.withColumn(address, F.struct(url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path")))
    verdict = fitting_rule(F.col("host"), F.col("path"), rules)["verdict"]
    paths = (
        split.groupBy(f"{address}.host", f"{address}.path")
        .agg(F.count("*").alias("n"))
        .withColumn("verdict", verdict)
        .select("host", "path", "n", F.when(F.col("verdict").isNotNull(), F.col("n")).otherwise(0).alias("labelled"), F.when(F.col("verdict") == "block", F.col("n")).otherwise(0).alias("blocked"))
    )
    bad = stored(rejected_paths(path_templates(paths)), "url_templates").select(F.struct("host", "path").alias(address), F.lit(True).alias(rejected))
    host, path = F.col(address)["host"], F.col(address)["path"]
    rule = fitting_rule(host, path, rules)
    judged = F.struct(
        host.alias("host"), path.alias("path"), rule["rule"].alias("rule"),
        F.coalesce(rule["verdict"], F.when(F.col(rejected), "block").otherwise("allow")).alias("verdict"),
    )
    return split.join(bad, address, "left").withColumn("judged", judged).drop(address, rejected)
