"""Verdicts on URLs from host and path rules, extended to similar paths by a template tree for each host."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.llm.inputs import pages

# (host and path, verdict); the longest rule that fits a URL wins.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
PURITY = 0.8
DIFFERENCE = 0.2
HOST_SHARE = 0.1  # weight of the whole host in the purity of each of its templates


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL and for text without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _first_rule(rules: Sequence[tuple[str, str]], value: int) -> Column:
    """The rule (0) or its verdict (1) of the longest rule that fits ``host`` and ``path``, else NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[0])):
        host, slash, path = rule[0].partition("/")
        fits = ((F.col("host") == host) | F.endswith(F.col("host"), F.lit("." + host))) & F.startswith(F.col("path"), F.lit(slash + path))
        found = F.when(fits, rule[1] if value else rule[0]).otherwise(found)
    return found


def path_shape(path: Column) -> Column:
    """All path segments with numbers replaced by ``*``."""
    return F.array_remove(F.split(F.regexp_replace(path, r"[0-9]+", "*"), "/"), "")


def path_templates(labelled: DataFrame) -> DataFrame:
    """(host, shape, template, purity) for every path shape of ``labelled`` (host, shape, rule, label).

    Shapes form a tree for each host.  A branch becomes a wildcard when it is
    like all branches of its parent taken together: the shares of what follows
    differ by DIFFERENCE at most in total, and so do the shares of ``block``
    among labelled rows.

    ``purity`` is the share of a template's rows that rules block, rows without
    a label included, smoothed towards the same share of the host.  So a few
    unlabelled pages that look like a blocked section are blocked with it, while
    one blocked branch among many clean ones is no reason to block those.  Only
    shares count, so a host's size changes nothing.
    """
    counts = labelled.groupBy("host", "shape").agg(
        F.count("*").alias("n"), F.count_if(F.col("label") == "block").alias("blocked"), F.count("label").alias("labelled")
    )
    # What lies before and behind a segment is told apart by hashes, so a path of many segments does not repeat itself in each.
    nodes = counts.select("*", F.posexplode("shape").alias("level", "branch")).select(
        "host", "shape", "level", "branch", "n", "blocked", "labelled", F.xxhash64(F.slice("shape", F.lit(1), F.col("level"))).alias("parent"),
        F.xxhash64(F.slice("shape", F.col("level") + 2, F.size("shape"))).alias("rest"),
    )
    parent, sums = ["host", "parent"], ("n", "blocked", "labelled")
    observed = nodes.groupBy(*parent, "branch", "rest").agg(*[F.sum(c).alias(c) for c in sums])
    kinds = observed.groupBy(*parent, "rest").agg(F.sum("n").alias("kind_n"))
    branches = observed.groupBy(*parent, "branch").agg(*[F.sum(c).alias(f"branch_{c}") for c in sums])
    pools = branches.groupBy(*parent).agg(*[F.sum(f"branch_{c}").alias(f"pool_{c}") for c in sums])
    sizes = branches.join(pools, parent).where("branch_n < pool_n")
    # Two distributions share the sum of their smaller parts; the rest is their difference.
    common = F.least(F.col("n") / F.col("branch_n"), F.col("kind_n") / F.col("pool_n"))
    shared = observed.join(kinds, [*parent, "rest"]).join(sizes.select(*parent, "branch", "branch_n", "pool_n"), [*parent, "branch"])
    shared = shared.groupBy(*parent, "branch").agg(F.sum(common).alias("common"))
    blocked_shares = [F.try_divide(f"{c}_blocked", f"{c}_labelled") for c in ("branch", "pool")]
    labels_differ = F.coalesce(F.abs(blocked_shares[0] - blocked_shares[1]), F.lit(0.0))
    alike = (1 - F.col("common") <= DIFFERENCE + 1e-9) & (labels_differ <= DIFFERENCE + 1e-9)
    judged = sizes.join(shared, [*parent, "branch"]).select(*parent, "branch", alike.alias("alike"))
    named = nodes.select("host", "shape", "level", "branch", "parent").join(judged, [*parent, "branch"], "left").groupBy("host", "shape").agg(
        F.sort_array(F.collect_list(F.struct("level", F.when(F.col("alike"), "*").otherwise(F.col("branch")).alias("name")))).alias("names")
    ).select("host", "shape", F.concat(F.lit("/"), F.array_join("names.name", "/")).alias("template"))
    sized = named.join(counts.select("host", "shape", "n", "blocked"), ["host", "shape"])
    templates = sized.groupBy("host", "template").agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked"))
    hosts = templates.groupBy("host").agg((F.sum("blocked") / F.sum("n")).alias("host_blocked"))
    smoothed = (1 - HOST_SHARE) * (F.col("blocked") / F.col("n")) + HOST_SHARE * F.col("host_blocked")
    purity = templates.join(hosts, "host").select("host", "template", smoothed.alias("purity"))
    return named.join(purity, ["host", "template"]).select("host", "shape", "template", "purity")


def judge_urls(table: DataFrame, rules: Sequence[tuple[str, str]] = RULES, threshold: float = PURITY) -> DataFrame:
    """``allow`` or ``block`` for the ``url`` of every row of ``table`` (page_id, url).

    A rule decides where one fits: its host is the URL's or a parent domain,
    and the path starts with the rule's.  Other URLs are blocked when the purity of
    their path template is ``threshold`` or more (see ``path_templates``), and
    allowed otherwise.  A NULL url or one without a scheme has an empty host and
    path and is allowed, as is a URL without path segments that no rule fits;
    repeated rows are judged alike; other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    judged = table.select("page_id", host.alias("host"), path.alias("path")).select(
        "*", path_shape(F.col("path")).alias("shape"), _first_rule(rules, 0).alias("rule"), _first_rule(rules, 1).alias("label")
    )
    return judged.join(path_templates(judged), ["host", "shape"], "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("label", F.when(F.col("purity") >= threshold, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("template", F.lit("/")).alias("template"), F.coalesce("purity", F.lit(0.0)).alias("purity"),
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on the url of every row of ``pages``."""
    return judge_urls(pages(spark, root))
