"""Allows or blocks URLs by fixed rules, and by what is known about pages with the same path template.

Per host, paths form a tree.  Segments that vary (numbers, identifiers, and the rarer values of a place that takes
many) become wildcards.  A branch whose labelled pages don't differ clearly from those of its parent is merged into
it, and so with its siblings that are alike.  A page is judged by the share of blocked pages under its template,
smoothed by the levels above.  A branch without any labels takes the share of the same branch on all hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonledger.llm.common import table
from carbonledger.llm.matches import ascii_lower
from carbonledger.session import stored

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/")]
LEVELS = 3  # path segments in a template, more if a rule looks deeper
WEIGHT = 5.0  # labelled pages that the level above counts for
VALUES = 30  # a place that takes more values than this keeps only those with at least one in so many of its pages
CLEAR = 2.0  # standard errors by which a branch must differ to stand alone


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty where the URL is null or has no ``://``."""
    parts = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    return tuple(F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))


def matching_rule(host: str, path: str, rules: list[tuple[str, str, str]]) -> Column:
    """Struct (size, rule, verdict) of the longest rule that fits; null if none does.

    A rule (verdict, host, path) fits its host and all subdomains, where the path begins with the rule's.
    """
    fits = [F.when((F.concat(F.lit("."), host).endswith(f".{name}")) & F.col(path).startswith(start),
                   F.struct(F.lit(len(name + start)).alias("size"), F.lit(name + start).alias("rule"),
                            F.lit(verdict).alias("verdict"))) for verdict, name, start in rules]
    return F.array_max(F.array_compact(F.array(*fits)))


def path_template(path: str, levels: int = LEVELS) -> Column:
    """The first ``levels`` segments of a path; those with digits or very long ones become wildcards, endings stay."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")

    def general(segment: Column) -> Column:
        ending = F.regexp_extract(segment, r"\.[A-Za-z]{1,5}$", 0)
        return F.when(segment.rlike("[0-9]") | (F.length(segment) > 40), F.concat(F.lit("*"), ending)).otherwise(segment)

    return F.transform(F.slice(segments, 1, levels), general)


def _with_wildcards(leaves: DataFrame, levels: int) -> DataFrame:
    """Add ``shape``: the template with wildcards for the rarer values of places that take many.

    Places are told apart by the shape of what stands before them, so the levels are worked out one after the other.
    """
    leaves = leaves.withColumn("shape", F.col("template"))
    for level in range(1, levels + 1):
        place = ["host", "before"]
        split = leaves.withColumn("before", F.slice("shape", 1, level - 1)).withColumn("value", F.get("shape", F.lit(level - 1)))
        values = split.filter("value is not null").groupBy(*place, "value").agg(F.sum("pages").alias("held"))
        places = values.groupBy(*place).agg(F.count("*").alias("kinds"), F.sum("held").alias("all")).filter(F.col("kinds") > VALUES)
        rare = values.join(places, place).filter(F.col("held") * VALUES < F.col("all")).select(*place, "value", F.lit(True).alias("rare"))
        general = F.concat("before", F.array(F.lit("*")), F.slice("shape", level + 1, levels))
        leaves = stored(split.join(rare, [*place, "value"], "left").withColumn("shape", F.when(F.col("rare"), general).otherwise(
            F.col("shape"))).select(leaves.columns), "templates")
    return leaves


def _branch_shares(leaves: DataFrame, scope: list[str], levels: int, start: Column, elsewhere: DataFrame | None = None) -> DataFrame:
    """(``scope``, shape, purity, branch): each shape's share of blocked pages, refined from the root to the leaf.

    ``elsewhere`` (prefix, share) has the shares for branches that have no labels in this scope.
    """
    leaves = leaves.groupBy(*scope, "shape").agg(F.sum("n").alias("n"), F.sum("b").alias("b"))
    judged = leaves.select(*scope, "shape", start.alias("purity"), F.lit("").alias("branch"))
    for level in range(levels + 1):
        own = F.slice("shape", 1, level) if level else F.array().cast("array<string>")
        counts = leaves.filter(F.size("shape") >= level).groupBy(*scope, own.alias("prefix")).agg(
            F.sum("n").alias("n"), F.sum("b").alias("b"))
        if elsewhere is None:
            counts = counts.withColumn("share", F.lit(None).cast("double"))
        else:
            counts = counts.join(elsewhere, "prefix", "left")
        n, b, above = F.col("n"), F.col("b"), F.col("purity")
        apart = F.abs(b - n * above) > CLEAR * F.sqrt(n * above * (1 - above))
        share = F.when(apart, (b + WEIGHT * above) / (n + WEIGHT)).when(n == 0, F.col("share"))
        name = F.concat(F.when(apart, "/").otherwise("*/"), F.array_join("prefix", "/"))
        judged = judged.withColumn("prefix", own).join(counts, [*scope, "prefix"], "left").withColumn("new", share).select(
            *scope, "shape", F.coalesce("new", above).alias("purity"),
            F.when(F.col("new").isNotNull(), name).otherwise(F.col("branch")).alias("branch"))
    return judged


def template_purity(pages: DataFrame, levels: int = LEVELS) -> DataFrame:
    """(host, template, purity, branch) for every host and template of ``pages`` (host, template, blocked).

    ``blocked`` is null for pages without a label.  ``purity`` is the smoothed share of blocked pages, ``branch``
    the branch that it was taken from; it begins with ``*`` if that is the branch of all hosts.  Counts are summed before
    anything is joined, so a host that holds most pages is one row for each of its templates.
    """
    leaves = _with_wildcards(stored(pages.groupBy("host", "template").agg(
        F.count("*").alias("pages"), F.count("blocked").alias("n"), F.count_if("blocked").alias("b")), "templates"), levels)
    everywhere = leaves.agg(((F.sum("b") + 1) / (F.sum("n") + 2)).alias("purity"))
    start = F.coalesce(F.lit(everywhere.first()[0]), F.lit(0.5))
    # One more leaf for each branch without labels of its own gives that branch's share, as its deeper levels are missing.
    prefixes = leaves.filter(F.size("shape") > 0).select(F.explode(F.transform(
        F.sequence(F.lit(1), F.size("shape")), lambda k: F.slice("shape", 1, k))).alias("shape")).distinct()
    branches = leaves.select("shape", "n", "b").unionByName(prefixes.select("shape", F.lit(0).alias("n"), F.lit(0).alias("b")))
    elsewhere = stored(_branch_shares(branches, [], levels, start).filter(F.size("shape") > 0).select(
        F.col("shape").alias("prefix"), F.col("purity").alias("share")), "branches")
    judged = _branch_shares(leaves, ["host"], levels, start, elsewhere)
    return leaves.select("host", "template", "shape").join(judged, ["host", "shape"]).select("host", "template", "purity", "branch")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], page_id: str = "page_id", url: str = "url",
               most: float = 0.5) -> DataFrame:
    """(page_id, host, path, rule, verdict, branch, purity) for every row.

    The longest fitting rule decides.  Pages that rules decide are the labelled ones from which the templates learn;
    all other pages are blocked if more than ``most`` of their template's pages are.  URLs that are null or
    have no ``://`` have an empty host and path, and are judged like any others.  Repeated rows count, and are returned, as
    often as they occur; very long segments become wildcards.
    """
    # Labels come from the rules, so pages can't differ below the deepest one.
    levels = max([LEVELS, *(start.count("/") for _, _, start in rules)])
    host, path = host_and_path(url)
    split = pages.select(F.col(page_id), host.alias("host"), path.alias("path"))
    split = split.withColumn("host", ascii_lower("host"))
    split = split.withColumn("rule", matching_rule("host", "path", rules)).withColumn("template", path_template("path", levels))
    purity = template_purity(split.select("host", "template", (F.col("rule.verdict") == "block").alias("blocked")), levels)
    return split.join(purity, ["host", "template"], "left").select(
        page_id, "host", "path", F.col("rule.rule").alias("rule"),
        F.coalesce("rule.verdict", F.when(F.col("purity") > most, "block").otherwise("allow")).alias("verdict"),
        "branch", "purity")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule or template."""
    return judge_urls(table(spark, folder, "pages"), RULES)
