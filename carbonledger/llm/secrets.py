"""Finds credentials in texts, and links the parts that only together are one.

Assignments to telling names, cloud access ids and long hexadecimal keys are reported
wherever they stand.  A random-looking string, a user name or a service address says
little alone; it is reported if a complementary part lies within the same scope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbonledger.llm.common import table
from carbonledger.llm.matches import pattern_matches

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
CERTAIN = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}"}
# Parts of a credential: an identifier, a secret and an endpoint.
PARTS = {
    "identifier": r"""(?i:\b(?:client|account|tenant|access|key)[_-]?id|\buser(?:_?name)?|\blogin)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]{3,}""",
    "secret": r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])",
    "endpoint": r"""(?i:\b(?:https?|jdbc:[a-z]+|mongodb|postgres(?:ql)?|mysql|redis|amqp|s3)://[^\s"'<>]+|\b(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[a-z0-9.-]{4,})""",
}
KINDS = (*CERTAIN, *PARTS)
# What each part needs near it.  Certain finds serve as parts: access ids identify, the others are secrets.
ROLE = {"assign": "secret", "access": "identifier", "hex": "secret", **{k: k for k in PARTS}}


def _nearest(when: Column, by_start: Window) -> Column:
    """Characters from this span to the nearest one for which ``when`` holds, on either side; null if there is none."""
    before = F.max(F.when(when, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(when, F.col("start"))).over(by_start.rowsBetween(1, Window.unboundedFollowing))
    gaps = [F.when(gap.isNotNull(), F.greatest(gap, F.lit(0))) for gap in (F.col("start") - before, after - F.col("end"))]
    return F.least(*gaps)  # passes over nulls


def secret_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", scope: int = 300) -> DataFrame:
    """(doc_id, kind, start, end) of all credentials and linked parts of credentials.

    A weak secret needs an identifier or an endpoint within ``scope`` characters; a weak identifier and an endpoint need a
    secret there.  Parts that overlap a certain find are left out.  The join of intervals is a sweep
    over each document's sorted spans, so it never forms pairs.  ``doc_id`` must tell the rows apart.
    """
    found = pattern_matches(docs, CERTAIN | PARTS, doc_id, text)
    found = found.filter((F.col("kind") != "assign") | (F.length(F.regexp_extract("found", ASSIGN, 2)) >= 6))
    by_start = Window.partitionBy(doc_id).orderBy("start", "end", "kind")
    certain, role = F.col("kind").isin(*CERTAIN), F.col("role")
    linked = found.withColumn("role", F.element_at(F.create_map(*(F.lit(x) for kv in ROLE.items() for x in kv)), F.col("kind")))
    earlier = F.max(F.when(certain, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    later = F.min(F.when(certain, F.col("start"))).over(by_start.rowsBetween(1, Window.unboundedFollowing))
    linked = linked.select(
        doc_id, "kind", "start", "end", certain.alias("certain"), "role",
        (F.coalesce(earlier > F.col("start"), F.lit(False)) | F.coalesce(later < F.col("end"), F.lit(False))).alias("covered"),
        _nearest(role != "secret", by_start).alias("to_other"), _nearest(role == "secret", by_start).alias("to_secret"))
    partner = F.when(role == "secret", F.col("to_other")).otherwise(F.col("to_secret"))
    return linked.filter(F.col("certain") | (~F.col("covered") & (partner <= scope))).select(doc_id, "kind", "start", "end")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(F.array(*map(F.lit, KINDS)), s["rank"]),
                                                                 s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many credentials it holds, and where they and their parts stand."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    per_doc = secret_spans(docs).groupBy("doc_id").agg(
        *(F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in CERTAIN),
        F.array_sort(F.collect_list(F.struct("start", rank.alias("rank"), "end"))).alias("spans"))
    return docs.select("doc_id").join(per_doc, "doc_id", "left").select(
        "doc_id", *(F.coalesce(f"n_{k}", F.lit(0)).alias(f"n_{k}") for k in CERTAIN),
        F.sha2(F.coalesce(_listed(F.filter("spans", lambda s: s["rank"] < len(CERTAIN))), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(_listed(F.col("spans")), F.lit("")).alias("spans"))
