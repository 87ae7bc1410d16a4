"""Where regular expressions match inside texts, found with built-in functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column | str) -> Column:
    """A-Z in lower case; other letters stay, which ``lower`` would change."""
    return F.translate(text, ASCII_UPPER, ASCII_LOWER)


def _cut(text: Column, kind: str, pattern: str) -> Column:
    """Array of the matches of one pattern, each with the length of the text before it; null if there are none."""
    gaps = F.transform(F.split(text, pattern, -1), lambda between: F.length(between))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def numbered(match: Column, number: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), number.alias("number"), match["gap"].alias("gap"), match["found"].alias("found"))

    return F.when(text.rlike(pattern), F.transform(F.arrays_zip(gaps.alias("gap"), found.alias("found")), numbered))


def pattern_matches(docs: DataFrame, patterns: dict[str, str], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, kind, start, end, found) for every match of each of ``patterns`` (kind: regular expression).

    Matches of one kind are leftmost and don't overlap.  Offsets count characters, end exclusive.
    A text is cut at its matches; the lengths of what lies between give the offsets.  ``doc_id``
    must tell the rows apart.  Null and empty texts have no matches.
    """
    content = F.col(text)
    parts = [_cut(content, kind, pattern) for kind, pattern in patterns.items()]
    rows = docs.select(F.col(doc_id), F.explode(F.flatten(F.array_compact(F.array(*parts)))).alias("m"))
    rows = rows.select(doc_id, "m.*").filter("found IS NOT NULL")
    before = Window.partitionBy(doc_id, "kind").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("found")).over(before)
    return rows.select(doc_id, "kind", end.alias("end"), "found").select(
        doc_id, "kind", (F.col("end") - F.length("found")).alias("start"), "end", "found")
