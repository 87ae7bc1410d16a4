"""Detects licence mentions in texts by ordered signature rules.

A rule is a regular expression over normalised words, gated by two strings that each of its
matches contains: only texts with both are searched for it.  Where detections overlap, one that lies inside
another of the same or a better priority is suppressed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbonledger.llm.common import table
from carbonledger.llm.matches import ascii_lower

WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases that are always reported, wherever their words stand in a row.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Names of licences as normalised words: (label, keyword, regular expression of the name).
NAMES = [
    ("mit", "mit", "mit"), ("mit", "expat", "expat"), ("mit-0", "mit", "mit (?:no attribution|0)"),
    ("apache", "apache", "apache(?: software)?"), ("apache-1.1", "apache", "apache(?: software)? (?:version |v ?)?1 1"),
    ("apache-2.0", "apache", "apache(?: software)?(?: license)? (?:version |v ?)?2(?: 0)?"),
    ("gpl", "gpl", "(?:gnu )?gpl"), ("gpl", "general public", "(?:gnu )?general public"),
    ("gpl-2.0", "gpl", "(?:gnu )?gpl ?(?:version |v ?)?2(?: 0)?"), ("gpl-3.0", "gpl", "(?:gnu )?gpl ?(?:version |v ?)?3(?: 0)?"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"), ("lgpl", "lesser general", "(?:gnu )?lesser general public"),
    ("lgpl", "library general", "(?:gnu )?library general public"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl ?(?:version |v ?)?2 1"), ("lgpl-3.0", "lgpl", "(?:gnu )?lgpl ?(?:version |v ?)?3(?: 0)?"),
    ("agpl", "agpl", "(?:gnu )?agpl"), ("agpl", "affero", "(?:gnu )?affero(?: general public)?"),
    ("gfdl", "documentation", "(?:gnu )?free documentation"), ("bsd", "bsd", "bsd"),
    ("bsd-2-clause", "bsd", "(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd|free ?bsd)"),
    ("bsd-3-clause", "bsd", "(?:bsd (?:3|three) clause|(?:3|three) clause bsd|new bsd|modified bsd|revised bsd)"),
    ("bsd-4-clause", "bsd", "(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd)"), ("0bsd", "bsd", "(?:0 ?bsd|zero clause bsd)"),
    ("isc", "isc", "isc"), ("mpl", "mozilla", "mozilla public"), ("mpl-1.1", "mpl", "mpl ?1 1"), ("mpl-2.0", "mpl", "mpl ?2(?: 0)?"),
    ("epl", "eclipse", "eclipse public"), ("epl-2.0", "epl", "epl ?2(?: 0)?"), ("edl", "eclipse", "eclipse distribution"),
    ("cddl", "cddl", "cddl"), ("cddl", "common development", "common development and distribution"),
    ("cpl", "common public", "common public"), ("artistic", "artistic", "artistic"), ("artistic-2.0", "artistic", "artistic 2(?: 0)?"),
    ("boost", "boost", "boost(?: software)?"), ("zlib", "zlib", "zlib(?: libpng)?"), ("libpng", "libpng", "libpng"),
    ("openssl", "openssl", "openssl"), ("python", "python", "python(?: software foundation)?"), ("psf", "psf", "psf"),
    ("php", "php", "php"), ("ruby", "ruby", "ruby"), ("perl", "perl", "perl"), ("postgresql", "postgresql", "postgresql"),
    ("unlicense", "unlicense", "unlicense"), ("wtfpl", "wtfpl", "wtfpl"), ("beerware", "beer", "beer ?ware"),
    ("eupl", "eupl", "eupl"), ("eupl", "european union public", "european union public"), ("cecill", "cecill", "cecill"),
    ("osl", "open software", "open software"), ("afl", "academic free", "academic free"), ("ofl", "open font", "(?:sil )?open font"),
    ("odbl", "odbl", "odbl"), ("odbl", "open database", "open database"), ("pddl", "pddl", "pddl"), ("odc-by", "odc", "odc by"),
    ("ms-pl", "microsoft", "microsoft public"), ("ms-rl", "microsoft", "microsoft reciprocal"), ("ncsa", "ncsa", "(?:uiuc )?ncsa"),
    ("upl", "universal permissive", "universal permissive"), ("vim", "vim", "vim"), ("x11", "x11", "x11"), ("w3c", "w3c", "w3c"),
    ("bsl", "business source", "business source"), ("sspl", "server side", "server side public"), ("elastic", "elastic", "elastic"),
    ("rail", "rail", "open ?rail(?: m)?"), ("rail", "responsible ai", "responsible ai(?: m)?"), ("llama", "llama", "llama(?: [0-9]+)?(?: community)?"),
    ("cc", "creative commons", "creative commons"), ("cc0", "cc0", "cc0(?: 1 0)?"),
    *((f"cc-{terms.replace(' ', '-')}", "cc by" if terms.startswith("by") else "cc", f"cc {terms}(?: [1-4] [05])?(?! (?:nc|nd|sa) )")
      for terms in ("by", "by sa", "by nc", "by nd", "by nc sa", "by nc nd")),
    *((f"cc-{short}", "creative commons", f"creative commons {long}(?! (?:non|no|share))") for short, long in (
        ("by", "attribution"), ("by-sa", "attribution share ?alike"), ("by-nc", "attribution non ?commercial"),
        ("by-nd", "attribution no ?deriv[a-z]*"), ("by-nc-sa", "attribution non ?commercial share ?alike"),
        ("by-nc-nd", "attribution non ?commercial no ?deriv[a-z]*"))),
]
# Ways to name a licence: (priority, cue that each match contains, words); priority 1 is the best.
FRAMES = [
    (1, "spdx", "spdx licen[sc]e identifier {}"),
    (2, " licen", "licen[sc]ed under (?:the )?(?:terms of )?(?:the )?{}(?: licen[sc]e)?"),
    (2, " under ", "(?:released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the )?{}(?: licen[sc]e)?"),
    (3, " licen", "{} licen[sc]e"),
]
# Sentences that occur in one licence's own text only: (label, keyword, words).
SENTENCES = [
    ("mit", "free of charge", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "as is", "the software is provided as is without warranty of any kind express or implied"),
    ("isc", "for any purpose", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", "may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software"),
    ("gpl", "free software", "this program is free software you can redistribute it and or modify it"),
    ("lgpl", "free software", "this library is free software you can redistribute it and or modify it"),
    ("apache-2.0", "compliance", "you may not use this file except in compliance with the license"),
    ("mpl-2.0", "mozilla", "this source code form is subject to the terms of the mozilla public license"),
    ("zlib", "altered source", "altered source versions must be plainly marked as such"),
    ("boost", "machine executable", "solely in the form of machine executable object code generated by a source language processor"),
    ("unlicense", "public domain", "this is free and unencumbered software released into the public domain"),
    ("public-domain", "public domain", "(?:dedicated to|released into|placed in|is in) the public domain"),
    ("proprietary", "all rights reserved", "all rights reserved"),
    ("proprietary", "confidential", "(?:confidential and proprietary|proprietary and confidential)"),
]
CONFIDENCE = {1: 1.0, 2: 0.9, 3: 0.7}


def signature_rules() -> list[tuple[str, int, str, str, str, bool]]:
    """(label, priority, keyword, cue, regular expression, always reported), over words with one space on either side."""
    rules = [(label, 3, phrase, phrase, f" {phrase}(?= )", True) for phrase, label in PHRASES.items()]
    rules += [(label, priority, keyword, cue, f" {frame.format(name)}(?= )", False)
              for label, keyword, name in NAMES for priority, cue, frame in FRAMES]
    return rules + [(label, 1, keyword, keyword, f" {words}(?= )", False) for label, keyword, words in SENTENCES]


def license_places(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, label, priority, first_word, last_word, always) of all detections that stand, words from 0.

    ``doc_id`` must tell the rows apart.  Null and empty texts have no detections.
    """
    rules = docs.sparkSession.createDataFrame(
        [(k, *r) for k, r in enumerate(signature_rules())],
        "rule int, label string, priority int, keyword string, cue string, pattern string, always boolean")
    keywords = sorted({r[2] for r in signature_rules()})
    line = F.concat(F.lit(" "), ascii_lower(F.regexp_replace(text, BETWEEN, " ")), F.lit(" "))
    lines = docs.select(F.col(doc_id), F.regexp_replace(line, " +", " ").alias("line"))
    gated = lines.select(doc_id, "line", F.explode(F.filter(
        F.array(*map(F.lit, keywords)), lambda k: F.contains("line", k))).alias("keyword"))
    # The rules are a fixed list of a few hundred rows.
    tried = gated.join(F.broadcast(rules), "keyword").filter(F.contains("line", "cue"))

    def words(part):
        return F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))

    cut = F.arrays_zip(F.transform(F.split("line", F.col("pattern"), -1), words).alias("gap"),
                       F.transform(F.regexp_extract_all("line", F.col("pattern"), F.lit(0)), words).alias("size"))
    found = tried.filter(F.regexp_like("line", F.col("pattern"))).select(
        doc_id, "rule", "label", "priority", "always", F.posexplode(cut).alias("number", "m"))
    found = found.select("*", "m.gap", "m.size").filter("size IS NOT NULL")
    # Each match begins with the space before its first word, so spaces before it count the words before it.
    so_far = Window.partitionBy(doc_id, "rule").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("size")).over(so_far)
    placed = found.select(doc_id, "rule", "label", "priority", "always", (end - F.col("size")).alias("first_word"),
                          (end - 1).alias("last_word"))
    outer = Window.partitionBy(doc_id).orderBy("first_word", F.desc("last_word"), "priority", "rule").rowsBetween(
        Window.unboundedPreceding, -1)
    reach = [F.coalesce(F.max(F.when(F.col("priority") <= p, F.col("last_word"))).over(outer), F.lit(-1)) for p in CONFIDENCE]
    inside = F.get(F.array(*reach), F.col("priority") - 1) >= F.col("last_word")
    return placed.withColumn("inside", inside).filter("always OR NOT inside").drop("rule", "inside")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the licences that it mentions, and where the plain phrases stand."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    always = F.col("always")
    confidence = F.element_at(F.create_map(*(F.lit(x) for kv in CONFIDENCE.items() for x in kv)), F.col("priority"))
    per_doc = license_places(docs).groupBy("doc_id").agg(
        F.count_if(always).alias("n_base"), F.min(F.when(always, F.col("first_word"))).alias("first_word"),
        F.max(F.when(always, F.col("first_word"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(always, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"), F.max(confidence).alias("score"))
    counted = docs.select("doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("n_words"))
    return counted.join(per_doc, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
