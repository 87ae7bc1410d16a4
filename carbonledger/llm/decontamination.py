"""Finds test questions and answers inside training texts.

One Aho-Corasick automaton holds blocks of the normalised test items; each text is scanned
once.  A block that occurs is only a seed: it is extended word by word in both directions,
and counts if the shared run is at least a window long.  The automaton therefore grows with
the length of the items and not with the number of their overlapping windows.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonledger.llm.common import WORD_BYTES, table
from carbonledger.session import stored

LEAK_TYPE = ("struct<n_words:bigint,n_hit:bigint,items:array<string>,"
             "runs:array<struct<first_word:bigint,last_word:bigint,start:bigint,end:bigint>>>")
_WORD = re.compile(rb"[^ ]+")


class ItemIndex:
    """The automaton of one block of test items, and the words that its seeds are extended over."""

    def __init__(self, items: Iterable[tuple[str, str]], window: int):
        self.ids, self.words = [], []
        seeds = defaultdict(list)
        for item_id, text in items:
            words = text.encode().translate(WORD_BYTES).decode("latin-1").split(" ")
            words = [w for w in words if w]
            if not words:
                continue
            # Every window of w words holds a whole aligned block of (w + 1) // 2 words.
            length = (window + 1) // 2 if len(words) >= window else len(words)
            for at in range(0, len(words) - length + 1, length):
                seeds[" ".join(words[at:at + length])].append((len(self.ids), at))
            self.ids.append(item_id)
            self.words.append(words)
        self.window = window
        self.automaton = ahocorasick.Automaton()
        for seed, places in seeds.items():
            self.automaton.add_word(f" {seed} ", (seed.count(" ") + 1, places))
        if seeds:
            self.automaton.make_automaton()

    def scan(self, words: list[str]) -> tuple[set[str], list[tuple[int, int]]]:
        """Ids of the items that occur in ``words``, and the shared runs as (first, end) word numbers."""
        found, runs, compared = set(), [], {}
        if not self.ids or not words:
            return found, runs
        line = f" {' '.join(words)} "
        at = before = 0
        for end, (length, places) in self.automaton.iter(line):
            before += line.count(" ", at, end)
            at = end
            start = before - length
            for item, offset in places:
                theirs, shift = self.words[item], start - offset
                if compared.get((item, shift), 0) > start:
                    continue
                first, last = start, before
                while first > max(0, shift) and words[first - 1] == theirs[first - 1 - shift]:
                    first -= 1
                while last < min(len(words), shift + len(theirs)) and words[last] == theirs[last - shift]:
                    last += 1
                compared[item, shift] = last
                if last - first >= min(self.window, len(theirs)):
                    found.add(self.ids[item])
                    runs.append((first, last))
        return found, runs


def _merged(runs: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, end in sorted(runs):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def _leak(text: bytes | None, earlier: dict | None, index: ItemIndex) -> dict:
    plain = (text or b"").translate(WORD_BYTES)
    words = plain.decode("latin-1").split(" ")
    words = [w for w in words if w]
    found, runs = index.scan(words)
    if earlier:
        found |= set(earlier["items"])
        runs += [(r["first_word"], r["last_word"] + 1) for r in earlier["runs"]]
    runs = _merged(runs)
    places = []
    if runs:  # offsets in the original text, counted in characters
        spans = [m.span() for m in _WORD.finditer(plain)]
        byte = char = 0
        for first, end in runs:
            start, stop = spans[first][0], spans[end - 1][1]
            char += len(text[byte:start].decode())
            length = len(text[start:stop].decode())
            places.append({"first_word": first, "last_word": end - 1, "start": char, "end": char + length})
            byte, char = stop, char + length
    return {"n_words": len(words), "n_hit": sum(b - a for a, b in runs), "items": sorted(found), "runs": places}


def with_leaks(docs: DataFrame, items: DataFrame, into: str = "leak", text: str = "text",
               item_id: str = "item_id", item_text: str = "text", window: int = 10,
               block_chars: int = 20_000_000) -> DataFrame:
    """``docs`` with a struct column ``into`` telling which test items each text contains.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case.  An item
    occurs if ``window`` of its words in a row (all of them, if it has fewer) stand in the text.
    ``n_hit`` counts the text's words inside such runs; ``runs`` has their word numbers and
    character offsets in the original text, end exclusive; ``items`` the item ids as strings.

    A null or empty text has no words and no hits.  Items that are null or have no words never
    occur; repeated items count once.  An existing column named ``into`` is replaced.

    Items go to the workers in blocks of about ``block_chars`` characters, so memory stays
    bounded for any number of them.  Each block is one more pass over the texts.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("t")).dropna().distinct()
    total = items.agg(F.sum(F.length("t"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_chars))
    docs = docs.drop(into)
    for block in range(blocks):
        part = items if blocks == 1 else items.filter(F.pmod(F.xxhash64("id", "t"), F.lit(blocks)) == block)
        index = spark.sparkContext.broadcast(ItemIndex(part.toLocalIterator(), window))
        if block:
            docs = stored(docs, "leaks")
        docs = docs.withColumn(into, _scanner(index)(F.col(text).cast("binary"),
                                                     F.col(into) if block else F.lit(None).cast(LEAK_TYPE)))
    return docs


def _scanner(index):
    @F.arrow_udf(LEAK_TYPE)
    def scan(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        rows = [_leak(t.as_py(), e.as_py(), index.value) for t, e in zip(texts, earlier, strict=True)]
        return pa.array(rows, pa.struct([
            ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
            ("runs", pa.list_(pa.struct([(k, pa.int64()) for k in ("first_word", "last_word", "start", "end")])))]))

    return scan.asNondeterministic()  # else a filter on the result scans each text twice


def items_digest(items: Column) -> Column:
    return F.sha2(F.array_join(F.sort_array(items), ","), 256)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words and which test items it shares with the benchmark."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    leaks = with_leaks(docs, table(spark, folder, "benchmark"))
    return leaks.select(
        "doc_id", "leak.n_words", "leak.n_hit", F.size("leak.items").cast("bigint").alias("n_items"),
        items_digest(F.col("leak.items")).alias("items_sha256"), (F.col("leak.n_hit") > 0).alias("contaminated"),
        "leak.runs")
