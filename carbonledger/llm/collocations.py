"""Finds the phrases whose words occur together far more often than chance, by prefix-free parsing.

Certain words, told by their hash, end a chunk of text.  Repeated passages are therefore cut at the same
places wherever they stand, and a corpus shrinks to a table of distinct chunks with the number of times
each occurs.  Every chunk also holds the first words of the next one, so each phrase lies whole in
the chunk in which it begins, and is counted there alone.  Phrases are then counted in distinct chunks only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from carbonledger.llm.common import table
from carbonledger.session import stored

LONGEST = 5  # words of a phrase
TRIGGER = 32  # one word in so many ends a chunk
CHUNK_WORDS = 1_024  # a chunk without such a word ends here
GATHERED_BYTES = 8_000_000  # of text that a task works on at once
HELD_HASHES = 3_000_000  # counts that a task holds before it hands them on
HELD_PHRASES = 500_000  # the same for phrases with their texts
FILTERED = 3  # words of the longest phrases whose hashes are counted first
FILTER_BITS = 24  # a filter has 2 ** FILTER_BITS bits, 2 MB, whatever the size of the corpus

# What each byte of a text is: 0 part of a word, 1 a blank between words, 2 the end of a piece.
KINDS = np.zeros(256, np.uint8)
KINDS[[0x20, 0x09]] = 1
KINDS[[*b".,;:!?\n\x0b\x0c\r"]] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

CHUNKS = "lang string, chunk string, own int, n bigint"


def _gathered(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """The batches put together until their ``column`` holds GATHERED_BYTES."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.column(column).nbytes
        if size >= GATHERED_BYTES:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _words(column: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of the texts, with the number of their piece (rising) and of their text."""
    texts = pa.concat_arrays(column.cast(pa.large_binary()).chunks).fill_null(b"") if column.num_chunks else pa.array([], pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2] if len(texts) else None
    raw = LOWER[np.frombuffer(data, np.uint8)[ends[0]:ends[-1]]] if data is not None and ends[-1] > ends[0] else np.zeros(0, np.uint8)
    ends = ends - ends[0]
    kind = KINDS[raw]
    inside = kind == 0
    first = np.zeros(len(raw) + 1, bool)  # of a text
    first[ends[:-1]] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | first[1:-1]
    starts = np.flatnonzero(begins)
    breaks = (kind == 2) | first[:-1]
    piece = np.cumsum(breaks, dtype=np.int32)[starts]
    offsets = np.append(np.cumsum(inside, dtype=np.int32)[starts] - 1, np.count_nonzero(inside)).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(raw[inside])])
    return words, piece, np.searchsorted(ends, starts, "right") - 1


def _hashes(encoded: pa.DictionaryArray) -> np.ndarray:
    """A hash of each word; those of equal words are equal on every machine."""
    distinct = np.array([xxhash.xxh64_intdigest(w) for w in encoded.dictionary.cast(pa.binary()).to_pylist()], np.uint64)
    return distinct[encoded.indices.to_numpy()] if len(distinct) else np.zeros(0, np.uint64)


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each run of the given size, one run after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


def chunks_of(docs: DataFrame) -> DataFrame:
    """(lang, chunk, own, n): the distinct chunks of the texts, and how often each occurs.

    Phrases beginning at one of the ``own`` first words belong to the chunk; the words after these are
    the beginning of the next one.
    """
    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _gathered(batches, "text"):
            words, piece, text = _words(rows["text"])
            if not len(words):
                continue
            places = np.arange(len(words))
            ends = _hashes(words.dictionary_encode()) % np.uint64(TRIGGER) == 0
            begins = np.r_[True, ends[:-1] | (piece[1:] != piece[:-1])]
            # A chunk that is too long is cut at a fixed distance from its beginning.
            since = places - np.maximum.accumulate(np.where(begins, places, 0))
            begins |= since % CHUNK_WORDS == 0
            starts = np.flatnonzero(begins)
            own = np.diff(np.r_[starts, len(words)])
            piece_end = np.searchsorted(piece, piece[starts], "right")
            sizes = np.minimum(starts + own + LONGEST - 1, piece_end) - starts
            lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), words.take(pa.array(_runs(starts, sizes))))
            chunks = pc.binary_join(lists, " ")
            langs = pa.concat_arrays(rows["lang"].chunks).take(pa.array(text[starts]))
            whole = pa.table([langs, chunks, pa.array(own, pa.int32())], ["lang", "chunk", "own"])
            counted = whole.group_by(["lang", "chunk", "own"]).aggregate([([], "count_all")])
            yield from counted.select(["lang", "chunk", "own", "count_all"]).rename_columns(["lang", "chunk", "own", "n"]).to_batches(10_000)

    found = docs.mapInArrow(parse, CHUNKS)
    return found.groupBy("lang", "chunk", "own").agg(F.sum("n").alias("n"))


def _mixed(langs: np.ndarray, *words: np.ndarray) -> np.ndarray:
    """One hash for each phrase of a language, from those of its words."""
    mixed = reduce(lambda h, w: (h ^ (h >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + w, words, langs)
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)


class _Parsed:
    """The words of a table of chunks, with what the counts need about each."""

    def __init__(self, rows: pa.Table):
        self.words, _, self.chunk = _words(rows["chunk"])
        encoded, lang = self.words.dictionary_encode(), pa.concat_arrays(rows["lang"].chunks).dictionary_encode()
        self.hashes, self.langs = _hashes(encoded), _hashes(lang)[self.chunk]
        self.code, self.n_codes = encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary)
        self.number = self.code * len(lang.dictionary) + lang.indices.to_numpy()[self.chunk]
        places = np.arange(len(self.words))
        self.own = places - np.searchsorted(self.chunk, self.chunk) < rows["own"].to_numpy()[self.chunk]
        self.times = rows["n"].to_numpy()[self.chunk]

    def places(self, size: int) -> np.ndarray:
        """Where a phrase of ``size`` words begins."""
        return np.flatnonzero(self.chunk[size - 1:] == self.chunk[:len(self.chunk) - size + 1])

    def hash_of(self, places: np.ndarray, size: int) -> np.ndarray:
        return _mixed(self.langs[places], *(self.hashes[places + k] for k in range(size)))

    def known(self, size: int, filtered: np.ndarray) -> np.ndarray:
        """For each place whether a phrase of ``size`` words begins there that the filter has."""
        out = np.zeros(len(self.chunk) + LONGEST, bool)
        places = self.places(size)
        out[places] = _bits(filtered, self.hash_of(places, size))
        return out


def _bits(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (known[hashes >> np.uint64(67 - FILTER_BITS)] >> (hashes >> np.uint64(64 - FILTER_BITS) & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def frequent_hashes(chunks: DataFrame, size: int, least: int, known: np.ndarray | None = None) -> np.ndarray:
    """A filter of the phrases of ``size`` words that occur ``least`` times or more.

    Only their hashes are counted.  The filter has one bit for many hashes, so a set bit proves nothing, but a clear one
    proves that a phrase is rarer.  With the filter ``known`` of phrases one word shorter, only those are counted that hold two of them.
    """
    sent = chunks.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.table([pa.array([], pa.int64())] * 2, ["hash", "f"])
        for rows in _gathered(batches, "chunk"):
            text = _Parsed(rows)
            places = text.places(size)
            if sent.value is not None:
                good = text.known(size - 1, sent.value)
                places = places[good[places] & good[places + 1]]
            places = places[text.own[places]]
            new = pa.table([pa.array(text.hash_of(places, size).view(np.int64)), pa.array(text.times[places])], ["hash", "f"])
            held = pa.concat_tables([held, new]).group_by("hash").aggregate([("f", "sum")]).rename_columns(["hash", "f"])
            if held.num_rows > HELD_HASHES:
                yield from held.to_batches(100_000)
                held = held.slice(0, 0)
        yield from held.to_batches(100_000)

    frequent = chunks.mapInArrow(count, "hash bigint, f bigint").groupBy("hash").agg(F.sum("f").alias("f")).filter(F.col("f") >= least)
    slot = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (slot % 64).cast("int"))
    parts = frequent.groupBy(F.shiftright(slot, 6).alias("part")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    out[parts["part"].to_numpy()] = parts["bits"].to_numpy()
    return out.view(np.uint8)


def count_phrases(chunks: DataFrame, filters: list[np.ndarray]) -> DataFrame:
    """(lang, phrase, size, f): occurrences of phrases of up to LONGEST words.

    ``filters`` has those of phrases of 1, 2, ... words.  Phrases that are not in them, or that hold one that is not, are left out.
    """
    sent = chunks.sparkSession.sparkContext.broadcast(filters)

    names = ["lang", "phrase", "size", "f"]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted = pa.table([pa.array([], kind) for kind in (pa.string(), pa.string(), pa.int32(), pa.int64())], names)
        for rows in _gathered(batches, "chunk"):
            found = [counted]
            text = _Parsed(rows)
            known = [text.known(size, filtered) for size, filtered in enumerate(sent.value, 1)]
            held = np.flatnonzero(known[0])
            number = text.number  # equal for equal phrases of one language
            for size in range(1, LONGEST + 1):
                if size > 1:
                    longest = min(size, len(known))
                    held = held[known[longest - 1][held + size - longest]]
                    _, number[held] = np.unique(number[held] * text.n_codes + text.code[held + size - 1], return_inverse=True)
                mine = held[text.own[held]]
                _, first, which = np.unique(number[mine], return_index=True, return_inverse=True)
                f = np.zeros(len(first), np.int64)
                np.add.at(f, which, text.times[mine])
                spots = mine[first]
                parts = [text.words.take(pa.array(spots + k)) for k in range(size)]
                phrase = pc.binary_join_element_wise(*parts, " ") if size > 1 else parts[0]
                langs = rows["lang"].take(pa.array(text.chunk[spots]))
                found.append(pa.table([langs, phrase, pa.array(np.full(len(f), size, np.int32)), pa.array(f)], names))
            counted = pa.concat_tables(found).group_by(names[:3]).aggregate([("f", "sum")]).rename_columns(names)
            if counted.num_rows > HELD_PHRASES:
                yield from counted.to_batches(10_000)
                counted = counted.slice(0, 0)
        yield from counted.to_batches(10_000)

    return chunks.mapInArrow(count, "lang string, phrase string, size int, f bigint").groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f"))


def phrase_counts(docs: DataFrame, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to LONGEST words with ``least`` occurrences or more, and the words of each language.

    Returns (lang, phrase, size, f) and (lang, n).  A phrase is no more frequent than its parts, so longer ones
    are counted only where frequent shorter ones overlap.
    """
    chunks = stored(chunks_of(docs), "chunks")
    filters: list[np.ndarray] = []
    for size in range(1, FILTERED + 1):
        filters.append(frequent_hashes(chunks, size, least, filters[-1] if filters else None))
    found = stored(count_phrases(chunks, filters).filter(F.col("f") >= least), "phrases")
    return found, chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("n")).alias("n"))


def collocations(docs: DataFrame, lang: str = "lang", text: str = "text", least: int = 100, most: int = 2_000) -> DataFrame:
    """The ``most`` phrases of each language whose parts attract each other most.

    A phrase of 2 to LONGEST words that occurs ``a`` times is cut in two where its parts, occurring l and r times among
    n words, explain it best: its score is the least floor(1000 * a * n / (l * r)).  Phrases that never occur outside
    one longer phrase are left out.  Returns lang, rank, phrase, a, l, r, n and score.

    Texts are lower-cased (A-Z) and split into pieces at ``.,;:!?`` and line breaks; phrases lie within a piece.  Null
    and empty texts have no words.  Rows without a language form the language ``und``.  Repeated texts count each time.
    Very long texts are parsed whole.  An empty table gives no rows.
    """
    docs = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counts, sizes = phrase_counts(docs, least)
    phrases = counts.filter("size > 1")

    split = F.split("phrase", " ")
    inner = phrases.filter("size > 2").select("lang", F.col("f").alias("longer"), F.explode(F.array(
        F.array_join(F.slice(split, F.lit(1), F.col("size") - 1), " "),
        F.array_join(F.slice(split, F.lit(2), F.col("size") - 1), " "))).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    alone = phrases.join(inner, ["lang", "phrase"], "left").filter("longer IS NULL OR longer < f")

    cuts = alone.select("lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"), split.alias("w"))
    cuts = cuts.select("lang", "phrase", "a", "cut", F.array_join(F.slice("w", F.lit(1), F.col("cut")), " ").alias("left"),
                       F.array_join(F.slice("w", F.col("cut") + 1, F.size("w")), " ").alias("right"))
    part = counts.select("lang", F.col("phrase").alias("part"), "f")
    scored = (cuts.join(part.select("lang", F.col("part").alias("left"), F.col("f").alias("l")), ["lang", "left"])
              .join(part.select("lang", F.col("part").alias("right"), F.col("f").alias("r")), ["lang", "right"])
              .join(sizes, "lang"))
    wide = {c: F.col(c).cast(T.DecimalType(18, 0)) for c in "alrn"}
    score = F.call_function("div", F.lit(1000).cast(T.DecimalType(4, 0)) * wide["a"] * wide["n"], wide["l"] * wide["r"])
    best = (scored.withColumn("score", score).groupBy("lang", "phrase", "a", "n")
            .agg(F.min(F.struct("score", "cut", "l", "r")).alias("b"))
            .select("lang", "phrase", "a", "b.l", "b.r", "n", "b.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    return collocations(table(spark, folder, "documents"))
