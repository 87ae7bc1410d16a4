"""Near-duplicate texts by SimHash fingerprints, found through the anchors of a covering code.

A fingerprint's 64 bits are cut into blocks.  In each block, the words of a code serve as
anchors: every value lies within the code's covering radius r of its home anchor.  If two
values differ in t bits at most, the home anchor of one lies within r + t of the other.  So
each fingerprint is sent to every anchor within r + t, and only fingerprints that meet at an
anchor are compared.  No pair within the distance is lost.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonledger.llm.common import table
from carbonledger.llm.components import components
from carbonledger.session import stored

BLOCKS = ((0, 21), (21, 21), (42, 22))  # first bit and number of bits
HAMMING_BITS = 15  # a perfect code of radius 1 covers these bits of a block; anchors share the other bits
HASH_SEED = 42


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of the XXH64 values of a text's word shingles, as a signed 64-bit number."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    last = min(shingle_words, len(words)) - 1
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    counts, total = np.zeros(64, np.int64), len(words) - last
    for at in range(0, total, 100_000):
        spans = zip(starts[at:min(at + 100_000, total)].tolist(), ends[at + last:at + last + 100_000].tolist())
        hashes = np.array([digest(line[a:b], seed) for a, b in spans], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > total).view(">i8")[0])


def simhash(text: Column | str, shingle_words: int) -> Column:
    """Column of fingerprints (bigint).  Null, empty and blank texts have fingerprint 0."""
    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return of((F.col(text) if isinstance(text, str) else text).cast("binary"))


def _differences(bits: int, distance: int) -> dict[int, np.ndarray]:
    """By syndrome: what to flip in a value to get each anchor within ``distance`` of it, nearest first."""
    found = defaultdict(list)
    for weight in range(distance + 1):
        for places in combinations(range(bits), weight):
            syndrome = 0
            for p in places:
                syndrome ^= p + 1 if p < HAMMING_BITS else 0
            found[syndrome].append(sum(1 << p for p in places))
    return {k: np.array(v, np.uint64) for k, v in found.items()}


def _syndromes(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values), np.uint64)
    for p in range(HAMMING_BITS):
        out ^= (values >> np.uint64(p) & np.uint64(1)) * np.uint64(p + 1)
    return out


def _block_distances(max_bits: int) -> list[int]:
    """Differing bits allowed in each block; two fingerprints within ``max_bits`` keep to one of them."""
    share, more = divmod(max_bits + 1, len(BLOCKS))
    return [share + (k < more) - 1 for k in range(len(BLOCKS))]


def at_anchors(prints: DataFrame, max_bits: int) -> DataFrame:
    """Rows (anchor, home, print): each fingerprint at all the anchors that it has to visit."""
    plan = [(k, first, bits, _differences(bits, 1 + most))
            for k, ((first, bits), most) in enumerate(zip(BLOCKS, _block_distances(max_bits), strict=True)) if most >= 0]

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for k, first, bits, differences in plan:
                block = values >> np.uint64(first) & np.uint64((1 << bits) - 1)
                syndromes = _syndromes(block)
                for syndrome, flips in differences.items():
                    mine = syndromes == syndrome
                    anchors = (block[mine][:, None] ^ flips).ravel() | np.uint64(k << 32)
                    home = np.tile(np.arange(len(flips)) == 0, mine.sum())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchors.view(np.int64)), pa.array(home),
                         pa.array(np.repeat(values[mine], len(flips)).view(np.int64))], ["anchor", "home", "print"])

    return prints.mapInArrow(visit, "anchor bigint, home boolean, print bigint")


def _links(anchors: np.ndarray, home: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Links that connect what lies within ``max_bits`` at each anchor; rows come sorted by anchor, homes first.

    Each home fingerprint is compared with all that visit its anchor.  What it reaches joins its
    root; only joins are returned, so a group of n near copies gives about n links, not n * n.
    """
    starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    sizes = np.diff(np.r_[starts, len(anchors)])
    homes = np.add.reduceat(home.astype(np.int64), starts)
    root = np.full(len(prints), -1)
    found = []
    groups = np.flatnonzero((homes > 0) & (sizes > 1))
    turn = 0
    while len(groups):
        first, size = starts[groups], sizes[groups]
        begin = np.cumsum(size) - size
        member = np.arange(size.sum()) + np.repeat(first - begin, size)
        centre = first + turn
        near = np.bitwise_count(prints[member] ^ np.repeat(prints[centre], size)) <= max_bits
        own = np.where(root[centre] < 0, centre, root[centre])
        member, own = member[near], np.repeat(own, size)[near]
        joins = root[member] != own
        member, own = member[joins], own[joins]
        other = np.where(root[member] < 0, member, root[member])
        pairs = np.unique(np.stack([prints[other], prints[own]], 1)[other != own], axis=0)
        found.append(pairs)
        free = root[member] < 0
        root[member[free]] = own[free]
        turn += 1
        groups = groups[homes[groups] > turn]
    return np.concatenate(found) if found else np.empty((0, 2), np.uint64)


def near_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all those within ``max_bits`` of each other."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            part = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            part = part if held is None else [np.concatenate(x) for x in zip(held, part, strict=True)]
            # The last anchor's rows may go on in the next batch.
            cut = int(np.searchsorted(part[0], part[0][-1])) if len(part[0]) else 0
            held = [x[cut:] for x in part]
            yield links([x[:cut] for x in part])
        if held is not None:
            yield links(held)

    def links(part: list[np.ndarray]) -> pa.RecordBatch:
        anchors, home, values = part
        pairs = _links(anchors, home, values.view(np.uint64), max_bits) if len(anchors) else np.empty((0, 2), np.uint64)
        return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(pairs[:, i]).view(np.int64)) for i in (0, 1)],
                                          ["a", "b"])

    return (at_anchors(prints, max_bits).repartition("anchor").sortWithinPartitions("anchor", F.desc("home"))
            .mapInArrow(compare, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(doc_id, print, component_id) for every row of ``docs``.

    Two texts are linked if their fingerprints differ in ``max_bits`` bits or fewer;
    ``component_id`` is the smallest id that can be reached over links.  Equal fingerprints
    meet first, so copies cost nothing further on.  Texts without words share fingerprint 0
    and are linked like any others.  Rows with a null id take part but never name a component.
    """
    prints = stored(docs.select(F.col(doc_id), simhash(text, shingle_words).alias("print")), "prints")
    distinct = prints.groupBy("print").agg(F.min(doc_id).alias("first"))
    linked = components(near_prints(distinct.select("print"), max_bits))
    rooted = distinct.join(linked.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("print", "component_id")
    return prints.join(named, "print").select(doc_id, "print", "component_id")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its fingerprint and the first document of its group of near copies."""
    groups = near_duplicates(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
