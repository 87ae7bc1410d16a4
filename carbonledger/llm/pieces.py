"""Splits texts into the pieces of a SentencePiece vocabulary, and puts them together again.

A text's pieces form a lattice; the most probable way through it is the encoding.  Forward
Viterbi scores are worked out for all distinct words of a batch at once.  They are exact, so
they serve as the heuristic of a backward A-star search, which lists the n best
encodings without expanding anything else.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from carbonledger.llm.common import table

# No piece has a space after another character, or a line break: the lattice falls apart here.
_SEGMENT = re.compile(r" *[^ \n]+| +|\n")
_BASE = 0x9E3779B97F4A7C15  # odd multiplier of the rolling hash
_SHIFT = 42
_PAIRS = 10_000  # segments times positions that are worked on at once
_SLICE = 8_000_000  # bytes of text whose words are encoded at once
_TEXTS = 100  # texts whose ids are held before they are packed
_LONG = 256  # characters; longer segments, such as Chinese paragraphs, are cut further
NONE = -np.inf


def _hashes(codes: np.ndarray) -> np.ndarray:
    """Rolling hashes of all beginnings of each row of character codes."""
    out = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
    for k in range(codes.shape[1]):
        out[:, k + 1] = out[:, k] * np.uint64(_BASE) + codes[:, k] + np.uint64(1)
    return out


def _codes(texts: list[str], length: int) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length).astype(np.uint64)


@dataclass
class Vocabulary:
    """Pieces with their log probabilities, and the ids of the 256 single bytes for all other characters."""

    scores: dict[str, tuple[int, float]]
    byte_ids: list[int]
    decoded: list[bytes]

    def __post_init__(self):
        self.longest = max(map(len, self.scores), default=1)
        self.sizes = {number: len(piece) for piece, (number, _) in self.scores.items()}  # in characters
        keys, ids, logs = [], [], []
        by_length: dict[int, list[str]] = {}
        for piece in self.scores:
            by_length.setdefault(len(piece), []).append(piece)
        for length, pieces in by_length.items():
            keys.append(_hashes(_codes(pieces, length))[:, -1])
            ids += [self.scores[p][0] for p in pieces]
            logs += [self.scores[p][1] for p in pieces]
        order = np.argsort(keys := np.concatenate(keys))
        self.keys, self.ids, self.logs = keys[order], np.array(ids, np.int64)[order], np.array(logs)[order]
        self.listed = np.zeros(1 << 64 - _SHIFT, bool)  # rules out most strings that are no piece
        self.listed[self.keys >> np.uint64(_SHIFT)] = True
        self.unknown = min(logs) - 10.0  # of each byte of a character that is no piece
        self.neighbours = {piece[k:k + 2] for piece in self.scores for k in range(len(piece) - 1)}

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a model file.  Where it lists merges and not probabilities, these follow from the
        rank by Zipf's law."""
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        merges = model.trainer_spec.model_type == model.trainer_spec.BPE
        scores, byte_ids, decoded, rank = {}, [0] * 256, [], 0
        for number, piece in enumerate(model.pieces):
            text = piece.piece.replace("▁", " ")
            decoded.append(b"")
            if piece.type == piece.BYTE:
                value = int(piece.piece[3:-1], 16)
                byte_ids[value], decoded[-1] = number, bytes([value])
            elif piece.type == piece.NORMAL:
                rank += 1
                scores[text] = number, -math.log(rank + 1) - math.log(math.log(len(model.pieces))) if merges else piece.score
                decoded[-1] = text.encode()
        return cls(scores, byte_ids, decoded)

    def cut(self, segment: str) -> list[str]:
        """``segment`` cut between characters that never stand side by side in a piece, where no piece can cross."""
        cuts = [k for k in range(1, len(segment)) if segment[k - 1:k + 1] not in self.neighbours]
        return [segment[a:b] for a, b in zip([0, *cuts], [*cuts, len(segment)], strict=True)]

    def arcs(self, segment: str, end: int) -> list[tuple[int, int, float]]:
        """(start, id, log probability) of the pieces that end here; an id below 0 stands for a lone character."""
        found = [(start, *self.scores[segment[start:end]]) for start in range(max(0, end - self.longest), end)
                 if segment[start:end] in self.scores]
        if not found or found[-1][0] != end - 1:
            found.append((end - 1, -1 - ord(segment[end - 1]), self.unknown * len(segment[end - 1].encode())))
        return found


def n_best(segments: list[str], vocabulary: Vocabulary, n: int) -> list[tuple[float, list[int]]]:
    """The ``n`` most probable encodings of the segments in a row, best first, as (log probability, ids).

    Backward A-star search: the forward score of a place is exactly what the way there will
    add, so encodings leave the queue in the order of their probability.
    """
    best, into, offset = [0.0], [[]], 0
    for segment in segments:
        for end in range(1, len(segment) + 1):
            arcs = [(offset + s, i, p) for s, i, p in vocabulary.arcs(segment, end)]
            into.append(arcs)
            best.append(max(best[s] + p for s, _, p in arcs))
        offset += len(segment)
    ticket, found, seen = count(0, -1), [], [0] * len(best)
    queue = [(-best[-1], next(ticket), offset, 0.0, None)]
    while queue and len(found) < n:
        cost, _, place, behind, way = heapq.heappop(queue)
        seen[place] += 1
        if seen[place] > n:  # n better ways lead on from here already
            continue
        if place == 0:
            ids = []
            while way:
                ids.append(way[0])
                way = way[1]
            found.append((-cost, ids))
            continue
        for start, number, log in into[place]:
            heapq.heappush(queue, (-(best[start] + log + behind), next(ticket), start, log + behind, (number, way)))
    return found


def _best_ways(segments: list[str], length: int, v: Vocabulary) -> tuple[np.ndarray, ...]:
    """For segments of one length: ids and their number, log probability, and how far the second best way is behind."""
    codes = _codes(segments, length)
    hashes, n = _hashes(codes), len(segments)
    longest = min(length, v.longest)
    ids, logs = [], []
    for size in range(1, longest + 1):
        keys = hashes[:, size:] - hashes[:, :-size] * np.uint64(pow(_BASE, size, 1 << 64))
        known = v.listed[keys >> np.uint64(_SHIFT)]
        at = np.minimum(np.searchsorted(v.keys, keys[known]), len(v.keys) - 1)
        right = v.keys[at] == keys[known]
        known[known] = right
        ids.append(np.full(keys.shape, -1))
        logs.append(np.full(keys.shape, NONE))
        ids[-1][known], logs[-1][known] = v.ids[at[right]], v.logs[at[right]]
        if size == 1:
            width = 1 + (codes > 0x7F).astype(int) + (codes > 0x7FF) + (codes > 0xFFFF)
            ids[0] = np.where(known, ids[0], -1 - codes.astype(np.int64))
            logs[0] = np.where(known, logs[0], v.unknown * width)
    forward, backward = np.zeros((n, length + 1)), np.zeros((n, length + 1))
    came = np.zeros((n, length + 1), np.int64)
    for place in range(1, length + 1):
        ways = np.stack([forward[:, place - s] + logs[s - 1][:, place - s] for s in range(1, min(place, longest) + 1)])
        came[:, place] = ways.argmax(0) + 1
        forward[:, place] = ways.max(0)
        back = length - place
        backward[:, back] = np.max([logs[s - 1][:, back] + backward[:, back + s] for s in range(1, min(place, longest) + 1)], 0)
    total = forward[:, -1]

    chosen = np.full((n, length + 1), np.iinfo(np.int64).min)
    rows, place = np.arange(n), np.full(n, length)
    second = np.full(n, NONE)
    on_way = [np.zeros(x.shape, bool) for x in logs]
    while len(rows):
        size = came[rows, place]
        for s in np.unique(size):
            mine, start = rows[size == s], place[size == s] - s
            chosen[mine, start + s] = ids[s - 1][mine, start]
            on_way[s - 1][mine, start] = True
        place = place - size
        rows, place = rows[place > 0], place[place > 0]
    for s in range(1, longest + 1):  # another way has an arc that is not on the best one
        through = np.where(on_way[s - 1], NONE, forward[:, :-s] + logs[s - 1] + backward[:, s:])
        second = np.maximum(second, through.max(1))
    used = chosen != np.iinfo(np.int64).min
    return chosen[used], used.sum(1), total, total - second


class _Words:
    """The best way through each distinct segment of a batch."""

    def __init__(self, segments: list[str], vocabulary: Vocabulary):
        sizes = np.fromiter(map(len, segments), np.int64, len(segments))
        self.count, self.start = np.zeros(len(segments), np.int64), np.zeros(len(segments), np.int64)
        self.total, self.behind = np.zeros(len(segments)), np.zeros(len(segments))
        found, held = [np.zeros(0, np.int64)], 0
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            for part in np.array_split(own, -(-len(own) * size // _PAIRS)):
                ids, n, total, behind = _best_ways([segments[k] for k in part], int(size), vocabulary)
                self.count[part], self.total[part], self.behind[part] = n, total, behind
                self.start[part] = held + np.cumsum(n) - n
                found.append(ids)
                held += len(ids)
        self.ids = np.concatenate(found)

    def ids_of(self, words: np.ndarray) -> np.ndarray:
        n = self.count[words]
        return self.ids[np.arange(n.sum()) + np.repeat(self.start[words] - np.cumsum(n) + n, n)]


def _with_bytes(ids: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Characters that are no piece, given as numbers below 0, become the ids of their bytes."""
    lone = np.flatnonzero(ids < 0)
    if not len(lone):
        return ids
    parts = [[vocabulary.byte_ids[b] for b in chr(-1 - i).encode()] for i in ids[lone].tolist()]
    sizes = np.ones(len(ids), np.int64)
    sizes[lone] = [len(p) for p in parts]
    out = np.repeat(ids, sizes)
    out[np.repeat(ids < 0, sizes)] = np.concatenate(parts)
    return out


def _by_segment(ids: list[int], segments: list[str], vocabulary: Vocabulary) -> list[list[int]]:
    """The ids of an encoding of several segments, for each of them."""
    out, rest = [], iter(ids)
    for segment in segments:
        own, left = [], len(segment)
        while left:
            own.append(next(rest))
            left -= vocabulary.sizes.get(own[-1], 1)
        out.append(own)
    return out


def _next_ways(near: tuple[int, ...], names: list[str], words: _Words, vocabulary: Vocabulary, n: int) -> tuple[list[float], list[dict[int, np.ndarray]]]:
    """What the ``n`` best encodings of some words lose, and for all but the best the new ids of the words they change."""
    segments = [names[k] for k in near]
    ways = n_best(segments, vocabulary, n)
    best = [words.ids_of(np.array([k])).tolist() for k in near]
    # Of equally good encodings the search may have listed another one first.
    others = [way for _, ids in ways if (way := _by_segment(ids, segments, vocabulary)) != best][:len(ways) - 1]
    changes = [{k: np.array(new) for k, (new, old) in enumerate(zip(way, best, strict=True)) if new != old} for way in others]
    return [ways[0][0] - score for score, _ in ways], changes


def encodings(texts: Iterable[str | None], vocabulary: Vocabulary, n: int) -> Iterator[tuple[list[np.ndarray], list[float]]]:
    """Ids and log probabilities of each text's ``n`` best encodings, best first."""
    index: dict[str, int] = defaultdict(count().__next__)
    docs = [np.array([*map(index.__getitem__, _SEGMENT.findall(f" {t}" if t else ""))], np.int32) for t in texts]
    names = list(index)
    parts = {k: vocabulary.cut(name) for k, name in enumerate(names) if len(name) > _LONG}
    if parts:
        index = defaultdict(count().__next__)
        docs = [np.array([index[p] for k in doc.tolist() for p in parts.get(k, (names[k],))], np.int32) for doc in docs]
        names = list(index)
    del index
    words, found = _Words(names, vocabulary), {}
    for doc in docs:
        total, best = float(words.total[doc].sum()), words.ids_of(doc)
        scores, ways = [total], [best]
        if n > 1 and len(doc):
            # The n best encodings differ from the best only in the n - 1 words that lose least by it.
            at = np.arange(len(doc)) if len(doc) < n else np.argpartition(words.behind[doc], n - 2)[:n - 1]
            at = at[np.argsort(doc[at], kind="stable")]
            near = tuple(doc[at].tolist())
            if near not in found:
                found[near] = _next_ways(near, names, words, vocabulary, n)
            losses, changes = found[near]
            scores = [total - loss for loss in losses]
            ends = np.cumsum(words.count[doc])
            for change in changes:
                pieces, done = [], 0
                for place, new in sorted((int(at[k]), new) for k, new in change.items()):
                    pieces += [best[done:ends[place] - words.count[doc[place]]], new]
                    done = ends[place]
                ways.append(np.concatenate([*pieces, best[done:]]))
        yield [_with_bytes(ids, vocabulary) for ids in ways], scores


def encode_batch(texts: list[str | None], vocabulary: Vocabulary, n: int) -> list[tuple[np.ndarray, list[float]]]:
    """As ``encodings``, with the ids of the best one alone."""
    return [(ways[0], scores) for ways, scores in encodings(texts, vocabulary, n)]


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in parts of about ``_SLICE`` bytes; a longer text is a part of its own."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // _SLICE, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(texts)], strict=True):
        yield texts[start:end]


def encode(spark: SparkSession, text: str, vocabulary: Vocabulary, n: int = 3) -> Column:
    """Struct of ``ids``, ``scores``, the log probabilities of the ``n`` best encodings (fewer, if there are fewer),
    ``exact``, which tells that the ids decode to the same text, and ``next_ids``, the ids of the second and further encodings.

    A null or empty text has no ids and the single score 0.  White space and characters outside the
    vocabulary are kept exactly.
    """
    sent = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("struct<ids:array<int>,scores:array<double>,exact:boolean,next_ids:array<array<int>>>")
    def of(texts: pa.Array) -> pa.Array:
        parts = [_encoded_slice(part, sent.value, n) for part in _slices(texts)]
        return pa.concat_arrays(parts) if parts else _encoded_slice(texts, sent.value, n)

    return of.asNondeterministic()(F.col(text))


def _encoded_slice(texts: pa.Array, vocabulary: Vocabulary, n: int) -> pa.StructArray:
    rows = encodings((t.as_py() for t in texts), vocabulary, n)
    return pa.concat_arrays([_packed(texts[k:k + _TEXTS].to_pylist(), [*islice(rows, _TEXTS)], vocabulary) for k in range(0, max(len(texts), 1), _TEXTS)])


def _packed(texts: list[str | None], rows: list[tuple[list[np.ndarray], list[float]]], vocabulary: Vocabulary) -> pa.StructArray:
    exact = [decode_ids(ways[0], vocabulary.decoded) == (t or "") for t, (ways, _) in zip(texts, rows, strict=True)]
    others = np.cumsum([0] + [len(ways) - 1 for ways, _ in rows]).astype(np.int32)
    return pa.StructArray.from_arrays(
        [_lists([ways[0] for ways, _ in rows]), pa.array([s for _, s in rows], pa.list_(pa.float64())), pa.array(exact, pa.bool_()),
         pa.ListArray.from_arrays(others, _lists([ids for ways, _ in rows for ids in ways[1:]]))],
        ["ids", "scores", "exact", "next_ids"])


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *rows]).astype(np.int32))


def decode_ids(ids: np.ndarray, decoded: list[bytes]) -> str:
    """The text of one encoding, without the space that encoding puts before it."""
    return b"".join(map(decoded.__getitem__, ids.tolist()))[1:].decode()


def decode(spark: SparkSession, ids: str, vocabulary: Vocabulary) -> Column:
    """The text that ``ids`` encode.  Null ids give an empty text."""
    sent = spark.sparkContext.broadcast(vocabulary.decoded)

    @F.arrow_udf("string")
    def of(rows: pa.Array) -> pa.Array:
        return pa.array([decode_ids(r.values.to_numpy(), sent.value) if r.is_valid else "" for r in rows], pa.string())

    return of(F.col(ids))


def encoded(docs: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text", n: int = 3) -> DataFrame:
    """(doc_id, ids, n_pieces, scores, exact, next_ids) for every row.

    ``exact`` tells that the ids decode to the same text.  ``next_ids`` holds the ids of the second and further encodings,
    whose log probabilities follow that of the best in ``scores``.
    """
    spark, vocabulary = docs.sparkSession, Vocabulary.load(model)
    rows = docs.select(F.col(doc_id), F.coalesce(text, F.lit("")).alias("text")).withColumn(
        "e", encode(spark, "text", vocabulary, n))
    return rows.select(doc_id, "e.ids", F.size("e.ids").alias("n_pieces"), "e.scores", "e.exact", "e.next_ids")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's three best encodings as piece ids, with their scores."""
    return encoded(table(spark, folder, "documents"), default_model())
