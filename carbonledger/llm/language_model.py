"""Scores texts with a language model made by context-tree weighting.

Each byte is coded as eight binary decisions.  At every context (the last 0 to ``depth`` bytes)
and decision, a Krichevsky-Trofimov estimator predicts from the counts seen there; the
weighting mixes the estimators of all depths by how well each has coded the training text.
The length of a text's code, in log10 units, is its score.

A byte's probability depends on itself and the ``depth`` bytes before it: its run.  So the model is a table
with one row for each distinct run of the corpus.  It grows with the corpus and leaves no context out.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonledger.llm.common import table
from carbonledger.session import stored

MARK = b"\xff"  # stands before and after a text; no UTF-8 text contains it
CHUNK_BYTES = 4_000_000
SHARE = 1 << 20  # a token is frequent if it is at least one in so many
DEPTH = 5  # bytes in the longest context, 7 at most
LOOKUP = 1 << 22  # so many of the most frequent runs are looked up where the text is read; others are joined
SLICE = 1 << 19  # runs looked up at a time; sorting them is fastest while they fit into the processor's cache
SLAB = 1 << 18  # runs worked out at a time
_SUFFIX = 3  # contexts with the same last bytes are worked out together, shorter ones by the driver


def _chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    part, held = [], 0
    for value in texts:
        text = (value.as_py() or b"").lower()
        if part and held + len(text) > size:
            yield part
            part, held = [], 0
        part.append(text)
        held += len(text)
    if part:
        yield part


def _runs(texts: list[bytes], depth: int, size: int = CHUNK_BYTES) -> Iterator[np.ndarray]:
    """The run that ends at each byte and at each text's end, as numbers whose lowest byte is the last one."""
    data = np.frombuffer(b"".join(MARK * depth + t + MARK for t in texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    at = np.arange(sizes.sum()) + np.repeat(depth * np.arange(1, len(texts) + 1), sizes)
    for k in range(0, len(at), size):
        place = at[k:k + size]
        runs = data[place].astype(np.uint64)
        for back in range(1, depth + 1):
            runs |= data[place - back].astype(np.uint64) << np.uint64(8 * back)
        yield runs


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct keys, where each given key stands among them, and the sums of the values by key."""
    distinct, at = np.unique(keys, return_inverse=True)
    at = at.ravel()
    return distinct, at, *(np.bincount(at, v.ravel(), len(distinct)) for v in values)


def count_runs(docs: DataFrame, text: str, learning: Column, depth: int) -> DataFrame:
    """(run, n, learnt): how often each run occurs in all texts, and in those for which ``learning`` holds."""
    schema = ["run", "n", "learnt"]

    def batch_of(run: np.ndarray, n: np.ndarray, learnt: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(run.view(np.int64)), pa.array(n.astype(np.int64)),
                                           pa.array(learnt.astype(np.int64))], schema)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for learns in (True, False):
                for texts in _chunks(batch.column(0).filter(pc.equal(batch.column(1), learns))):
                    for runs in _runs(texts, depth):
                        run, n = np.unique(runs, return_counts=True)
                        parts.append((run, n, n * learns))
                        held += len(run)
            if held > CHUNK_BYTES:
                run, _, n, learnt = _sums(*map(np.concatenate, zip(*parts, strict=True)))
                parts, held = [(run, n, learnt)], len(run)
                if held > CHUNK_BYTES // 2:
                    yield batch_of(run, n, learnt)
                    parts, held = [], 0
        if parts:
            run, _, n, learnt = _sums(*map(np.concatenate, zip(*parts, strict=True)))
            yield batch_of(run, n, learnt)

    counted = docs.select(F.col(text).cast("binary"), F.coalesce(learning, F.lit(False))).mapInArrow(
        count, "run bigint, n bigint, learnt bigint")
    return counted.groupBy("run").agg(F.sum("n").alias("n"), F.sum("learnt").alias("learnt"))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    y = x + 5.0  # Stirling's series is exact to 1e-11 from here on
    series = (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4))


def _log_code(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of sequences with so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - math.log(math.pi)


def _decisions(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eight decisions that lead to each run's last byte, and the bit taken at each.

    A decision's number is its context, followed by a byte that holds a 1 and the bits already decided.
    """
    k = np.arange(8, dtype=np.uint64)
    context, byte = runs[:, None] >> np.uint64(8) << np.uint64(8), runs[:, None] & np.uint64(255)
    return context | np.uint64(1) << k | byte >> np.uint64(8) - k, byte >> np.uint64(7) - k & np.uint64(1)


@dataclass
class Level:
    """Decisions in contexts of one length: counts, the share of the own estimate, and their place among the shorter ones."""

    zeros: np.ndarray
    ones: np.ndarray
    weight: np.ndarray
    up: np.ndarray


@dataclass
class Shorter:
    """Decisions in the contexts one byte shorter than a group of levels, with sums over the longer ones."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_code: np.ndarray


def weigh(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, log_code: np.ndarray | None, longest: int,
          shortest: int) -> tuple[list[Level], Shorter]:
    """Weigh each context's own estimate against its longer contexts, from the longest length to the shortest.

    ``log_code`` is how well the contexts longer than ``longest`` have coded; None if there are none.
    """
    levels = []
    for length in range(longest, shortest - 1, -1):
        own = _log_code(zeros, ones)
        if log_code is None:
            weight, code = np.ones(len(keys)), own
        else:
            both = np.logaddexp(own, log_code)
            weight, code = np.exp(own - both), both - math.log(2)
        keys, up, above_zeros, above_ones, log_code = _sums(keys & np.uint64((1 << 8 * length) - 1), zeros, ones, code)
        levels.append(Level(zeros, ones, weight, up))
        zeros, ones = above_zeros, above_ones
    return levels, Shorter(keys, zeros, ones, log_code)


def mix(levels: list[Level], state: np.ndarray) -> np.ndarray:
    """Carry the mixture from the shortest contexts to the longest.

    A state's rows are the probability of a 1 mixed so far, the weight left for longer contexts, and the last
    estimate.  A decision never seen in a context takes the estimate of the shorter one.
    """
    for level in reversed(levels):
        mixed, left, last = state[:, level.up]
        seen = level.zeros + level.ones
        one = np.where(seen > 0, (level.ones + 0.5) / (seen + 1), last)
        state = np.stack([mixed + left * level.weight * one, left * (1 - level.weight), one])
    return state


def _slabs(batches: Iterable[pa.RecordBatch], suffix: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs and their counts, cut only between different suffixes; a suffix's rows follow one another."""
    parts, held, limit = [], 0, SLAB
    for batch in batches:
        parts.append((batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()))
        held += batch.num_rows
        if held >= limit:
            runs, learnt = map(np.concatenate, zip(*parts, strict=True))
            group = runs >> np.uint64(8) & np.uint64((1 << 8 * suffix) - 1)
            cut = int(np.flatnonzero(np.append(True, group != group[-1]))[-1])
            if cut:
                yield runs[:cut], learnt[:cut]
            parts, held = [(runs[cut:], learnt[cut:])], len(runs) - cut
            limit = max(SLAB, 2 * held)
    if held:
        yield tuple(map(np.concatenate, zip(*parts, strict=True)))


def run_probabilities(runs: DataFrame, depth: int) -> DataFrame:
    """(run, n, log_prob): the log10 probability of the last byte of each of ``runs`` (run, n, learnt) after the others.

    Contexts that share their last ``_SUFFIX`` bytes are worked out together, twice: first for what they
    tell the shorter contexts, then with the weights of those.  The driver holds only contexts of two bytes
    and less, at most 65,536 of each length.
    """
    suffix = min(_SUFFIX, depth)
    group = F.shiftright("run", 8).bitwiseAND(F.lit((1 << 8 * suffix) - 1).cast("bigint"))
    together = runs.select("run", "learnt").repartition(group).sortWithinPartitions(group)

    def levels_of(found: np.ndarray, learnt: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[Level], Shorter]:
        keys, bits = _decisions(found)
        keys, at, zeros, ones = _sums(keys, learnt[:, None] * (bits == 0), learnt[:, None] * (bits == 1))
        return at.reshape(-1, 8), bits, *weigh(keys, zeros, ones, None, depth, suffix)

    def tell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, learnt in _slabs(batches, suffix):
            *_, above = levels_of(found, learnt)
            yield pa.RecordBatch.from_arrays([pa.array(above.keys.view(np.int64)), pa.array(above.zeros), pa.array(above.ones),
                                              pa.array(above.log_code)], ["key", "zeros", "ones", "code"])

    told = together.mapInArrow(tell, "key bigint, zeros double, ones double, code double").groupBy("key").agg(
        F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("code").alias("code")).orderBy("key").toArrow()
    keys, zeros, ones, code = (told[name].to_numpy() for name in ("key", "zeros", "ones", "code"))
    levels, _ = weigh(keys.view(np.uint64), zeros, ones, code, suffix - 1, 0)
    start = np.array([[0.0], [1.0], [0.5]])
    shorter = runs.sparkSession.sparkContext.broadcast((keys.view(np.uint64), mix(levels, start)))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, state = shorter.value
        for found, learnt in _slabs(batches, suffix):
            at, bits, levels, above = levels_of(found, learnt)
            one = mix(levels, state[:, np.searchsorted(known, above.keys)])[0][at]
            log_prob = np.log10(np.where(bits == 1, one, 1 - one)).sum(1)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(log_prob)], ["run", "log_prob"])

    return together.mapInArrow(judge, "run bigint, log_prob double").join(runs.select("run", "n"), "run")


def _most_frequent(model: DataFrame, most: int) -> Column:
    """Condition for the most frequent runs, at most ``most`` of them."""
    size = F.floor(4 * F.log2("n"))
    least, held = math.inf, 0
    for row in sorted(model.groupBy(size.alias("size")).count().collect(), reverse=True):  # some 250 sizes at most
        held += row["count"]
        if held > most:
            break
        least = row["size"]
    return size >= F.lit(float(least))


def count_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """(token, n) over all texts: words between ASCII white space, A-Z in lower case, and '' for each text's end."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in _chunks(batch.column(0)):
                found = Counter(b" ".join(texts).split())
                found[b""] = len(texts)
                yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()).cast(pa.string()),
                                                  pa.array(list(found.values()), pa.int64())], ["token", "n"])

    counted = docs.select(F.col(text).cast("binary")).mapInArrow(count, "token string, n bigint")
    return counted.groupBy("token").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, learning: Column, doc_id: str = "doc_id", text: str = "text", depth: int = DEPTH,
                lookup: int = LOOKUP) -> DataFrame:
    """Score every text by the context tree and, to compare with, by a smoothed word frequency model.

    Both learn from the rows for which ``learning`` holds.  Returns doc_id, n_tokens, n_known
    (tokens seen in learning), train_tokens, base_score and score, both log10 probabilities,
    and code_length, the bits that the context tree needs for a byte.  A null text counts as empty, which
    still has an end to predict.  Without any text to learn from, every byte is equally likely.  ``doc_id`` must
    tell the rows apart.

    Frequent tokens (at most ``SHARE`` of them) and runs of bytes (at most ``lookup``) are looked up where the text is
    read.  Only the others are joined, so none of them brings many rows to one task.
    """
    context = docs.sparkSession.sparkContext
    model = stored(run_probabilities(stored(count_runs(docs, text, learning, depth), "runs"), depth), "model")
    common = _most_frequent(model, lookup)
    looked_up = model.filter(common).select("run", "log_prob").toArrow()
    looked_up = looked_up["run"].to_numpy().view(np.uint64), looked_up["log_prob"].to_numpy().astype(np.float32)
    order = np.argsort(looked_up[0])
    probabilities = context.broadcast(tuple(column[order] for column in looked_up))
    counts = stored(count_tokens(docs.filter(learning), text), "tokens")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    size = tokens + 0.1 * (distinct + 1)
    frequent = F.col("n") * SHARE >= tokens
    known = context.broadcast({r["token"].encode(): math.log10((r["n"] + 0.1) / size)
                               for r in counts.filter(frequent).toLocalIterator()})

    def bytes_score(texts: list[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each text's log10 probability as far as its runs are looked up, and its other runs."""
        runs, log_prob = probabilities.value
        logs, others, places, begin = [], [], [], 0
        for part in _runs(texts, depth, SLICE):
            distinct, at = np.unique(part, return_inverse=True)
            place = np.searchsorted(runs, distinct)
            found = np.append(runs, 0)[place] == distinct if len(runs) else np.zeros(len(distinct), bool)
            found &= place < len(runs)
            logs.append(np.where(found, np.append(log_prob, 0)[place], 0)[at])
            missing = np.flatnonzero(~found[at])
            others.append(part[missing])
            places.append(missing + begin)
            begin += len(part)
        begins = np.cumsum([0] + [len(t) + 1 for t in texts])
        cuts = np.searchsorted(np.concatenate(places), begins[1:-1])
        return np.add.reduceat(np.concatenate(logs), begins[:-1]), np.split(np.concatenate(others).view(np.int64), cuts)

    fields = {"n_tokens": pa.int64(), "base": pa.float64(), "score": pa.float64(), "bytes": pa.int64(),
              "runs": pa.list_(pa.int64()), "others": pa.list_(pa.binary())}

    @F.arrow_udf("struct<n_tokens:bigint,base:double,score:double,bytes:bigint,runs:array<bigint>,others:array<string>>")
    def score(texts: pa.Array) -> pa.Array:
        rows, logs = [], known.value
        for part in _chunks(texts):
            for value, log_prob, runs in zip(part, *bytes_score(part), strict=True):
                words = [*value.split(), b""]
                others = [w for w in words if w not in logs]
                rows.append((len(words), math.fsum(logs[w] for w in words if w in logs), log_prob, len(value) + 1, runs, others))
        columns = list(zip(*rows, strict=True)) or [[]] * len(fields)
        arrays = [pa.array(column, kind) for column, kind in zip(columns, fields.values(), strict=True)]
        return pa.StructArray.from_arrays([*arrays[:-1], arrays[-1].cast(pa.list_(pa.string()))], list(fields))

    scored = stored(docs.select(F.col(doc_id), score.asNondeterministic()(F.col(text).cast("binary")).alias("s"))
                    .select(doc_id, "s.*"), "scores")
    others = scored.select(doc_id, F.explode("others").alias("token")).join(counts.filter(~frequent), "token", "left")
    others = others.groupBy(doc_id).agg(
        F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.1) / size)).alias("rest"), F.count("n").alias("seen"))
    runs = scored.select(doc_id, F.explode("runs").alias("run")).join(model.filter(~common), "run")
    runs = runs.groupBy(doc_id).agg(F.sum("log_prob").alias("rare"))
    zero = F.lit(0)
    total = F.col("score") + F.coalesce("rare", zero)
    return scored.join(others, doc_id, "left").join(runs, doc_id, "left").select(
        doc_id, "n_tokens", (F.col("n_tokens") - F.size("others") + F.coalesce("seen", zero)).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"), (F.col("base") + F.coalesce("rest", zero)).alias("base_score"),
        total.alias("score"), (-total / math.log10(2) / F.col("bytes")).alias("code_length"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a model that learns from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scored = score_texts(table(spark, folder, "documents").select("doc_id", "text"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score", "code_length")
