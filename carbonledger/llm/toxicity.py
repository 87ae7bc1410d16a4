"""Scores texts for toxicity with a classifier learnt from toxic examples and unlabelled text.

Confirmed toxic texts are known; everything else is a mixture of clean and toxic.  The loss
therefore subtracts the toxic share from the unlabelled part's risk, and keeps the remainder
from going below zero (non-negative positive-unlabelled learning).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonledger.llm.common import WORD_BYTES, table
from carbonledger.session import stored

THRESHOLD = 0.7
STEM = 4  # bytes of a word's beginning
COUNTED_AT_ONCE = 300_000  # features that a task holds
ID_SLOTS = 1 << 20


def held_out(doc_id: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the held-out part; depends on nothing but its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(False))


def _features(text: bytes | None) -> set[str]:
    """A text's distinct words, and their beginnings, so that unseen forms of a word count too."""
    words = set((text or b"").translate(WORD_BYTES).decode("latin-1").split(" "))
    words.discard("")
    return words | {f"{w[:STEM]}*" for w in words if len(w) > STEM}


def count_features(docs: DataFrame) -> DataFrame:
    """(word, n): in how many texts of ``docs`` each feature occurs.  The empty word stands for every text."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                found.update(_features(text.as_py()) | {""})
            if len(found) > COUNTED_AT_ONCE:
                yield counted()
                found.clear()
        yield counted()

    counted = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` (id, text) whose id is in ``ids``, without moving the texts of the others.

    A table of at most ID_SLOTS hash values, sent to all tasks, first leaves out nearly every other text.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(ID_SLOTS)).alias("slot")
    likely = docs.withColumn("slot", slot).join(F.broadcast(ids.select(slot).distinct()), "slot", "left_semi")
    return likely.drop("slot").join(ids, "id", "left_semi")


@dataclass
class ToxicityModel:
    """Log-odds of toxicity: a constant, and a weight for each listed word or beginning that occurs."""

    bias: float
    weights: dict[str, float]

    def score(self, text: bytes | None) -> float:
        found = _features(text) & self.weights.keys()
        odds = self.bias + math.fsum(self.weights[w] for w in found)
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, odds))))


def _fit(rows: list[np.ndarray], toxic: np.ndarray, words: int, prior: float, steps: int = 600,
         rate: float = 0.05, ridge: float = 1e-5) -> tuple[float, np.ndarray]:
    """Weights that minimise the non-negative risk under the logistic loss, by Adam steps.

    ``rows`` lists the word numbers of each text.  ``toxic`` marks the confirmed ones.
    """
    sizes = np.array([len(r) for r in rows])
    at, row = np.concatenate(rows).astype(np.int64), np.repeat(np.arange(len(rows)), sizes)
    share = np.where(toxic, prior / max(1, toxic.sum()), 1 / max(1, (~toxic).sum()))
    weights = np.zeros(words + 1)
    weights[-1] = math.log(prior / (1 - prior))
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        odds = np.bincount(row, weights[at], len(rows)) + weights[-1]
        p = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        as_clean = np.logaddexp(0, odds)  # loss if the text were clean
        negative = share[~toxic] @ as_clean[~toxic] - share[toxic] @ as_clean[toxic]
        clean_part = np.where(toxic, -share * p, share * p)
        slope = np.where(toxic, share * (p - 1), 0) + (clean_part if negative > 0 else 0)
        gradient = np.r_[np.bincount(at, slope[row], words), slope.sum()]
        gradient[:-1] += ridge * weights[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient ** 2
        weights -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return float(weights[-1]), weights[:-1]


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
          max_toxic: int = 4_000, max_unlabelled: int = 12_000, least_apart: float = 4.5) -> ToxicityModel:
    """Learn from the texts that ``labels`` (doc_id, toxic) marks 1, and from unlabelled texts.

    Its words are all those whose frequency in toxic texts differs from that in all texts by ``least_apart``
    standard errors or more, counted over every text.  Their weights are fitted on samples of at most
    ``max_toxic`` and ``max_unlabelled`` texts, chosen by a hash of the id.  A sign of toxicity too rare for the
    toxic sample gets its weight from the counts.  The share of toxic texts is that among the labelled
    ones.  Without any toxic example, every text scores 0.

    Rows with a null id or a null label are not used.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).filter("id IS NOT NULL")
    labels = labels.select(F.col(doc_id).alias("id"), "toxic").dropna()
    share = labels.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0]
    if not share:
        return ToxicityModel(-700.0, {})
    known = labels.filter("toxic = 1").select("id").distinct()
    in_toxic = count_features(texts_of(docs, known)).withColumnRenamed("n", "t")
    counts = count_features(docs).withColumnRenamed("n", "u").join(in_toxic, "word", "left").fillna(0, "t")
    counts = stored(counts, "words")
    texts = counts.filter("word = ''").first()
    if not texts or not texts["t"]:
        return ToxicityModel(-700.0, {})
    n_toxic, n_all = texts["t"], texts["u"]
    overall = (F.col("t") + F.col("u")) / (n_toxic + n_all)
    error = F.sqrt(overall * (1 - overall) * (1 / n_toxic + 1 / n_all) + 1e-12)
    apart = (F.col("t") / n_toxic - F.col("u") / n_all) / error
    chosen_words = counts.filter((F.col("word") != "") & (F.abs(apart) >= least_apart)).orderBy("word").collect()
    if not chosen_words:
        return ToxicityModel(math.log(share / (1 - share + 1e-9)), {})
    words = [r["word"] for r in chosen_words]
    number = {w: k for k, w in enumerate(words)}

    by_hash = F.xxhash64("id", F.lit("sample"))
    toxic = known.orderBy(by_hash, "id").limit(max_toxic)
    others = docs.select("id").orderBy(by_hash, "id").limit(max_unlabelled)
    chosen = toxic.withColumn("toxic", F.lit(True)).union(others.withColumn("toxic", F.lit(False)))

    @F.arrow_udf("array<int>")
    def numbers(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(number[w] for w in _features(t.as_py()) if w in number) for t in texts], pa.list_(pa.int32()))

    # At most max_toxic + max_unlabelled ids, so the texts need no shuffle.
    kept = docs.join(F.broadcast(chosen), "id").select("toxic", numbers(F.col("text").cast("binary")).alias("words")).collect()
    rows, is_toxic = [np.array(r["words"], np.int64) for r in kept], np.array([r["toxic"] for r in kept])
    prior = min(share, 0.99)
    bias, weights = _fit(rows, is_toxic, len(words), prior)
    t, u = (np.array([r[c] for r in chosen_words], float) for c in ("t", "u"))
    clean = np.maximum(u / n_all - prior * t / n_toxic, 0) / (1 - prior)
    ratio = np.log((t + 0.5) / n_toxic) - np.log(clean + 0.5 / n_all)
    sampled = np.zeros(len(words), bool)
    sampled[np.concatenate([r for r, x in zip(rows, is_toxic, strict=True) if x] or [np.zeros(0, np.int64)])] = True
    weights = np.where(~sampled & (t / n_toxic > u / n_all), ratio, weights)
    return ToxicityModel(bias, dict(zip(words, weights.tolist(), strict=True)))


def toxicity(spark: SparkSession, text: str, model: ToxicityModel) -> Column:
    """Column of scores from 0 to 1.  Null and empty texts get the score of a text without known words."""
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([sent.value.score(t.as_py()) for t in texts], pa.float64())

    return score.asNondeterministic()(F.col(text).cast("binary"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document; a third of them is held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    learning = ~held_out("doc_id", 3, 1)
    model = train(docs.filter(learning), table(spark, folder, "labels").filter(learning))
    scored = docs.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"),
                         toxicity(spark, "text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
