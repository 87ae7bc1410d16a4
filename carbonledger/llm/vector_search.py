"""Exact search for the vectors with the largest inner products.

Vectors are grouped into buckets of similar length, longest first.  What a query has found so
far sets the cosine that a vector of a bucket must reach to matter.  Above 1, the bucket is
skipped.  For a high cosine, the query's largest coordinates rule out most vectors; for a low
one, only those too short are left out.  The rest is verified by exact products.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbonledger.llm.common import table
from carbonledger.session import stored

BUCKET = 1024
QUERY_BLOCK = 4096
FOCUS = 3  # coordinates looked at where the cosine must be high
HIGH_COSINE = 0.6
SLACK = 1e-9  # bounds are rounded, products are not


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of numbers; shorter vectors end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), max(1, sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _widened(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, max(0, width - matrix.shape[1]))))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2 ** 53:  # sums of whole numbers are then exact in floating point
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


class Finder:
    """The best ``k`` vectors so far for each query of a block."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.lengths = np.sqrt((queries.astype(float) ** 2).sum(1))
        self.least = np.full(len(ids), -np.inf)  # score that a further vector has to reach
        self.found = [np.zeros(0, np.int64)] * 3  # query number, vector id, score

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take a bucket of vectors into account.  They may come in any order; similar lengths rule out more."""
        width = max(self.queries.shape[1], vectors.shape[1])
        self.queries, vectors = _widened(self.queries, width), _widened(vectors, width)
        lengths = np.sqrt((vectors.astype(float) ** 2).sum(1))
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = self.least / (self.lengths * lengths.max())
        cosine = np.where(np.isfinite(cosine), cosine, np.where(self.least > 0, np.inf, -np.inf))
        steep = (cosine > HIGH_COSINE) & (cosine <= 1 + SLACK)
        flat = np.flatnonzero(cosine <= HIGH_COSINE)
        hits = []
        if len(flat):
            need = np.where(self.least[flat] > 0, self.least[flat] / np.maximum(self.lengths[flat], 1e-300), 0).min()
            long = np.flatnonzero(lengths >= need * (1 - SLACK))
            scores = _products(self.queries[flat], vectors[long])
            q, v = np.nonzero(scores >= self.least[flat][:, None])
            hits.append((flat[q], long[v], scores[q, v]))
        if steep.any():
            unit = vectors / np.maximum(lengths, 1e-300)[:, None]
            for q in np.flatnonzero(steep):
                likely = self._near(unit, q, min(1.0, cosine[q]) - SLACK)
                scores = _products(self.queries[q:q + 1], vectors[likely])[0]
                good = scores >= self.least[q]
                hits.append((np.full(good.sum(), q), likely[good], scores[good]))
        if hits:
            q, v, scores = (np.concatenate(x) for x in zip(*hits, strict=True))
            other = ids[v] != self.ids[q]
            self._keep(q[other], ids[v[other]], scores[other])

    def _near(self, unit: np.ndarray, q: int, cosine: float) -> np.ndarray:
        """Rows of ``unit`` whose largest coordinates allow the cosine with query ``q``."""
        direction = self.queries[q] / self.lengths[q]
        rows = np.arange(len(unit))
        for axis in np.argsort(-np.abs(direction))[:FOCUS]:
            middle = direction[axis] * cosine
            reach = math.sqrt(max(0.0, (1 - direction[axis] ** 2) * (1 - cosine ** 2)))
            low = -1.0 if direction[axis] < -cosine else middle - reach
            high = 1.0 if direction[axis] > cosine else middle + reach
            at = unit[rows, axis]
            rows = rows[(at >= low - SLACK) & (at <= high + SLACK)]
        return rows

    def _keep(self, q: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        q, ids, scores = (np.concatenate(x) for x in zip(self.found, (q, ids, scores), strict=True))
        order = np.lexsort((ids, -scores, q))
        q, ids, scores = q[order], ids[order], scores[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        self.least[q[rank == self.k - 1]] = scores[rank == self.k - 1]
        self.found = [x[rank < self.k] for x in (q, ids, scores)]


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id",
                 vector: str = "vector") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the largest inner products for each query.

    ``vector`` holds whole numbers (array<bigint>, no nulls).  A query's own id is left out; ties go to the
    smaller id.  Queries are taken in blocks of about ``QUERY_BLOCK``, each sent to all vectors, so
    neither side needs to fit anywhere.  Every task reports ``k`` vectors for each query at most.
    """
    spark = vectors.sparkSession
    length = F.aggregate(vector, F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(vector).alias("v"), length.alias("length"))
    rows = stored(rows.repartitionByRange(F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id"), "vectors")
    asked = stored(queries.select(F.col(vec_id).alias("id"), F.col(vector).alias("v")), "queries")
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    found = None
    for block in range(blocks):
        part = asked.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not len(part):
            continue
        sent = spark.sparkContext.broadcast((part["id"].to_numpy(), _matrix(part["v"].combine_chunks())))

        def search(batches: Iterable[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            finder = Finder(*sent.value, k)
            for batch in batches:
                ids, matrix = batch.column(0).to_numpy(), _matrix(batch.column(1))
                for at in range(0, len(ids), BUCKET):
                    finder.add(ids[at:at + BUCKET], matrix[at:at + BUCKET])
            q, ids, scores = finder.found
            yield pa.RecordBatch.from_arrays([pa.array(finder.ids[q]), pa.array(ids), pa.array(scores)],
                                             ["query_id", "vec_id", "score"])

        best = rows.select("id", "v").mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
        found = best if found is None else found.union(best)
    if found is None:
        found = spark.createDataFrame([], "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings with the largest inner products for every hundredth embedding."""
    def usable(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    rows = table(spark, folder, "embeddings").filter(F.col("embedding").isNotNull() & F.forall("embedding", usable))
    rows = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    return top_products(rows, rows.filter(F.col("vec_id") % 100 == 0))
