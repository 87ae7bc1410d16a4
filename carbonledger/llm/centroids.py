"""Groups vectors around centroids (k-means) in exact integer arithmetic on bit planes.

A vector has 64 whole-number components.  Bit plane p holds bit p of all of them in one 64-bit word, so a
vector is a few words.  The inner product of two vectors is the sum of popcount(plane p of one AND plane q of
the other), weighted by 2 ** (p + q), and distances follow from inner products.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonledger.llm.common import table
from carbonledger.session import stored

WIDTH = 64  # components, one for each bit of a plane
MOST_PLANES = 28  # so that every distance fits in 64 bits


def _weights(planes: int) -> list[int]:
    """What a set bit of each plane adds; the last plane is the sign (two's complement)."""
    return [1 << p for p in range(planes - 1)] + [-(1 << (planes - 1))]


def pack(components: np.ndarray, planes: int) -> np.ndarray:
    """The bit planes of each row of 64 integers: one uint64 for each plane."""
    bits = np.stack([(components >> p & 1).astype(np.uint8) for p in range(planes)], 1)
    return np.packbits(bits, axis=2, bitorder="little").view(np.uint64)[:, :, 0]


def unpack(packed: np.ndarray) -> np.ndarray:
    """The 64 integers of each row of bit planes."""
    bits = np.unpackbits(np.ascontiguousarray(packed)[:, :, None].view(np.uint8), axis=2, bitorder="little")
    out = np.zeros((len(packed), WIDTH), np.int64)
    for p, weight in enumerate(_weights(packed.shape[1])):
        out += bits[:, p] * np.int64(weight)
    return out


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner product of every row of ``a`` with every row of ``b``, both given as bit planes."""
    out = np.zeros((len(a), len(b)), np.int64)
    for p, wp in enumerate(_weights(a.shape[1])):
        for q, wq in enumerate(_weights(b.shape[1])):
            out += np.bitwise_count(a[:, p, None] & b[None, :, q]) * np.int64(wp * wq)
    return out


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the number of the nearest centroid (the first of equals) and the squared distance."""
    own, their = (np.einsum("ij,ij->i", x, x) for x in (unpack(vectors), unpack(centroids)))
    far = their - 2 * inner_products(vectors, centroids)
    best = far.argmin(1)
    return best, own + far[np.arange(len(best)), best]


def _planes_of(column: pa.Array, planes: int) -> np.ndarray:
    return column.flatten().to_numpy().view(np.uint64).reshape(-1, planes)


def scaled(vectors: DataFrame, vec_id: str, embedding: str, scale: int) -> DataFrame:
    """(vec_id, c): the components times ``scale``, rounded down, of vectors that can take part."""
    limit = float(1 << (MOST_PLANES - 1))
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)).alias("c"),
                          F.col(embedding).alias("e"))
    def usable(x):
        value = x.cast("double") * scale
        return x.isNotNull() & ~F.isnan(value) & (value >= -limit) & (value < limit)
    return rows.filter((F.size("e") == WIDTH) & F.forall("e", usable)).select("vec_id", "c")


def clusters(vectors: DataFrame, k: int = 40, rounds: int = 5, scale: int = 256, seed: int = 2, vec_id: str = "vec_id",
             embedding: str = "embedding") -> tuple[DataFrame, list[list[int]]]:
    """(vec_id, cluster, distance) of each vector, and the components of the final centroids.

    The components are multiplied by ``scale`` and rounded down.  The first centroids are the ``k`` vectors whose ids
    have the smallest hashes.  In each of ``rounds`` rounds all vectors go to the nearest centroid, the first of equals,
    and each centroid moves to the mean of its vectors, rounded down; an empty one stays.  Distances are squared.

    Left out are vectors that are null, have other than 64 components, or hold a null, NaN, infinite or
    extremely large one (2 ** 27 or more after scaling), as distances would not fit in 64 bits.  Repeated rows count each
    time.  With fewer than ``k`` vectors, each is a centroid; an empty table gives no rows and no centroids.
    """
    spark = vectors.sparkSession
    rows = stored(scaled(vectors, vec_id, embedding, scale), "components")
    largest = rows.agg(F.max(F.greatest(F.array_max("c"), -F.array_min("c") - 1))).first()[0]
    if largest is None:
        return rows.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), []
    planes = int(largest).bit_length() + 1

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = pack(batch["c"].flatten().to_numpy().reshape(-1, WIDTH), planes)
            lists = pa.ListArray.from_arrays(np.arange(len(bits) + 1, dtype=np.int32) * planes, pa.array(bits.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], lists], ["vec_id", "planes"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    data = stored(rows.mapInArrow(packed, f"vec_id {kind}, planes array<bigint>"), "planes")
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(by_hash, "vec_id", "c").limit(k).collect()
    centres = np.array([r["c"] for r in first], np.int64)

    def sums_of(centroids: np.ndarray) -> DataFrame:
        """(cluster, n, s): for each task and cluster, the number of its vectors and their sum."""
        sent = spark.sparkContext.broadcast(pack(centroids, planes))

        def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, n = np.zeros((len(centroids), WIDTH), np.int64), np.zeros(len(centroids), np.int64)
            for batch in batches:
                bits = _planes_of(batch["planes"], planes)
                where = nearest(bits, sent.value)[0]
                n += np.bincount(where, minlength=len(n))
                np.add.at(total, where, unpack(bits))
            some = np.flatnonzero(n)
            lists = pa.ListArray.from_arrays(np.arange(len(some) + 1, dtype=np.int32) * WIDTH, pa.array(total[some].ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(n[some]), lists], ["cluster", "n", "s"])

        return data.mapInArrow(add, "cluster int, n bigint, s array<bigint>")

    for _ in range(rounds):
        whole = sums_of(centres).groupBy("cluster").agg(F.sum("n").alias("n"), *(F.sum(F.get("s", F.lit(i))).alias(f"s{i}") for i in range(WIDTH)))
        for r in whole.collect():  # one row for each centroid
            centres[r["cluster"]] = [r[f"s{i}"] // r["n"] for i in range(WIDTH)]
    final = spark.sparkContext.broadcast(pack(centres, planes))

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            where, far = nearest(_planes_of(batch["planes"], planes), final.value)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(where.astype(np.int32)), pa.array(far)], ["vec_id", "cluster", "distance"])

    return data.mapInArrow(assign, f"vec_id {kind}, cluster int, distance bigint"), centres.tolist()


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with the spread of the cluster and of all, and a digest of its centroid."""
    assigned, centres = clusters(table(spark, folder, "embeddings"))
    assigned = stored(assigned, "clusters")
    spread = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    digests = spark.createDataFrame([(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centres)],
                                    "cluster int, centroid_sha256 string")
    each = spread.join(F.broadcast(digests), "cluster").crossJoin(F.broadcast(spread.agg(F.sum("cluster_inertia").alias("inertia"))))
    return assigned.join(F.broadcast(each), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
