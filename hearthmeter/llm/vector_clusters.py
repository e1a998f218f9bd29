"""Centroid clustering of vectors in whole numbers, with an n-simplex filter before exact distances.

A few pivots span a simplex. A vector's distances to them, computed once and
stored, place it as a further corner (apex) over that simplex. Between the
apexes of a vector and a centroid, the distance is a lower bound of the true
one; with the second apex mirrored at the base, it is an upper bound. Only
centroids whose lower bound is within the least upper bound are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmeter.llm.whole_vectors import exact_products, pack, quantized, unpack
from hearthmeter.session import new_run_dir

#: Share of the widest distance below which a pivot adds no direction of its own.
FLAT = 1e-3
#: Relative error allowed for in the bounds; apexes are stored as 32-bit floats.
SLACK = 1e-5


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distances between the rows of two whole-number matrices."""
    kind = exact_products(2 * a, 2 * b)
    a, b = a.astype(kind), b.astype(kind)
    return (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)


class Simplex:
    """Pivots in general position, chosen among candidates, and apex coordinates over them."""

    def __init__(self, candidates: np.ndarray, size: int):
        """Take the first candidate, then time and again the one farthest from the span of those taken."""
        rest = (candidates - candidates[0]).astype(np.float64)
        far = (rest**2).sum(1)
        least, chosen = FLAT**2 * far.max(), [0]
        while len(chosen) < size and far.max() > least:
            chosen.append(int(far.argmax()))
            axis = rest[chosen[-1]] / np.sqrt(far.max())
            rest = rest - np.outer(rest @ axis, axis)
            far = (rest**2).sum(1)
        self.pivots = candidates[chosen]
        sides = squared_distances(self.pivots, self.pivots).astype(np.float64)
        self.first = sides[0, 1:]
        gram = (self.first[:, None] + self.first - sides[1:, 1:]) / 2
        self.solve = np.linalg.inv(np.linalg.cholesky(gram)).T if len(gram) else gram

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates from the distances to the pivots alone; the last one is the height over the base."""
        far = squared_distances(vectors, self.pivots).astype(np.float64)
        base = (far[:, :1] + self.first - far[:, 1:]) / 2 @ self.solve
        return np.column_stack([base, np.sqrt(np.maximum(far[:, 0] - (base**2).sum(1), 0))])


def may_be_nearest(apexes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Marks, for each apex, the centroids (as apexes) that the bounds do not rule out."""
    sizes = (apexes**2).sum(1)[:, None] + (centroids**2).sum(1)
    lower = sizes - 2 * (apexes @ centroids.T)
    upper = lower + 4 * np.outer(apexes[:, -1], centroids[:, -1])
    return lower <= upper.min(1, keepdims=True) + SLACK * (1 + sizes)


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray]:
    """(number of the nearest centroid, squared distance) of each vector; of equally near ones the smaller number."""
    left = may_be_nearest(apexes, simplex.apexes(centroids))
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    number = np.zeros(len(vectors), np.int32)
    for k in range(len(centroids)):
        at = np.flatnonzero(left[:, k])
        far = squared_distances(vectors[at], centroids[k : k + 1])[:, 0].astype(np.int64)
        closer = far < best[at]
        best[at[closer]], number[at[closer]] = far[closer], k
    return number, best


@dataclass
class Clustering:
    """``members`` has (vec_id, cluster, distance); ``centroids`` has one row of whole numbers for each cluster."""

    members: DataFrame
    centroids: np.ndarray


def cluster_vectors(
    frame: DataFrame, clusters: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256, seed: str = "2", pivots: int = 64
) -> Clustering:
    """Group the vectors in ``embedding`` (each with a whole number ``vec_id``) around centroids.

    Components become floor(scale * x). Vectors that are null, have another
    length than ``dims`` or a null or non-finite component are left out. The
    centroids start as the vectors whose ids have the least SHA-256 (of
    ``seed:vec_id``); with fewer vectors than ``clusters`` there are fewer
    centroids, and none for an empty table. A round moves each centroid to the
    floor of its vectors' mean; one without vectors stays. Repeated rows all
    count; a row without an id gets a cluster, but starts none. ``pivots``
    changes the speed only: more of them cost more for each vector and leave
    fewer centroids to compare. The driver holds the centroids, their sums and
    the vectors that pivots are chosen from.
    """
    spark = frame.sparkSession
    kept = quantized(frame, "embedding", {"vec_id": "long"}, dims, scale)
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.where("vec_id is not null").orderBy(rank, "vec_id", "vector").limit(max(clusters, 2 * pivots)).collect()
    sample = np.array([np.frombuffer(r.vector, "<i4") for r in first], np.int64).reshape(-1, dims)
    centroids = sample[:clusters]
    if not len(centroids):
        return Clustering(spark.createDataFrame([], "vec_id long, cluster int, distance long"), centroids)
    simplex = Simplex(sample, pivots)
    corners = len(simplex.pivots)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.apexes(unpack(batch.column("vector"), "<i4", dims).astype(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, pack(apexes.astype("<f4"))], ["vec_id", "vector", "apex"])

    path = new_run_dir(spark, "vector-clusters")
    kept.mapInArrow(place, "vec_id long, vector binary, apex binary").write.parquet(f"{path}/vectors")
    stored = spark.read.parquet(f"{path}/vectors")

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = unpack(batch.column("vector"), "<i4", dims).astype(np.int64)
        return vectors, *nearest(vectors, unpack(batch.column("apex"), "<f4", corners).astype(np.float64), centroids, simplex)

    for _ in range(rounds):

        def add_up(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
            for batch in batches:
                vectors, number, _ = assigned(batch, centroids)
                np.add.at(sums, number, vectors)
                counts += np.bincount(number, minlength=len(centroids))
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at]), pa.array(list(sums[at]), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

        parts = stored.select("vector", "apex").mapInArrow(add_up, "cluster long, n long, sums array<long>")
        totals = parts.groupBy("cluster").agg(F.sum("n"), *(F.sum(F.col("sums")[i]) for i in range(dims))).collect()
        centroids = centroids.copy()
        for number, count, *sums in totals:
            centroids[number] = [total // count for total in sums]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, number, far = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(number), pa.array(far)], ["vec_id", "cluster", "distance"])

    stored.mapInArrow(label, "vec_id long, cluster int, distance long").write.parquet(f"{path}/members")
    return Clustering(spark.read.parquet(f"{path}/members"), centroids)


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete vector of the table ``embeddings`` with its cluster, and how tight that and all clusters are."""
    found = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    digests = [(k, sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(found.centroids.tolist())]
    inertia = {r.cluster: r.inertia for r in found.members.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(k, inertia[k], sum(inertia.values()), digest) for k, digest in digests if k in inertia]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.members.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
