"""Hard negatives: for each anchor and positive, rows of other labels that score a little lower.

Scores are inner products of whole-number vectors. Each vector is stored with
the mean and deviation of its segments. Over a segment, the product of two
vectors lies within the product of their means plus or minus that of their
deviations (times the segment's length); these sums bound a score. Pairs whose
bounds rule them out are dropped level by level, from few long segments to many
short ones, and only the rest is scored exactly.

Real vectors vary mostly in a few directions. A rotation, which leaves products
as they are, turns those directions into the means of the long segments, so
that the first levels tell most.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthmeter.llm.whole_vectors import exact_products, quantized, unpack
from hearthmeter.session import new_run_dir

#: Numbers of segments of a vector at each level.
LEVELS = (4, 16)
#: Relative error allowed for in the bounds.
SLACK = 1e-9
#: Pairs are computed as whole matrices while more than this share of them is open.
DENSE = 1 / 16
#: Anchors and rows compared at a time.
ANCHORS, ROWS = 512, 2048

LOWEST, LAST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def steps(size: int) -> np.ndarray:
    """Orthonormal steps (Haar functions), from the constant to the shortest; ``size`` is a power of two."""
    if size == 1:
        return np.ones((1, 1))
    return np.vstack([np.kron(steps(size // 2), [1, 1]), np.kron(np.eye(size // 2), [1, -1])]) / np.sqrt(2)


def fit_rotation(sample: np.ndarray) -> np.ndarray:
    """An orthonormal matrix that moves the widest directions of a sample into the means of long segments."""
    size = 1 << max(sample.shape[1] - 1, 0).bit_length()
    _, axes = np.linalg.eigh(sample.T.astype(np.float64) @ sample)
    return axes[:, ::-1] @ steps(size)[: sample.shape[1]]


@dataclass
class Summary:
    """For each level, means and deviations of segments, scaled so that their products are sums over a segment."""

    means: list[np.ndarray]
    deviations: list[np.ndarray]

    @classmethod
    def of(cls, vectors: np.ndarray, rotation: np.ndarray) -> Summary:
        turned = vectors @ rotation
        parts = [turned.reshape(len(turned), min(n, turned.shape[1]), -1) for n in LEVELS]
        return cls([p.mean(2) * np.sqrt(p.shape[2]) for p in parts], [p.std(2) * np.sqrt(p.shape[2]) for p in parts])

    def part(self, at: slice) -> Summary:
        return Summary([m[at] for m in self.means], [d[at] for d in self.deviations])


def products(a: np.ndarray, b: np.ndarray, open_: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``a`` and ``b``, at least where ``open_`` is set."""
    if open_.mean() > DENSE:
        return a @ b.T
    i, j = np.nonzero(open_)
    out = np.zeros(open_.shape, a.dtype)
    out[i, j] = np.einsum("ij,ij->i", a[i], b[j])
    return out


class BestRows:
    """For each anchor and each of its score ranges, the first ``size`` rows by score (highest first), then id."""

    def __init__(self, low: np.ndarray, high: np.ndarray, size: int):
        self.low, self.high, self.size = low, high, size
        self.score = np.full((*low.shape, size), LOWEST)
        self.id = np.full((*low.shape, size), LAST)

    def floor(self, at: slice) -> np.ndarray:
        """Rows that score lower than this can't enter any range of the anchor."""
        return np.maximum(self.low[at], self.score[at, :, -1]).min(1)

    def offer(self, first: int, anchor: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        """Rows ``ids`` with their ``score`` for the anchors ``first + anchor``."""
        anchor = anchor + first
        for k in range(self.low.shape[1]):
            worst, last = self.score[anchor, k, -1], self.id[anchor, k, -1]
            fits = (score >= self.low[anchor, k]) & (score <= self.high[anchor, k]) & ((score > worst) | (score == worst) & (ids < last))
            changed = np.unique(anchor[fits])
            if not len(changed):
                continue
            owner = np.concatenate([np.repeat(changed, self.size), anchor[fits]])
            scores = np.concatenate([self.score[changed, k].ravel(), score[fits]])
            names = np.concatenate([self.id[changed, k].ravel(), ids[fits]])
            order = np.lexsort([names, ~scores, owner])
            start = np.searchsorted(owner[order], changed)
            kept = order[start[:, None] + np.arange(self.size)]
            self.score[changed, k], self.id[changed, k] = scores[kept], names[kept]


def search(
    rows: DataFrame, anchors: pa.Table, low: np.ndarray, high: np.ndarray, size: int, same_label: bool, rotation: np.ndarray
) -> DataFrame:
    """The best rows for each anchor and score range: (anchor, range, id, score, rank), by position in ``anchors``.

    ``rows`` and ``anchors`` have id, label and vector; ``low`` and ``high``
    have a line for each anchor. Each task keeps its own best rows, and Spark
    picks among those.
    """
    spark = rows.sparkSession
    dims = len(rotation)
    sent = spark.sparkContext.broadcast((
        anchors["id"].to_numpy(), anchors["label"].to_numpy(), unpack(anchors["vector"], "<i4", dims), low, high))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, labels, vectors, low, high = sent.value
        summary = Summary.of(vectors, rotation)
        best, step = BestRows(low, high, size), 64
        for batch in batches:
            start = 0
            while start < len(batch):
                # Short steps first: they find good scores that rule out most of what follows.
                part = batch.slice(start, step)
                start, step = start + step, min(2 * step, ROWS)
                ids, label = part.column("id").to_numpy(), part.column("label").to_numpy()
                found = unpack(part.column("vector"), "<i4", dims)
                kind = exact_products(vectors, found)
                bounds, found = Summary.of(found, rotation), found.astype(kind)
                for first in range(0, len(names), ANCHORS):
                    at = slice(first, first + ANCHORS)
                    floor, ceiling = best.floor(at)[:, None], high[at].max(1)[:, None]
                    left = ((labels[at, None] == label) == same_label) & (names[at, None] != ids)
                    mine = summary.part(at)
                    for m, d, other_m, other_d in zip(mine.means, mine.deviations, bounds.means, bounds.deviations, strict=True):
                        middle, width = products(m, other_m, left), products(d, other_d, left)
                        width += SLACK * (1 + np.abs(middle) + width)
                        left &= (middle + width >= floor) & (middle - width <= ceiling)
                    score = products(vectors[at].astype(kind), found, left)
                    i, j = np.nonzero(left & (score >= floor) & (score <= ceiling))
                    best.offer(first, i, ids[j], score[i, j].astype(np.int64))
        anchor, span, place = np.nonzero(best.id != LAST)
        columns = [anchor, span, best.id[anchor, span, place], best.score[anchor, span, place]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "range", "id", "score"])

    found = rows.mapInArrow(run, "anchor long, range long, id long, score long")
    order = Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def mine_negatives(
    frame: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
    dims: int = 64, scale: int = 256, block: int = 1 << 14, sample: int = 4096,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors that ``is_anchor`` selects.

    ``frame`` has vec_id, label (whole numbers) and embedding; components become
    floor(scale * x), and a score is the inner product with the anchor. An
    anchor's positives are the best ``positives`` other rows of its label. Each
    gets the best ``negatives`` rows of other labels that score from ``least``
    to ``most`` percent of the positive. Ties go to the smaller id; fewer rows
    are returned where fewer exist. Rows with a null id or label, or a vector
    that is null, of another length than ``dims`` or not finite throughout take
    no part. Repeated rows all count, but a row is never its own anchor's partner.

    Anchors are taken ``block`` at a time, against all rows; only a block's
    vectors and positives pass through the driver. ``sample`` rows fit the
    rotation, which changes the speed only.
    """
    spark, path = frame.sparkSession, new_run_dir(frame.sparkSession, "hard-negatives")
    named = frame.select(F.col("vec_id").alias("id"), "label", "embedding", F.expr(is_anchor).alias("anchor")).where("id is not null and label is not null")
    kept = quantized(named, "embedding", {"id": "long", "label": "long", "anchor": "boolean"}, dims, scale)
    kept.write.parquet(f"{path}/rows")
    stored = spark.read.parquet(f"{path}/rows")
    rows = stored.select("id", "label", "vector")
    blocks = -(-stored.where("anchor").count() // block)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not blocks:
        return spark.createDataFrame([], schema)
    dealt = stored.where("anchor").select("id", "label", "vector").repartition(blocks).withColumn("block", F.spark_partition_id())
    dealt.write.partitionBy("block").parquet(f"{path}/anchors")
    few = rows.limit(sample).toArrow()
    rotation = fit_rotation(unpack(few["vector"], "<i4", dims))
    for number in range(blocks):
        anchors = spark.read.parquet(f"{path}/anchors").where(F.col("block") == number).drop("block").toArrow().combine_chunks()
        names, n = anchors["id"].to_numpy(), len(anchors)
        near = search(rows, anchors, np.full((n, 1), LOWEST), np.full((n, 1), LAST), positives, True, rotation).toArrow()
        at, place = near["anchor"].to_numpy(), near["rank"].to_numpy() - 1
        partner, score = np.zeros((n, positives), np.int64), np.zeros((n, positives), np.int64)
        partner[at, place], score[at, place] = near["id"].to_numpy(), near["score"].to_numpy()
        # A range that holds nothing stands for a missing positive.
        low, high = np.full((n, positives), LAST), np.full((n, positives), LOWEST)
        low[at, place], high[at, place] = -(-least * score[at, place] // 100), most * score[at, place] // 100

        def name(batches: Iterator[pa.RecordBatch], names: np.ndarray = names, partner: np.ndarray = partner, score: np.ndarray = score) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                a, k = batch.column("anchor").to_numpy(), batch.column("range").to_numpy()
                columns = [pa.array(names[a]), pa.array(partner[a, k]), batch.column("rank"), batch.column("id"), pa.array(score[a, k]), batch.column("score")]
                yield pa.RecordBatch.from_arrays(columns, ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

        search(rows, anchors, low, high, negatives, False, rotation).mapInArrow(name, schema).write.parquet(f"{path}/found/block={number}")
    return spark.read.parquet(f"{path}/found").drop("block")


def mine_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every 50th vector of the table ``embeddings``; every 7th vector carries the next label, as noise."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_negatives(spark.read.parquet(f"{folder}/embeddings.parquet").withColumn("label", label), "vec_id % 50 = 0")
