"""Clustering of integer vectors around centroids, with bounds kept in heaps."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonetide.shared import job_dir

#: Added to every drift, so that rounding never hides an expired gap.
SLACK = 1e-3

_BLOCK = (
    "ids array<id>, width int, points binary, cluster binary, "
    "heaps array<struct<gap: array<double>, row: array<int>>>, sums array<bigint>"
)


def largest_component(size: int) -> int:
    """Components up to this give distances that doubles hold exactly."""
    return int((2**50 / size) ** 0.5)


def grid_vectors(vectors: DataFrame, id_col: str, vector_col: str, size: int, scale: int) -> DataFrame:
    """``id`` and ``v``: vectors of ``size`` sound components x as floor(scale * x)."""
    v = F.col("v")
    most = float(largest_component(size))
    sound = (F.size(v) == size) & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (
        vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        .where(sound)
        .select("id", F.transform("v", lambda x: F.floor(F.greatest(F.lit(-most), F.least(F.lit(most), x * scale)))).alias("v"))
    )


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors with the smallest hashes of seed and id."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    rows = vectors.select(draw.alias("draw"), "v").orderBy("draw", "v").limit(k).collect()
    return np.array([r.v for r in rows], dtype=np.int64)


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, exact: all values are whole and below 2^53."""
    p, c = points.astype(float), centroids.astype(float)
    return (p * p).sum(1)[:, None] - 2 * (p @ c.T) + (c * c).sum(1)


class Block:
    """Vectors of one task.  Each cluster has a heap of its vectors' gaps, by which
    the second nearest centroid was farther than the nearest when both were last
    measured.  A gap is stored with the drift that its cluster had then, so the
    heap's order stays right while centroids move."""

    def __init__(self, points: np.ndarray, k: int):
        self.points = points
        self.cluster = np.full(len(points), -1, dtype=np.int32)
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in range(k)]
        self.sums = np.zeros((k, points.shape[1] + 2), dtype=np.int64)  # components, vectors, distances

    def assign(self, centroids: np.ndarray, drift: np.ndarray) -> None:
        """Measure anew what has no cluster yet and every vector whose gap the
        cluster's ``drift`` has used up; all others stay where they are."""
        expired = np.flatnonzero(self.cluster < 0).tolist()
        for heap, moved in zip(self.heaps, drift.tolist()):
            while heap and heap[0][0] <= moved:
                expired.append(heappop(heap)[1])
        if not expired:
            return
        rows = np.array(expired)
        squared = distances(self.points[rows], centroids)
        nearest = squared.argmin(axis=1)  # the smaller number among equals
        at = np.arange(len(rows))
        best = np.sqrt(squared[at, nearest])
        squared[at, nearest] = np.inf
        gap = np.sqrt(squared.min(axis=1)) - best + drift[nearest]
        first = self.cluster[rows] < 0
        changed = self.cluster[rows] != nearest
        counted = np.hstack([self.points[rows], np.ones((len(rows), 1), np.int64)]).astype(np.int64)
        left = changed & ~first
        np.subtract.at(self.sums[:, :-1], self.cluster[rows[left]], counted[left])
        np.add.at(self.sums[:, :-1], nearest[changed], counted[changed])
        self.cluster[rows] = nearest
        for c, g, row in zip(nearest.tolist(), gap.tolist(), expired):
            if first.all():
                self.heaps[c].append((g, row))
            else:
                heappush(self.heaps[c], (g, row))
        if first.all():
            for heap in self.heaps:
                heapify(heap)

    def measure(self, centroids: np.ndarray) -> np.ndarray:
        """Squared distance of each vector to its own centroid; also summed."""
        apart = self.points.astype(np.int64) - centroids[self.cluster]
        own = (apart * apart).sum(axis=1)
        self.sums[:, -1] = 0
        np.add.at(self.sums[:, -1], self.cluster, own)
        return own


def _load(row: pa.RecordBatch, k: int, size: int) -> Block:
    width, points = (row.column(c)[0].as_py() for c in ("width", "points"))
    block = Block(np.frombuffer(points, dtype=f"i{width}").reshape(-1, size), k)
    if "heaps" in row.schema.names:
        block.cluster = np.frombuffer(row.column("cluster")[0].as_py(), dtype=np.int32).copy()
        block.heaps = [list(zip(h["gap"], h["row"])) for h in row.column("heaps")[0].as_py()]
        block.sums = np.array(row.column("sums")[0].as_py(), dtype=np.int64).reshape(k, -1)
    return block


def _blocks(vectors: DataFrame, kind: str, size: int) -> DataFrame:
    """One row per Arrow batch of vectors, components in the fewest bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            width = next(w for w in (1, 2, 4, 8) if np.abs(points).max(initial=0) < 1 << (8 * w - 1))
            ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0))
            columns = [ids, pa.array([width], pa.int32()), pa.array([points.astype(f"i{width}").tobytes()])]
            yield pa.RecordBatch.from_arrays(columns, names=["ids", "width", "points"])

    return vectors.mapInArrow(run, f"ids array<{kind}>, width int, points binary")


def _assigned(blocks: DataFrame, schema: str, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """``blocks`` after another assignment to ``centroids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = _load(batch.slice(i, 1), *centroids.shape)
                block.assign(centroids, drift)
                block.measure(centroids)
                heaps = [{"gap": [g for g, _ in h], "row": [r for _, r in h]} for h in block.heaps]
                kept = {n: batch.column(n).slice(i, 1) for n in ("ids", "width", "points")}
                heap = pa.struct([("gap", pa.list_(pa.float64())), ("row", pa.list_(pa.int32()))])
                yield pa.RecordBatch.from_pydict(
                    kept
                    | {
                        "cluster": pa.array([block.cluster.tobytes()]),
                        "heaps": pa.array([heaps], pa.list_(heap)),
                        "sums": pa.array([block.sums.ravel()]),
                    }
                )

    return blocks.mapInArrow(run, schema)


def _totals(blocks: DataFrame, k: int) -> np.ndarray:
    """The sums of all blocks, as Python numbers of any size: a row per cluster."""
    found = blocks.select(F.posexplode("sums").alias("at", "n")).groupBy("at").agg(F.sum(F.col("n").cast("decimal(20,0)")).alias("n"))
    rows = sorted((r["at"], int(r["n"])) for r in found.collect())
    return np.array([n for _, n in rows], dtype=object).reshape(k, -1)


def cluster_vectors(
    vectors: DataFrame,
    k: int = 16,
    rounds: int = 3,
    size: int = 64,
    scale: int = 64,
    seed: int = 1,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster vectors around ``k`` centroids in ``rounds`` rounds of k-means.

    A component x becomes the whole number floor(``scale`` * x), so every sum is
    exact and reruns agree.  The first centroids are the vectors with the smallest
    hash of ``seed`` and id.  A round assigns each vector to its nearest centroid
    (the smaller number among equals) and moves each centroid to the floor of its
    vectors' mean; one without vectors stays.  In the end vectors are assigned once
    more.  Returns per vector: the id, ``cluster``, ``distance`` (squared),
    ``cluster_inertia``, ``inertia`` (distances summed over the cluster and over
    all; null beyond 64 bits) and ``centroid`` (the components).

    Vectors are packed into blocks where they lie and never shuffled.  A round reads
    the blocks, measures only vectors whose gap has run out, and writes them back;
    of each block only its sums per cluster are added up, ``k`` small rows in all.

    Vectors that are null, of another length than ``size`` or hold null or
    non-finite components are left out.  Components are taken at most as large as
    ``largest_component(size)`` on the grid.  Rows that share an id or lack one are
    vectors of their own.  With fewer than ``k`` vectors there are fewer centroids.
    Other columns are dropped.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[id_col].dataType.simpleString()
    grid = grid_vectors(vectors, id_col, vector_col, size, scale)
    centroids = first_centroids(grid, k, seed)
    k = len(centroids)
    result = f"`{id_col}` {kind}, cluster int, distance bigint"
    ends = "cluster_inertia bigint, inertia bigint, centroid array<bigint>"
    if not k:
        return spark.createDataFrame([], f"{result}, {ends}")
    path = job_dir(spark, "clusters")
    drift = np.zeros(k)
    blocks = _blocks(grid, kind, size)
    for i in range(rounds + 1):
        _assigned(blocks, _BLOCK.replace("id>", f"{kind}>", 1), centroids, drift).write.parquet(f"{path}/{i}")
        blocks = spark.read.parquet(f"{path}/{i}")
        totals = _totals(blocks, k)
        if i == rounds:
            break
        means = [[s // n for s in row[:size]] if (n := row[size]) else old for row, old in zip(totals.tolist(), centroids.tolist())]
        moved = np.array(means, dtype=np.int64)
        step = np.sqrt(((moved - centroids).astype(float) ** 2).sum(axis=1))
        others = np.array([np.delete(step, c).max(initial=0.0) for c in range(k)])
        drift = drift + step + others + SLACK
        centroids = moved

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = _load(batch.slice(i, 1), k, size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids").slice(i, 1).flatten(), pa.array(block.cluster), pa.array(block.measure(centroids))],
                    names=[id_col, "cluster", "distance"],
                )

    inertia = [int(n) for n in totals[:, -1]]
    return blocks.mapInArrow(run, result).select(
        "*",
        _of_cluster([_long(n) for n in inertia], "bigint").alias("cluster_inertia"),
        F.lit(_long(sum(inertia))).cast("bigint").alias("inertia"),
        _of_cluster(centroids.tolist(), "array<bigint>").alias("centroid"),
    )


def _long(n: int) -> int | None:
    return n if n < 1 << 63 else None


def _of_cluster(values: list, kind: str) -> Column:
    """The value that belongs to the row's cluster."""
    return F.get(F.array(*[(F.array(*map(F.lit, v)) if isinstance(v, list) else F.lit(v)).cast(kind) for v in values]), "cluster")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in 16 clusters."""
    found = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
