"""Exact k-means over quantised vectors, with a search for the nearest centroid that skips most of them.

Every vector keeps its nearest and second-nearest centroid and two bounds: how far the nearest is at most, and how far
any other is at least. After the centroids have moved, most vectors can stay where they are by these bounds alone. For
the others, the scan starts from the closer of the two remembered centroids and goes through that one's neighbours in
order of distance. It ends where no further neighbour can come second, and that ball shrinks with every closer centroid
found. Bounds are rounded outwards, and what they leave over is compared in integers, so the result is exactly that of
comparing each vector with every centroid.

Edge cases: vectors that are null, of another length, or with null or non-finite components are left out, as are those
with a quantised component beyond ``LARGEST``, whose squared distances would not fit into 64 bits. Repeated ids are
clustered row by row. With fewer vectors than clusters there are as many clusters as vectors. An empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from jobsift.llm.common import read_corpus, stored

CLUSTERS = 16
ROUNDS = 3
COMPONENTS = 64
# Components are multiplied by this and rounded down.
SCALE = 64
SEED = 1
LARGEST = 1 << 27
# Bounds are widened by this share, far more than the rounding errors of their sums.
SLACK = 1e-9

STATE = ("cluster", "second", "upper", "lower")


def quantised(vectors: DataFrame, id_col: str, vector_col: str, components: int, scale: int) -> DataFrame:
    """``id`` and the integer ``vector`` of every row that can be clustered."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / scale)
    rows = rows.where((F.size("vector") == components) & F.forall("vector", usable))
    return rows.select("id", F.transform("vector", lambda x: F.floor(x * scale).cast("int")).alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose hashed ids come first; as many as there are clusters."""
    code = F.sha2(F.concat_ws(":", F.lit(seed).cast("string"), F.col("id").cast("string")), 256)
    rows = vectors.orderBy(code, "vector").limit(clusters).select("vector").collect()
    return np.array([row["vector"] for row in rows], np.int64)


class Shallot:
    """Finds the nearest centroid of many vectors at once, given what is known about each from the round before."""

    def __init__(self, centroids: np.ndarray, moved: np.ndarray):
        self.centroids = centroids
        self.moved = moved
        gaps = np.sqrt(np.stack([((centroids - one) ** 2).sum(1) for one in centroids]).astype(float))
        # Neighbours of every centroid, nearest first; the centroid itself is left out.
        np.fill_diagonal(gaps, -1)
        self.neighbours = gaps.argsort(1)[:, 1:]
        self.gaps = np.take_along_axis(gaps, self.neighbours, 1)
        # How far any centroid but this one has moved.
        others = np.sort(moved)
        self.others_moved = np.where(moved == others[-1], others[-2] if len(others) > 1 else 0.0, others[-1])

    def squares(self, vectors: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        steps = vectors - self.centroids[numbers]
        return np.einsum("ij,ij->i", steps, steps)

    def settled(self, cluster: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Whether the bounds alone show that no other centroid is as near."""
        half_gap = self.gaps[cluster, 0] / 2 if self.gaps.shape[1] else np.full(len(cluster), np.inf)
        return upper * (1 + SLACK) < np.maximum(lower, half_gap) * (1 - SLACK)

    def assign(
        self, vectors: np.ndarray, cluster: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """New ``cluster, second, upper, lower`` of each vector."""
        lower = np.maximum(lower - self.others_moved[cluster], 0)
        upper = upper + self.moved[cluster]
        left = np.flatnonzero(~self.settled(cluster, upper, lower))
        # A loose upper bound is replaced by the distance itself before anything is scanned.
        own = self.squares(vectors[left], cluster[left])
        upper[left] = np.sqrt(own)
        still = ~self.settled(cluster[left], upper[left], lower[left])
        left, own = left[still], own[still]
        if len(left) and self.gaps.shape[1]:
            cluster[left], nearest, second[left], next_one = self.scan(vectors[left], cluster[left], own, second[left])
            upper[left], lower[left] = np.sqrt(nearest), np.sqrt(next_one)
        return cluster, second, upper, lower

    def scan(self, vectors: np.ndarray, best: np.ndarray, best_square: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
        """Nearest and second-nearest centroid with their squared distances; equally near ones by number."""
        second_square = self.squares(vectors, second)
        swap = (second_square < best_square) | ((second_square == best_square) & (second < best))
        best, second = np.where(swap, second, best), np.where(swap, best, second)
        best_square, second_square = np.where(swap, second_square, best_square), np.where(swap, best_square, second_square)
        start, reach = best.copy(), np.sqrt(best_square)
        first_second = second.copy()
        rows = np.arange(len(vectors))
        for step in range(self.gaps.shape[1]):
            # Any centroid that may still come second lies in this ball around the start.
            ball = (reach[rows] + np.sqrt(second_square[rows])) * (1 + SLACK)
            rows = rows[self.gaps[start[rows], step] * (1 - SLACK) <= ball]
            if not len(rows):
                break
            number = self.neighbours[start[rows], step]
            fresh = number != first_second[rows]
            at, number = rows[fresh], number[fresh]
            square = self.squares(vectors[at], number)
            nearest = (square < best_square[at]) | ((square == best_square[at]) & (number < best[at]))
            next_one = ~nearest & (square < second_square[at])
            up = at[nearest]
            second[up], second_square[up] = best[up], best_square[up]
            best[up], best_square[up] = number[nearest], square[nearest]
            second[at[next_one]], second_square[at[next_one]] = number[next_one], square[next_one]
        return best, best_square, second, second_square


def assigned(rows: DataFrame, centroids: np.ndarray, moved: np.ndarray, measured: bool = False) -> DataFrame:
    """``rows`` (``id``, ``vector`` and the state) with every vector at its nearest centroid, and its squared ``distance`` if asked."""
    fields = T.StructType([*rows.schema.fields, *([T.StructField("distance", T.LongType())] if measured else [])])
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Shallot(centroids, moved)
        for batch in batches:
            if batch.num_rows:
                vectors = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)
                found = search.assign(vectors, *[batch.column(name).to_numpy().copy() for name in STATE])
                found += (search.squares(vectors, found[0]),) if measured else ()
                columns = [pa.array(values, field.type) for values, field in zip(found, list(arrow)[2:], strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], schema=arrow)

    return rows.mapInArrow(run, fields)


def moved_centroids(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays. Only sums leave the cluster."""
    sums = [F.sum(F.col("vector")[i]).alias(str(i)) for i in range(centroids.shape[1])]
    out = centroids.copy()
    for row in rows.groupBy("cluster").agg(F.count("cluster").alias("count"), F.array(*sums).alias("sums")).collect():
        out[row["cluster"]] = [total // row["count"] for total in row["sums"]]
    return out


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    components: int = COMPONENTS,
    scale: int = SCALE,
    seed: int = SEED,
) -> tuple[DataFrame, np.ndarray]:
    """``id``, ``vector`` (quantised), ``cluster`` and squared ``distance`` of every vector, and the final centroids.

    ``clusters`` bounds what the driver and each task hold: the centroids and the distances between them.
    """
    rows = stored(quantised(vectors, id_col, vector_col, components, scale), "quantised")
    centroids = first_centroids(rows, clusters, seed)
    if not len(centroids):
        return rows.select("id", "vector", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), centroids
    # Nothing is known yet: the first two centroids are remembered, with bounds that settle nothing.
    unknown = {"cluster": F.lit(0), "second": F.lit(min(1, len(centroids) - 1)), "upper": F.lit(float("inf")), "lower": F.lit(0.0)}
    state, moved = rows.withColumns(unknown), np.zeros(len(centroids))
    for _ in range(rounds):
        state = stored(assigned(state, centroids, moved), "clusters")
        after = moved_centroids(state, centroids)
        moved = np.sqrt(((after - centroids) ** 2).sum(1)) * (1 + SLACK)
        centroids = after
    return stored(assigned(state, centroids, moved, measured=True), "clusters").select("id", "vector", "cluster", "distance"), centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding, with the inertia of its cluster and of all, and a digest of its centroid."""
    found, centroids = cluster_vectors(read_corpus(spark, tables_dir, "embeddings"))
    inertia = {row["cluster"]: row["total"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    table = [(number, inertia.get(number, 0), sum(inertia.values()), digest) for number, digest in enumerate(digests)]
    clusters = spark.createDataFrame(table, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    joined = found.join(F.broadcast(clusters), "cluster")  # one row per cluster
    return joined.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
