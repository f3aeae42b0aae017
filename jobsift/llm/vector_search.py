"""Nearest neighbours by largest inner product, over balanced posting lists.

Vectors are dealt to the lists of their nearest centroids. A query first searches the list it lies in. Its neighbours there
are a bound for the rest: by the distance of a list's farthest vector from its centroid, most lists cannot hold anything
nearer and are left out, the others are searched. So no neighbour is missed, however the vectors lie. Where they have no
groups at all, this means that most lists are searched; that is done block by block, as products of matrices.

Long lists are cut into blocks, so no task holds a whole list.

Equal vectors are searched once: only the smallest ids among them can be among the nearest.

Edge cases: vectors that are null, zero or hold null or non-finite components take no part, nor do vectors of another
length than most. Rows that repeat both id and vector count once. With fewer candidates than asked for, all are returned.
An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.llm.common import read_corpus, stored

NEIGHBOURS = 20
# Vectors that centroids are fitted to.
SAMPLE = 20_000
# Fewest vectors aimed at per list. Lists grow with the root of the table, and so does their number.
LIST_SIZE = 4096
LISTS_TO_ROOT = 0.03
# Vectors of a list, or queries of a list, that one task handles, and queries whose products are held at once.
BLOCK = 32_768
QUERIES_AT_ONCE = 256
# Groups whose best products bound those of a block, and hits per neighbour from which a query is judged in double precision.
GROUPS = 256
CROWDED = 16


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T, 0)


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 12) -> np.ndarray:
    """Balanced k-means: centroids of crowded groups push vectors away in proportion to their size."""
    generator = np.random.default_rng(7)
    centroids = sample[generator.choice(len(sample), lists, replace=False)]
    burden = np.zeros(lists)
    for _ in range(rounds):
        distances = squared_distances(sample, centroids)
        nearest = (distances + burden * distances.mean()).argmin(1)
        sizes = np.bincount(nearest, minlength=lists)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
        burden += 0.05 * (sizes / max(sizes.mean(), 1) - 1)
    return centroids


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """One row per vector; all are equally long."""
    return vectors.combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def rough(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors in single precision, each divided by a number that leaves it no longer than 1, and these numbers."""
    sizes = np.abs(vectors).max(1) * vectors.shape[1] ** 0.5
    return (vectors / sizes[:, None]).astype(np.float32), sizes


def reaching(part: np.ndarray, candidates: np.ndarray, least: np.ndarray, count: int) -> np.ndarray:
    """Which candidates can be among the ``count`` best of each query and reach ``least``, judged in double precision."""
    products = part @ candidates.T
    # Products of a matrix may differ in the last bits with the place; scores are summed one way only.
    slack = 1e-12 * np.linalg.norm(part, axis=1) * np.linalg.norm(candidates, axis=1).max()
    if len(candidates) > count:
        least = np.maximum(least, np.partition(products, len(candidates) - count, axis=1)[:, len(candidates) - count])
    return products >= (least - slack)[:, None]


def best_in_block(queries: pa.Table, vectors: pa.Table, count: int) -> pa.Table:
    """For each query, the ``count`` best vectors that reach its ``bound``, as a list of negated scores and ids.

    Products in single precision leave out what cannot be among them, whatever their rounding; the rest is scored in double.
    """
    ids, candidates = vectors["id"].to_numpy(), matrix(vectors["vector"]) if len(vectors) else np.zeros((0, 1))
    asked, bounds = matrix(queries["vector"]) if len(queries) else np.zeros((0, 1)), queries["bound"].to_numpy()
    found = [(np.zeros(0, int), np.zeros(0), np.zeros(0, np.int64))]
    if len(ids) and len(asked):
        longest = np.abs(candidates).max() * candidates.shape[1] ** 0.5
        small, (light, sizes) = (candidates / longest).astype(np.float32), rough(asked)
        slack = (candidates.shape[1] + 8) * 2.0**-23
        width = len(ids) // GROUPS
    for at in range(0, len(asked) if len(ids) else 0, QUERIES_AT_ONCE):
        part, least = asked[at : at + QUERIES_AT_ONCE], bounds[at : at + QUERIES_AT_ONCE]
        products = light[at : at + QUERIES_AT_ONCE] @ small.T
        level = least / sizes[at : at + QUERIES_AT_ONCE] / longest - slack
        if width and count <= GROUPS:
            # Each group's best is one vector, so at least ``count`` vectors reach the ``count``-th of them.
            peaks = products[:, : width * GROUPS].reshape(len(part), width, GROUPS).max(1)
            level = np.maximum(level, np.partition(peaks, GROUPS - count, axis=1)[:, GROUPS - count] - 2 * slack)
        reached = products >= level.astype(np.float32)[:, None]
        crowded = np.flatnonzero(np.count_nonzero(reached, axis=1) > CROWDED * count)
        if len(crowded):
            reached[crowded] = reaching(part[crowded], candidates, least[crowded], count)
        query, place = np.divmod(np.flatnonzero(reached), len(ids))
        scores = (candidates[place] * part[query]).sum(1)
        query, place, scores = (x[scores >= least[query]] for x in (query, place, scores))
        order = np.lexsort((ids[place], -scores, query))
        query, place, scores = query[order], place[order], scores[order]
        kept = np.arange(len(query)) - np.searchsorted(query, query) < count
        found.append((query[kept] + at, scores[kept], ids[place[kept]]))
    query, scores, hits = map(np.concatenate, zip(*found, strict=True))
    starts = np.searchsorted(query, np.arange(len(asked) + 1)).astype(np.int32)
    best = pa.StructArray.from_arrays([pa.array(-scores), pa.array(hits)], ["minus", "id"])
    table = pa.table({"query": queries["id"], "best": pa.ListArray.from_arrays(pa.array(starts), best)})
    return table.filter(pa.array(np.diff(starts) > 0))


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of rows that can be searched."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite & F.exists("vector", lambda x: x != 0))
    length = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    return rows.where(F.size("vector") == F.lit(length or 0))


def nearest_neighbours(
    vectors: DataFrame, is_query: str, id_col: str = "vec_id", vector_col: str = "embedding", neighbours: int = NEIGHBOURS
) -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``score`` of the nearest vectors of each query other than itself.

    ``is_query`` is a condition on ``id`` that chooses the queries; all vectors are candidates.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, id_col, vector_col).distinct()
    # Equal vectors meet by a hash first, as sorting whole vectors takes long.
    rows = rows.withColumn("hash", F.xxhash64("vector"))
    firsts = rows.groupBy("hash", "vector").agg(F.min("id").alias("first"))
    rows = stored(rows.join(firsts, ["hash", "vector"]).select("id", "first", "vector"), "vectors")
    equal = Window.partitionBy("first").orderBy("id")
    candidates = rows.withColumn("place", F.row_number().over(equal)).where(F.col("place") <= neighbours + 1)
    distinct = rows.where("id = first")

    # A bounded sample fits the centroids; every vector is indexed.
    sampled = distinct.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toPandas()["vector"]
    if not len(sampled):
        return spark.createDataFrame([], "query_id bigint, rank int, id bigint, score double")
    sample = np.stack(sampled).astype(np.float64)
    total = distinct.count()
    lists = int(np.clip(min(total // LIST_SIZE, LISTS_TO_ROOT * total**0.5), 1, len(sample)))
    centroids = fit_centroids(sample, lists)

    @F.pandas_udf("list int, gap double")
    def posting_list(block: pd.Series) -> pd.DataFrame:
        vectors = np.stack(block).astype(np.float64)
        nearest = squared_distances(vectors, centroids).argmin(1)
        return pd.DataFrame({"list": nearest, "gap": np.linalg.norm(vectors - centroids[nearest], axis=1)})

    postings = stored(candidates.select("id", "first", "vector", posting_list("vector").alias("in")).select("id", "first", "vector", "in.*"), "postings")
    gaps = np.full(lists, -np.inf)  # an empty list is out of reach
    for row in postings.groupBy("list").agg(F.max("gap").alias("gap")).collect():
        gaps[row["list"]] = row["gap"]

    @F.pandas_udf("array<int>")
    def lists_in_reach(block: pd.Series, home: pd.Series, bound: pd.Series) -> pd.Series:
        asked = np.stack(block).astype(np.float64)
        lengths = np.linalg.norm(asked, axis=1)[:, None]
        most = asked @ centroids.T + lengths * gaps
        reached = most >= bound.to_numpy()[:, None] - 1e-9 * lengths * (np.linalg.norm(centroids, axis=1) + np.maximum(gaps, 0))
        reached[np.arange(len(asked)), home] = False
        return pd.Series([np.flatnonzero(row) for row in reached])

    def searched(asked: DataFrame) -> DataFrame:
        """Best vectors for each ``id`` in the ``list`` that it asks; long lists and popular ones are cut, and each part of one meets each part of the other."""
        parts = lambda table, name: table.groupBy("list").agg(F.ceil(F.count("id") / BLOCK).cast("int").alias(name))
        counts = F.broadcast(parts(postings, "blocks").join(parts(asked, "turns"), "list"))  # a row per list
        each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
        part = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
        left = asked.join(counts, "list").select("list", each("blocks").alias("block"), part("turns").alias("turn"), "id", "vector", "bound")
        right = postings.join(counts, "list").select("list", part("blocks").alias("block"), each("turns").alias("turn"), "id", "vector")
        keys = ["list", "block", "turn"]
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
            lambda a, b: best_in_block(a, b, neighbours + 1), "query bigint, best array<struct<minus: double, id: bigint>>"
        )

    queries = rows.where(is_query).select("id", "first")

    def merged(found: DataFrame, key: str) -> DataFrame:
        """The best hits of each ``key``; the same hit counts once."""
        hits = found.groupBy(F.col("query").alias(key)).agg(F.sort_array(F.flatten(F.collect_list("best"))).alias("hits"))
        new = F.filter("hits", lambda hit, place: (place == 0) | (hit != F.get("hits", place - 1)))
        return hits.select(key, F.slice(new, 1, neighbours + 1).alias("best"))

    asked = postings.where("id = first").join(queries.select("first").distinct(), "first", "left_semi")
    asked = stored(asked.select("id", "vector", "list"), "queries")
    near = stored(merged(searched(asked.withColumn("bound", F.lit(float("-inf")))), "query"), "near")
    bound = F.when(F.size("best") > neighbours, -F.col("best")[neighbours]["minus"]).otherwise(float("-inf"))
    bounded = asked.join(near.select(F.col("query").alias("id"), bound.alias("bound")), "id")
    others = stored(bounded.select("id", "vector", "bound", F.explode(lists_in_reach("vector", "list", "bound")).alias("list")), "searches")
    best = merged(near.unionByName(searched(others)), "first")
    own = queries.join(best, "first").select(F.col("id").alias("query_id"), "best")
    others = own.select("query_id", F.slice(F.filter("best", lambda hit: hit["id"] != F.col("query_id")), 1, neighbours).alias("best"))
    return others.select("query_id", F.posexplode("best").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "hit.id", (-F.col("hit.minus")).alias("score")
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding, by id."""
    found = nearest_neighbours(read_corpus(spark, tables_dir, "embeddings"), "id % 20 = 0")
    return found.withColumnRenamed("id", "vec_id")
