"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.sources.writers import shared_dir, write_snapshot


def summed(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """Sum of ``part``, an array of one length, over all Arrow batches of ``rows``; empty without rows. Tasks add up their own batches first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        added = None
        for batch in batches:
            if batch.num_rows:
                added = part(batch) if added is None else added + part(batch)
        if added is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(added))), pa.array(added.astype(float))], ["place", "value"])

    sums = rows.mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    return sums.sort_values("place")["value"].to_numpy()


def top_ranked(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """First ``k`` rows by ``order`` with a 1-based position column in front.

    The limit runs first (a partial top-k per task, then one small merge), so the
    global window that numbers the rows sees at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    numbered = top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(rank_name, *[c for c in df.columns])


def top_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """First ``k`` rows per group by ``order``, numbered from 1.

    Spark adds a partial per-task limit before the shuffle for this pattern, so
    a group with billions of rows ships at most ``k`` rows from each task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= k)


def running_totals_desc(df: DataFrame, partition: list[str], order: str, values: list[str], buckets: int = 512) -> DataFrame:
    """Add ``cum_<v>``, the sum of ``v`` over rows of the partition with ``order`` >= this row's, and ``total_<v>``.

    ``df`` has one row per distinct ``(partition, order)``. A single window over a partition would put every distinct value
    in one task. Instead, approximate quantiles cut each partition into ``buckets`` ordered buckets of about equal size,
    however crowded the values lie; bucket totals (a bounded table) get their running sums, and rows add the running sum
    inside their own bucket. The result is exact. Rows are stored with their bucket, since quantiles may differ when
    they are computed again. A null ``order`` comes last.
    """
    spark = df.sparkSession
    points = [i / buckets for i in range(1, buckets)]
    edges = df.groupBy(*partition).agg(F.percentile_approx(order, points, 20 * buckets).alias("_edges"))
    below = F.size(F.filter("_edges", lambda edge: edge < F.col(order)))
    keyed = df.join(edges, partition).withColumn("_bucket", below).drop("_edges")
    keyed = spark.read.parquet(write_snapshot(keyed, os.path.join(shared_dir(spark), "running_totals")))
    bucket_totals = keyed.groupBy(*partition, "_bucket").agg(*[F.sum(v).alias(f"_bt_{v}") for v in values])
    whole = Window.partitionBy(*partition)
    higher = whole.orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_totals.select(
        *partition,
        "_bucket",
        *[F.coalesce(F.sum(f"_bt_{v}").over(higher), F.lit(0)).alias(f"_off_{v}") for v in values],
        *[F.sum(f"_bt_{v}").over(whole).alias(f"total_{v}") for v in values],
    )
    inside = Window.partitionBy(*partition, "_bucket").orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    within = keyed.select("*", *[F.sum(v).over(inside).alias(f"_in_{v}") for v in values])
    out = within.join(offsets, [*partition, "_bucket"])
    cumulated = [(F.col(f"_off_{v}") + F.col(f"_in_{v}")).alias(f"cum_{v}") for v in values]
    return out.select(*df.columns, *cumulated, *[f"total_{v}" for v in values])
