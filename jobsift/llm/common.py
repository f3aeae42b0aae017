"""Helpers the corpus operators share: stored intermediate tables and Python functions over whole texts.

Every operator selects the columns it needs under names of its own, so documents may carry any other columns,
whatever they are called. A null text counts as an empty one unless an operator says otherwise.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from jobsift.sources.tables import table_path
from jobsift.sources.writers import new_run_id, shared_dir

# Texts handed to Python at once; bounds memory when a batch holds many long documents.
ROWS_AT_ONCE = 256


def read_corpus(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """A corpus table stored as ``<name>.parquet`` (file or folder) under ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, never a recomputation.
    """
    path = os.path.join(shared_dir(df.sparkSession), "corpus", f"{name}-{new_run_id()}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_once(spark: SparkSession, make: Callable[[], DataFrame], folder: str) -> DataFrame:
    """The table that an earlier run finished in ``folder``, or else that of ``make``, written there and read back.

    Each attempt has a folder of its own, so what a stopped run left behind is neither read nor removed.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    finished = path(folder).getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path(folder, "attempt-*/_SUCCESS"))
    if finished:
        return spark.read.parquet(finished[0].getPath().getParent().toString())
    attempt = os.path.join(folder, f"attempt-{new_run_id()}")
    make().write.parquet(attempt)
    return spark.read.parquet(attempt)


def map_texts(
    docs: DataFrame, id_col: str, text_col: str, schema: str, make: Callable[[], Callable[[list[str]], list[list]]]
) -> DataFrame:
    """Apply a Python function to every whole text; returns ``id`` and the columns of ``schema``.

    ``make`` runs once per task and returns the function, which takes a list of texts and gives one list of values
    per column. Texts reach it in slices of ``ROWS_AT_ONCE``.
    """
    fields = T.StructType([T.StructField("id", docs.schema[id_col].dataType), *T._parse_datatype_string(schema).fields])
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                columns = apply([text or "" for text in part.column(1).to_pylist()])
                arrays = [pa.array(values, field.type) for values, field in zip(columns, list(arrow)[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0).cast(arrow.field(0).type), *arrays], schema=arrow)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, fields)


def text_key(id_col: str, text_col: str) -> Column:
    """Key of a document: its id and a hash of its text, so that rows that repeat an id with another text stay apart."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"))
