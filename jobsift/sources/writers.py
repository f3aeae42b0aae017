"""Writing results: append-only runs and versioned snapshots.

Nothing here deletes data. A folder that must keep its name is swapped for a new one, and the earlier copy stays beside it. An "append" adds a new ``run=<id>`` folder under the
output folder; a "replace" writes a new ``version=<id>`` snapshot, and readers
take the newest one. Each write goes to a folder that does not exist yet, so a
failed or repeated attempt never clobbers finished output, and a rerun of the
same job leaves exactly one current version.
"""

from __future__ import annotations

import os
import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARED_DIR_CONF = "spark.checkpoint.dir"

# Local-mode sessions without a configured shared folder: application id -> folder.
_LOCAL_FALLBACK: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables (``spark.checkpoint.dir``).

    On a cluster the setting is required. A local-mode session without it (a
    laptop or a test) gets a fresh temporary folder, recorded in the session.
    """
    sc = spark.sparkContext
    value = sc.getConf().get(SHARED_DIR_CONF, None) or spark.conf.get(SHARED_DIR_CONF, None)
    if value:
        return value
    if not re.match(r"local(\[|$)", sc.master):
        raise RuntimeError(f"{SHARED_DIR_CONF} is not set; point it at a folder every executor can reach")
    key = sc.applicationId
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="jobsift-")
        sc.setCheckpointDir(os.path.join(_LOCAL_FALLBACK[key], "rdd"))
    return _LOCAL_FALLBACK[key]


def new_run_id() -> str:
    """Sortable id of one write: UTC time to the microsecond plus a random suffix."""
    now = time.time()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now)) + f"{int((now % 1) * 1e6):06d}"
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def append_run(df: DataFrame, output_dir: str, fmt: str = "parquet") -> DataFrame:
    """Append ``df`` to the table at ``output_dir`` as a new run; return the rows of that run."""
    path = os.path.join(output_dir, f"run={new_run_id()}")
    df.write.format(fmt).mode("errorifexists").save(path)
    return df.sparkSession.read.format(fmt).load(path)


def write_snapshot(df: DataFrame, table_dir: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new version under ``table_dir``; return its path."""
    path = os.path.join(table_dir, f"version={new_run_id()}")
    df.write.format(fmt).options(**options).mode("errorifexists").save(path)
    return path


def replace_folder(df: DataFrame, folder: str, fmt: str, **options) -> None:
    """Write ``df`` to ``folder`` in place of what an earlier run wrote there.

    The new copy is written beside the folder and takes its place only when it is complete, so a failed run leaves the
    earlier one. That one is renamed to ``<folder>.before-<id>``, not deleted. A folder with other contents is refused.
    """
    spark, folder, run = df.sparkSession, folder.rstrip("/"), new_run_id()
    path = spark._jvm.org.apache.hadoop.fs.Path
    target, fresh = path(folder), path(f"{folder}.new-{run}")
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(target) and len(fs.listStatus(target)) and not fs.exists(path(target, "_SUCCESS")):
        raise FileExistsError(f"{folder} holds files that no finished export wrote")
    df.write.format(fmt).options(**options).mode("errorifexists").save(fresh.toString())
    if fs.exists(target) and not fs.rename(target, path(f"{folder}.before-{run}")):
        raise OSError(f"cannot set the earlier copy of {folder} aside")
    if not fs.rename(fresh, target):
        raise OSError(f"cannot move the new copy to {folder}")


def count_rows(df: DataFrame) -> int:
    return df.select(F.lit(1)).count()
