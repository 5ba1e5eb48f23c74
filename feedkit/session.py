"""Session helpers: shared scratch space, recommended settings and size-checked broadcasts.

Jobs never pick a machine-local folder for intermediate or published data on a
cluster.  Everything a job writes for itself (stream checkpoints, landing
ledgers, lineage cuts) goes under the shared folder named by the session's
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets
a folder of its own, which is what tests use.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Settings the jobs are written for.  Adaptive execution re-plans joins at
# runtime (broadcast when a side proves small, split skewed partitions) and
# coalesces small shuffle partitions; ANSI mode stays on, so every parse in the
# library uses the try_* forms instead of relying on silent NULLs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# A side is shipped to every task only below both bounds.  Bytes are those of the
# values in memory, not of compressed files.
DEFAULT_BROADCAST_ROWS = 250_000
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024


def builder(app_name: str = "feedkit", master: str | None = None, **conf: str) -> SparkSession.Builder:
    """A session builder carrying RECOMMENDED_CONF plus any overrides."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(key, value)
    return b


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    When neither is set, a local-mode session gets a fresh folder of its own;
    a cluster session must be configured, since a machine-local folder would
    not survive the loss of the executor that wrote it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running jobs on a cluster"
        )
    root = tempfile.mkdtemp(prefix="feedkit-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of one job, under the checkpoint root."""
    root = checkpoint_root(spark)
    folder = f"{root}/feedkit/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in folder or folder.startswith("file:"):
        os.makedirs(folder.removeprefix("file:"), exist_ok=True)
    return folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and return the stored copy.

    A reliable checkpoint survives executor loss, unlike a local checkpoint.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def together(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """The results of independent Spark actions that run at the same time; the first error is raised once all have ended."""
    with ThreadPoolExecutor(len(actions)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(action)) for action in actions]
    return [action.result() for action in running]


def _row_bytes(df: DataFrame) -> Column:
    """Bytes of a row's values: eight for a number or date, the length of texts and of nested values as JSON."""
    plain = [f for f in df.schema.fields if isinstance(f.dataType, (T.NumericType, T.DateType, T.TimestampType, T.BooleanType))]
    texts = [F.col(f"`{f.name}`") for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    nested = [F.to_json(F.struct(f"`{f.name}`")) for f in df.schema.fields if f not in plain and not isinstance(f.dataType, (T.StringType, T.BinaryType))]
    size = F.lit(8 * len(plain)).cast("long")
    for value in texts + nested:
        size = size + F.coalesce(F.octet_length(value), F.lit(0)) + 8
    return size


def broadcast_if_small(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Mark ``df`` for broadcast only when its rows and bytes, counted in every partition, are few.

    A side over either bound is returned unmarked and joins by shuffle, where
    adaptive execution can still split skewed keys.
    """
    seen = df.select(_row_bytes(df).alias("bytes")).agg(F.count("*").alias("rows"), F.sum("bytes").alias("bytes")).first()
    small = seen["rows"] <= max_rows and (seen["bytes"] or 0) <= max_bytes
    return F.broadcast(df) if small else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system the session can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def on_local_disk(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` lies in the machine's own file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme() == "file"


def numbered_folders(spark: SparkSession, path: str, name: str) -> list[int]:
    """The numbers ``n`` of the completely written folders ``<path>/<name>=<n>``, ascending.

    Spark marks a folder as complete once all of its files are written, so one
    left behind by a failed job is not listed.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/{name}=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(int(mark.getPath().getParent().getName().split("=")[1]) for mark in found or [])


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files below ``path``; 0 if it doesn't exist."""
    if not path_exists(spark, path):
        return 0
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(p).getLength()
