"""Session-level helpers shared by the jobs: where to write, how to cut lineage, how to
broadcast safely.

Nothing here changes session settings. Output locations come from the session: the shared
folder named by ``spark.checkpoint.dir`` (the cluster's durable scratch space). Only a session on
one machine may leave it unset; the SQL warehouse folder then takes its place.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid
from functools import reduce

from pyarrow import fs
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Layout version of everything written under the work folder; a change of an extract's or
# a stream table's format moves it to a new folder instead of reading old files.
LAYOUT_VERSION = "v2"


def work_root(spark: SparkSession) -> str:
    """Shared folder under which jobs keep saved extracts, stream checkpoints and tables."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not (spark.sparkContext.master + "[").startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/assayer/{LAYOUT_VERSION}"


def tag_for(*parts: str) -> str:
    """A short, stable folder tag for a set of input locations."""
    return hashlib.sha1("\x1f".join(parts).encode()).hexdigest()[:16]


def files_tag(spark: SparkSession, *paths: str) -> str:
    """A folder tag that changes with the name, size or time of any file under ``paths``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    found = files.agg(F.count(F.lit(1)), F.sum(
        F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).collect()[0]
    return tag_for(*paths, *map(str, found))


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a frame that several later passes read.

    With a checkpoint folder configured the frame is checkpointed there (reliable: a lost
    executor does not force recomputation from the sources). Otherwise it is persisted to
    memory and disk.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        configured = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
    if sc.getCheckpointDir() is not None:
        return df.checkpoint(eager=True)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    return df


def broadcast_if_small(dims: dict[str, DataFrame], max_bytes: int = 16 << 20) -> dict[str, DataFrame]:
    """Mark dimension frames for broadcast after measuring their values, as text, in one job.

    A frame above ``max_bytes`` is returned unmarked and joins by shuffle instead.
    """
    if not dims:
        return {}
    names = list(dims)
    sizes = reduce(
        DataFrame.unionByName,
        [dims[n].agg(F.sum(F.octet_length(F.to_json(F.struct("*")))).alias("bytes")).select(F.lit(n).alias("name"), "bytes")
         for n in names],
    ).collect()
    size = {r["name"]: r["bytes"] or 0 for r in sizes}
    return {n: (F.broadcast(dims[n]) if size[n] <= max_bytes else dims[n]) for n in names}


# --- file system helpers (Hadoop FileSystem through the JVM gateway) -----------------------

def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def arrow_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """PyArrow's file system for a folder URI or absolute path, and the path within it, for use in tasks."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", location))


def path_exists(spark: SparkSession, path: str) -> bool:
    store, p = _fs_and_path(spark, path)
    return bool(store.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    store, p = _fs_and_path(spark, path)
    if not store.exists(p):
        return []
    return sorted(st.getPath().getName() for st in store.listStatus(p) if st.isDirectory())


def new_run_name() -> str:
    """A unique, time-ordered folder name for one write attempt."""
    return f"run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_complete_run(spark: SparkSession, root: str) -> str | None:
    """The newest ``run-*`` folder under ``root`` whose write committed (has ``_SUCCESS``)."""
    for name in reversed(list_dirs(spark, root)):
        if name.startswith("run-") and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            return f"{root}/{name}"
    return None
