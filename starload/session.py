"""Session settings and the shared scratch location for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans shuffles at run time,
# splits skewed join partitions and turns small measured join sides into broadcasts. Folders
# are listed by some tasks with many folders each, not by a task for each folder. A task reads few bytes at a time, as rows of
# the feeds take thirty times their stored size in memory; small files are still read many at a time. Shuffles start with many
# parts, which are joined up to the advised size: so a task's rows fit in memory however large the feeds are.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "800",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.bucketing.enabled": "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "48",
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "256k",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster must name a folder every executor shares. Only a ``local[...]`` session
    without the setting (a laptop or a unit test) gets a private folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="starload-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one intermediate result of this run."""
    return f"{checkpoint_root(spark)}/starload-scratch/{name}-{uuid.uuid4().hex}"


# Where the results that ``stored`` has written in this process are.
_STORED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the checkpoint root and read it back: computed once, kept if executors go.

    The shuffle files of the computation go as soon as its result is written.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    result = spark.read.schema(df.schema).parquet(path)
    _STORED[result] = path
    return result


def discard(*results: DataFrame) -> None:
    """Delete results of ``stored`` that nothing reads any more."""
    for result in results:
        spark, path = result.sparkSession, _STORED.pop(result)
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
