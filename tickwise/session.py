"""Spark session settings and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on. AQE re-plans joins from measured sizes (a small
# side is broadcast only after its size is known) and splits skewed join
# partitions; the session zone only affects display, because all operators
# use zone-independent timestamp expressions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tickwise", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh folder of its own; a
    cluster job must name a shared folder.
    """
    sc = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if found:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(found)
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    made = tempfile.mkdtemp(prefix="tickwise-")
    sc.setCheckpointDir(made)
    return made


def output_dir(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A fresh output location under the shared folder, one per run."""
    base = spark.conf.get("spark.tickwise.warehouse", None) or f"{shared_dir(spark)}/tickwise-out"
    return f"{base.rstrip('/')}/{name}/{run_id or uuid.uuid4().hex}"


def chunk_rows(spark: SparkSession, default: int = 4_000_000) -> int:
    """Largest number of rows of one series that a single window task sorts."""
    return int(spark.conf.get("spark.tickwise.chunkRows", str(default)))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over all shuffle partitions, for steps that sort their whole partition.

    Adaptive execution merges partitions up to a compressed size. Sorted rows
    take many times that much memory, so the number of partitions is stated here,
    which keeps it.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


_STAGED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared directory and read it back.

    Used before steps that would otherwise evaluate their input twice (range
    partitioning samples its input before shuffling it). It also cuts the
    lineage, so a lost executor does not replay the upstream plan. Unlike a
    reliable ``checkpoint()``, the plan runs only once. The folder goes with
    ``discard``, or when the session's file system closes at the latest.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/tickwise-stage/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    files, at = _file_system(spark, path)
    files.deleteOnExit(at)
    staged = spark.read.schema(df.schema).parquet(path)
    _STAGED[staged] = path
    return staged


def discard(*staged: DataFrame) -> None:
    """Delete what ``materialize`` stored for these tables, once nothing reads them any more."""
    for df in staged:
        if path := _STAGED.pop(df, None):
            files, at = _file_system(df.sparkSession, path)
            files.delete(at, True)


def _file_system(spark: SparkSession, path: str) -> tuple:
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at
