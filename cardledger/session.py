"""Session helpers: a configured SparkSession and a shared work folder.

Intermediate results that several stages read, and ledgers written by the
import jobs, live under the cluster's checkpoint folder
(``spark.checkpoint.dir``), which must be on storage every executor sees.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "cardledger",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir``.

    A session on one machine may do without the setting; a folder under its
    warehouse is used then. On a cluster that folder might be local to each
    machine, so the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder."""
    return f"{work_dir(spark)}/cardledger-{name}-{uuid.uuid4().hex[:12]}"


def _located(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path in its own form."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    files, target = _located(spark, path)
    return files.exists(target)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    files, target = _located(spark, path)
    return sorted(f.getPath().getName() for f in files.listStatus(target)) if files.exists(target) else []


def put_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    files, target = _located(spark, path)
    files.create(target).close()


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself has written."""
    files, target = _located(spark, path)
    files.delete(target, True)


# Intermediate tables written by the blocks of temporary_tables that are open.
_OPEN: list[list[str]] = []


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that :func:`materialize` writes within the block when it ends.

    For jobs whose result is stored elsewhere by then.
    """
    written: list[str] = []
    _OPEN.append(written)
    try:
        yield
    finally:
        _OPEN.remove(written)
        for path in written:
            discard(spark, path)


def materialize(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back.

    Cuts the lineage so that several consumers scan the stored copy instead
    of recomputing the plan, and a lost executor re-reads files instead of
    re-running upstream stages. Long texts take a third less room with
    ``compression`` zstd, for some more CPU.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    if _OPEN:
        _OPEN[-1].append(path)
    df.write.mode("errorifexists").option("compression", compression).parquet(path)
    return spark.read.parquet(path)
