"""Session settings every job relies on."""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession


#: Changes when saved runs of an older version must not be read any more.
RUN_FORMAT = "2"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC and keep adaptive execution on.

    Source times carry explicit offsets and are reported in UTC; calendar
    parts (date, hour, weekday) are UTC parts.  Adaptive execution re-plans
    joins at run time: it broadcasts a side only once its real size is known
    to be small, and splits skewed shuffle partitions (one automated payer
    can hold a large share of all payment attempts).
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job-owned tables.

    Uses the cluster's ``spark.checkpoint.dir``.  Only a local session
    without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    root = tempfile.mkdtemp(prefix="retention-ckpt-")
    sc.setCheckpointDir(root)
    return root


def keep(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder once and read it from there, split into folders by the columns ``by``.

    Nothing stays in executor memory, and a lost executor costs no earlier
    step.  The files stay until the folder is cleaned.
    """
    path = os.path.join(checkpoint_root(df.sparkSession), "tables", uuid.uuid4().hex)
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def job_folder(spark: SparkSession, root: str, job: str) -> str:
    """The folder holding every run of ``job`` over the tables under ``root`` as they are now, in the shared checkpoint folder.

    A table that was written anew has another size or time, so runs over the older one are no longer found.
    """
    fs, path = _fs(spark, root)
    files = sorted(f"{s.getPath().getName()} {s.getLen()} {s.getModificationTime()}" for s in fs.listStatus(path)) if fs.exists(path) else []
    digest = hashlib.sha256("\n".join([RUN_FORMAT, str(fs.makeQualified(path)), *files]).encode()).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), "retention_runs", digest, job)


def run_folder(spark: SparkSession, root: str, job: str) -> str:
    """A new folder for one run of ``job``; runs never overwrite each other's outputs.

    Names sort by start time, so the latest complete run is found by listing.
    """
    stamp = time.strftime("%Y%m%d%H%M%S", time.gmtime())
    return os.path.join(job_folder(spark, root, job), f"run={stamp}-{uuid.uuid4().hex[:8]}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Sub-folder names of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def complete_runs(spark: SparkSession, root: str, job: str, output: str) -> Iterator[str]:
    """Folders of the runs of ``job`` whose ``output`` was written completely (its ``_SUCCESS`` marker exists), newest first."""
    base = job_folder(spark, root, job)
    for name in reversed(list_folders(spark, base)):
        folder = os.path.join(base, name)
        if path_exists(spark, os.path.join(folder, output, "_SUCCESS")):
            yield folder


def latest_run(spark: SparkSession, root: str, job: str, output: str) -> str | None:
    """The newest run of ``job`` whose ``output`` was written completely."""
    return next(complete_runs(spark, root, job, output), None)
