"""The stored metric table of all models: every run adds its rows as a new version, nothing is ever overwritten.

A model's current rows are those of the newest version that has any.  Two
runs at once therefore can't lose each other's rows, and a version counts
only once it is written completely.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.session import complete_runs, run_folder

JOB, ROWS = "model_metrics", "rows"


def newest_rows(versions: DataFrame, key: str = "model") -> DataFrame:
    """Of every model, all rows of its largest ``version``."""
    newest = versions.groupBy(key).agg(F.max("version").alias("version"))
    return versions.join(newest, [key, "version"], "left_semi").drop("version")


def current_metrics(spark: SparkSession, root: str) -> DataFrame | None:
    """The current rows of all models, or None if nothing is stored for these tables."""
    folders = [os.path.join(folder, ROWS) for folder in complete_runs(spark, root, JOB, ROWS)]
    return newest_rows(spark.read.parquet(*folders)) if folders else None


def replace_metrics(spark: SparkSession, root: str, fresh: DataFrame) -> DataFrame:
    """Replace all rows of the models in ``fresh``, keep those of all others, and return the current table."""
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    fresh.withColumn("version", F.lit(version)).write.parquet(os.path.join(run_folder(spark, root, JOB), ROWS))
    return current_metrics(spark, root)
