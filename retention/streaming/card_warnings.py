"""Warnings of card trouble of new users, written while payment attempts arrive.

A streaming aggregation keeps the first attempt of every user and warning.
Attempts are combined before they are shuffled, so an account with very many
failures sends one row per task.  Each micro-batch writes only warnings that
are new (or found to be earlier than thought) into an attempt folder of its
own, and readers take one complete attempt per batch: a stop at any point
followed by a restart neither loses nor repeats a warning.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention import config
from retention.functions.parsing import parse_event_time
from retention.operators.clock import MICROS_PER_DAY
from retention.plans.features import anchors, sources
from retention.session import job_folder, keep
from retention.sources.tables import table_path
from retention.streaming.ingest import attempt_stream, committed_batches

ID = config.ID_COL
#: What each failure code warns of; other codes don't warn.
WARNING_OF_CODE = {
    "insufficient_funds": "insufficient_funds",
    "card_declined": "card_declined",
    "incorrect_cvc": "card_details",
    "expired_card": "card_details",
}
WARNINGS = "user_id string, warning string, warned_at timestamp"


def first_warnings(attempts: DataFrame, signups: DataFrame, days: float = config.WINDOW_DAYS) -> DataFrame:
    """Per user and warning, the first attempt received (`first`) and the time of the latest micro-batch with any (`latest`)."""
    code = F.create_map(*[F.lit(x) for pair in WARNING_OF_CODE.items() for x in pair])[F.lower("failure_code")]
    troubled = attempts.select(
        ID, parse_event_time("transaction_time").alias("event_time"), code.alias("warning"), F.col("received_at").alias("warned_at"),
        # The same for all rows of a micro-batch, also when it is run again.
        F.current_timestamp().alias("seen"),
    ).where("warning is not null")
    waited = F.unix_micros("event_time") - F.unix_micros("signup")
    early = troubled.join(signups.select(ID, "signup"), ID).where((waited >= 0) & (waited < int(days * MICROS_PER_DAY)))
    return early.groupBy(ID, "warning").agg(F.min(F.struct("warned_at", "seen")).alias("first"), F.max("seen").alias("latest"))


def warn(spark: SparkSession, source: str, signups: DataFrame, target: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read what has arrived in ``source`` since the last call with this ``target``, write new warnings, and return all of them."""
    table = os.path.join(target, "warnings")

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("first.seen") == F.col("latest")).select(ID, "warning", "first.warned_at")
        new.write.parquet(os.path.join(table, f"batch_id={batch_id}", f"attempt={uuid.uuid4().hex}"))

    (
        first_warnings(attempt_stream(spark, source, max_files_per_trigger), signups)
        .writeStream.outputMode("update").foreachBatch(write)
        .option("checkpointLocation", os.path.join(target, "_checkpoint")).trigger(availableNow=True).start().awaitTermination()
    )
    return read_warnings(spark, table)


def read_warnings(spark: SparkSession, table: str) -> DataFrame:
    """Every warning once, with its earliest time."""
    folders = committed_batches(spark, table)
    found = spark.read.schema(WARNINGS).parquet(*folders) if folders else spark.createDataFrame([], WARNINGS)
    return found.groupBy(ID, "warning").agg(F.min("warned_at").alias("warned_at"))


def payment_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Card trouble of each user's first 14 days, by kind, with the time it became known.

    Running the job again goes on where it stopped.
    """
    signups = keep(anchors(sources(spark, root)))
    return warn(spark, table_path(root, "payment_attempts"), signups, job_folder(spark, root, "payment_warnings"))
