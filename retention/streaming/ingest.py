"""Streaming ingestion of payment attempts into a clean table and a quarantine table.

The source is read as a stream with a declared schema.  Every row gets a
content key (SHA-256 of the whole row, times to the microsecond); exact copies are dropped by a
stateful de-duplication on that key with no watermark, so a copy is
dropped however late it arrives.  The key state lives in the query's
checkpoint (RocksDB), spread over the shuffle partitions.

Each micro-batch is written by ``foreachBatch`` into a new attempt folder
under its batch id, and readers take exactly one complete attempt per
batch.  A batch replayed after a failure therefore adds a second copy that
is never read, so a stop at any point followed by a restart gives the same
final tables, with no row lost or written twice and no file removed.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.functions.parsing import nan_to_null, parse_event_time
from retention.session import checkpoint_root, list_folders, path_exists, prepare
from retention.sources.tables import SCHEMAS, table_path

CLEAN_COLUMNS = (
    "user_id",
    "transaction_id",
    "event_time",
    "amount_in_usd",
    "failure_code",
    "card_brand",
    "bank_name",
    "card_country",
    "received_at",
)


# Tables whose row keys were made in another way are not continued.
KEY_VERSION = 2


@dataclass(frozen=True)
class IngestPaths:
    clean: str
    quarantine: str
    checkpoint: str


def ingest_paths(base: str) -> IngestPaths:
    return IngestPaths(os.path.join(base, "clean"), os.path.join(base, "quarantine"), os.path.join(base, "_checkpoint"))


def _prepared(stream: DataFrame) -> DataFrame:
    # JSON text would cut times to milliseconds, and rows that differ by less would count as copies.
    cells = [F.unix_micros(c).alias(c) if kind == "timestamp" else F.col(c) for c, kind in stream.dtypes]
    keyed = stream.withColumn("row_key", F.sha2(F.to_json(F.struct(*cells)), 256))
    return keyed.dropDuplicates(["row_key"]).withColumns(
        {"event_time": parse_event_time("transaction_time"), "amount_in_usd": nan_to_null("amount_in_usd")}
    )


def _writer(paths: IngestPaths):
    def write(batch: DataFrame, batch_id: int) -> None:
        good = F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
        # Each attempt at a batch writes a folder of its own; readers take one complete attempt per batch.
        attempt = f"batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        batch.persist()
        batch.where(good).select(*CLEAN_COLUMNS, "row_key").write.parquet(os.path.join(paths.clean, attempt))
        batch.where(~good).write.parquet(os.path.join(paths.quarantine, attempt))
        batch.unpersist()

    return write


def committed_batches(spark: SparkSession, table: str) -> list[str]:
    """One complete attempt folder per batch (the first in name order that carries a ``_SUCCESS`` marker)."""
    chosen = []
    for batch in list_folders(spark, table):
        for attempt in list_folders(spark, os.path.join(table, batch)):
            folder = os.path.join(table, batch, attempt)
            if path_exists(spark, os.path.join(folder, "_SUCCESS")):
                chosen.append(folder)
                break
    return chosen


def attempt_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Payment attempts as a stream of the files in ``source``; state of its queries is kept in RocksDB."""
    prepare(spark)
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )
    reader = spark.readStream.schema(SCHEMAS["payment_attempts"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(source):
        # A single-file table: stream its folder, restricted to that file name.
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    return reader.parquet(source)


def ingest_attempts(spark: SparkSession, source: str, target: str, max_files_per_trigger: int | None = None) -> IngestPaths:
    """Run the ingestion stream over everything available in ``source`` and stop.

    ``target`` holds the clean and quarantine tables and the checkpoint; a
    later call with the same target resumes from the checkpoint.
    """
    paths = ingest_paths(target)
    stream = _prepared(attempt_stream(spark, source, max_files_per_trigger))
    query = (
        stream.writeStream.foreachBatch(_writer(paths))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return paths


CLEAN_SCHEMA = (
    "user_id string, transaction_id string, event_time timestamp, amount_in_usd double, failure_code string, "
    "card_brand string, bank_name string, card_country string, received_at timestamp"
)


def read_clean(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The clean attempts table: every committed batch once (empty before the first batch)."""
    folders = committed_batches(spark, paths.clean)
    if not folders:
        return spark.createDataFrame([], CLEAN_SCHEMA)
    return spark.read.parquet(*folders).select(*CLEAN_COLUMNS)


def read_quarantine(spark: SparkSession, paths: IngestPaths) -> DataFrame | None:
    folders = committed_batches(spark, paths.quarantine)
    return spark.read.parquet(*folders) if folders else None


def ingest_payment_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the payment attempts under ``root`` into clean and quarantine tables; return the clean table.

    The tables live in the cluster's shared checkpoint folder under a name
    derived from the source path, so running the job again resumes the same
    stream instead of starting over.
    """
    source = table_path(root, "payment_attempts")
    digest = hashlib.sha256(f"{os.path.abspath(source)} {KEY_VERSION}".encode()).hexdigest()[:16]
    target = os.path.join(checkpoint_root(spark), "ingest_payment_attempts", digest)
    paths = ingest_attempts(spark, source, target)
    return read_clean(spark, paths)
