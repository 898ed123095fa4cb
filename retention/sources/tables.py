"""Declared schemas of the five source tables and their readers.

Tables are read lazily with a declared set of required columns.  A missing
table or required column fails at once; extra columns are kept.  Country
columns are never treated as missing when they hold the text ``NA``
(Namibia): nothing here maps tokens to null.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retention import config

S, D, TS, L = T.StringType(), T.DoubleType(), T.TimestampType(), T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "subscribers": _schema(("user_id", S), ("churn_status", S), ("split", S)),
    "user_properties": _schema(
        ("user_id", S),
        ("subscription_start_date", S),
        ("subscription_plan", S),
        ("country_code", S),
        ("acquisition_channel", S),
        ("loaded_at", TS),
    ),
    "quiz_answers": _schema(("submission_id", L), ("user_id", S), *[(a, S) for a in config.QUIZ_ANSWERS]),
    "payment_attempts": _schema(
        ("user_id", S),
        ("transaction_id", S),
        ("transaction_time", S),
        ("amount_in_usd", D),
        ("failure_code", S),
        ("card_brand", S),
        ("bank_name", S),
        ("card_country", S),
        *[(f, S) for f in config.CARD_FLAGS],
        *[(a, S) for a in config.LAST_KNOWN_ATTRIBUTES if a not in ("card_brand", "card_country", "bank_name", "failure_code")],
        ("received_at", TS),
    ),
    "purchases": _schema(
        ("user_id", S),
        ("transaction_id", S),
        ("purchase_time", S),
        ("purchase_amount_dollars", D),
        ("purchase_type", S),
        ("received_at", TS),
    ),
}

# Columns without which a table cannot be used; the rest are optional.
REQUIRED: dict[str, tuple[str, ...]] = {
    "subscribers": ("user_id", "churn_status", "split"),
    "user_properties": ("user_id", "subscription_start_date", "loaded_at"),
    "quiz_answers": ("submission_id", "user_id"),
    "payment_attempts": ("user_id", "transaction_id", "transaction_time", "amount_in_usd", "failure_code"),
    "purchases": ("user_id", "transaction_id", "purchase_time", "purchase_amount_dollars"),
}

TABLES = tuple(SCHEMAS)


def table_path(root: str, name: str) -> str:
    """Location of a table under ``root``: ``<name>.parquet`` or a ``<name>`` folder."""
    single = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(single):
        return single
    return os.path.join(root, name)


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table and cast its declared columns by name.

    Text that doesn't read as its column's type becomes null.
    Fails on a missing path or required column.  Optional declared columns
    that are absent are added as nulls; index columns named ``Unnamed*`` or
    ``_c0`` (left by CSV exports) are dropped.
    """
    if fmt == "csv":
        # Quoted text may hold line breaks, so a file is read by one task: large exports should come in several files.
        df = spark.read.options(header=True, escape='"', multiLine=True).csv(path)
    else:
        df = spark.read.format(fmt).load(path)
    df = df.drop(*[c for c in df.columns if c.startswith("Unnamed") or c == "_c0"])
    missing = [c for c in REQUIRED[name] if c not in df.columns]
    if missing:
        raise ValueError(f"table {name} at {path} lacks required columns {missing}")
    schema = SCHEMAS[name]
    declared = []
    for field in schema.fields:
        if field.name in df.columns:
            declared.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            declared.append(F.lit(None).cast(field.dataType).alias(field.name))
    extras = [F.col(c) for c in df.columns if c not in schema.fieldNames()]
    return df.select(*declared, *extras)


@dataclass(frozen=True)
class SourceBundle:
    """The five lazily read source tables."""

    subscribers: DataFrame
    user_properties: DataFrame
    quiz_answers: DataFrame
    payment_attempts: DataFrame
    purchases: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def load_sources(spark: SparkSession, root: str, fmt: str = "parquet") -> SourceBundle:
    """Read all five tables under ``root``; fails if any table is missing."""
    frames = {}
    for name in TABLES:
        path = table_path(root, name)
        if "://" not in path and not os.path.exists(path):
            raise FileNotFoundError(f"source table {name} not found at {path}")
        frames[name] = read_table(spark, path, name, fmt)
    return SourceBundle(**frames)


def source_counts(bundle: SourceBundle) -> DataFrame:
    """Rows, distinct non-null users and null-user rows per table, in one job.

    Each table contributes one partially aggregated row per task, so the
    union stays small however large the tables are.
    """
    parts = []
    for name in TABLES:
        df = bundle.table(name)
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct(config.ID_COL).alias("distinct_users"),
                F.count_if(F.col(config.ID_COL).isNull()).alias("null_user_ids"),
            ).select(F.lit(name).alias("table_name"), "rows", "distinct_users", "null_user_ids")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write a result table that later stages read back by path; an existing table is kept unless ``mode`` says otherwise."""
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
