"""Import of CSV exports into typed tables, with a report of what was filled and what was rejected."""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retention.functions.parsing import parse_event_time
from retention.session import prepare
from retention.sources.tables import SCHEMAS

#: Text columns that hold event times with an explicit offset.
TIME_COLUMNS = ("subscription_start_date", "transaction_time", "purchase_time")
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
#: Stands for a quoted empty field while a file is read, so that it isn't taken for a null.
_EMPTY = "\u0000empty\u0000"


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file or folder with a header line, every column as the exact text that was exported.

    An empty field is null and a quoted empty field is empty text.  Quoted
    fields may hold line breaks, so a file is read by one task: large tables
    should be exported as many files.
    """
    raw = spark.read.csv(path, header=True, quote='"', escape='"', multiLine=True, lineSep="\n", nullValue="", emptyValue=_EMPTY)
    return raw.select(*[F.when(F.col(f"`{c}`") == _EMPTY, "").otherwise(F.col(f"`{c}`")).alias(c) for c in raw.columns])


def typed(name: str, kind: T.DataType) -> Column:
    """The column's text as its declared type; text that doesn't read as one is null."""
    if name in TIME_COLUMNS:
        return parse_event_time(name)
    if isinstance(kind, T.DoubleType):
        return F.when(F.col(name).rlike(NUMBER), F.col(name).try_cast("double"))
    return F.col(name).try_cast(kind)


def _stack(tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


def column_report(rows: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Per column: rows, filled, rejected and distinct values.  `rows` has the typed columns and `_rejected`, a map by column.

    Cells are counted by value before they are counted by column, so a
    common value is combined where it is read.
    """
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"), F.col("_rejected")[c].isNotNull().alias("bad")) for c in columns
    ])
    counted = rows.select(F.inline(cells)).groupBy("column_name", "value", "bad").agg(F.count("*").alias("n"))
    found = counted.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"),
        F.sum(F.when(F.col("bad"), F.col("n"))).alias("rejected"),
        F.count("value").alias("distinct_values"),
    )
    every = rows.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    counts = ("rows", "filled", "rejected", "distinct_values")
    return every.join(found, "column_name", "left").select(
        F.lit(table).alias("table_name"), "column_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts]
    )


def import_csv(spark: SparkSession, files: Mapping[str, str], out: str) -> DataFrame:
    """Import CSV exports of source tables and report on every column.

    `files` maps table names to CSV paths.  Under `out`, a new folder, each
    table is written as `<name>.parquet` with typed columns, and `rejected`
    keeps the text of every value that didn't read as its column's type
    (table_name, column_name, original).  Its row stays, with a null there.
    Columns without a declared type stay text; an empty file gives zeros.
    """
    prepare(spark)
    reports, rejects = [], []
    for table, path in files.items():
        text = read_csv_text(spark, path)
        kinds = {f.name: f.dataType for f in SCHEMAS[table].fields}
        changed = [c for c in text.columns if c in TIME_COLUMNS or not isinstance(kinds.get(c, T.StringType()), T.StringType)]
        values = {c: typed(c, kinds[c]) for c in changed}
        bad = F.array(*[F.when(F.col(c).isNotNull() & v.isNull(), F.struct(F.lit(c).alias("key"), F.col(c).alias("value"))) for c, v in values.items()])
        rejected = F.map_from_entries(F.array_compact(bad)) if changed else F.create_map().cast("map<string,string>")
        staged = text.select(*[values.get(c, F.col(c)).alias(c) for c in text.columns], rejected.alias("_rejected"))
        target = os.path.join(out, f"{table}.parquet")
        staged.write.parquet(target)
        saved = spark.read.schema(staged.schema).parquet(target)
        reports.append(column_report(saved, table, text.columns))
        rejects.append(saved.select(F.lit(table).alias("table_name"), F.explode("_rejected").alias("column_name", "original")))
    _stack(rejects).write.parquet(os.path.join(out, "rejected"))
    return _stack(reports)
