"""Warnings stay complete and single when the stream stops between or within micro-batches.  All rows are made up for the test."""

import datetime as dt
import os

from pyspark.sql import functions as F

from retention.sources.tables import SCHEMAS
from retention.streaming import card_warnings as CW
from retention.streaming.ingest import committed_batches


def _add(spark, folder, name, rows):
    """One more file of attempts: user, days since signup, failure code, minute it was received."""
    start = dt.datetime(2025, 3, 1)
    data = [(u, str(start + dt.timedelta(days=day)) + "+00:00", code, start + dt.timedelta(days=20, minutes=minute)) for u, day, code, minute in rows]
    df = spark.createDataFrame(data, "user_id string, transaction_time string, failure_code string, received_at timestamp")
    full = df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in spark.createDataFrame([], SCHEMAS["payment_attempts"]).schema])
    full.coalesce(1).write.parquet(os.path.join(folder, name))


def test_stream_warns_once_and_restarts(spark, tmp_path):
    source, target = str(tmp_path / "attempts" / "*"), str(tmp_path / "out")
    signups = spark.createDataFrame([("a", dt.datetime(2025, 3, 1)), ("b", dt.datetime(2025, 3, 1))], "user_id string, signup timestamp")
    folder = str(tmp_path / "attempts")
    _add(spark, folder, "1", [("a", 1, "CARD_DECLINED", 5), ("a", 2, "card_declined", 3), ("a", 14, "expired_card", 4), ("x", 1, "card_declined", 4), ("b", 3, "card_declined ", 4), ("b", 3, None, 4)])
    assert [(r["user_id"], r["warning"], r["warned_at"].minute) for r in CW.warn(spark, source, signups, target).collect()] == [("a", "card_declined", 3)]
    _add(spark, folder, "2", [("a", 3, "card_declined", 9), ("b", 3, "incorrect_cvc", 9), ("b", 3, "expired_card", 8)])
    CW.warn(spark, source, signups, target)
    # Nothing new arrives, and then a warning turns out to have been earlier.
    CW.warn(spark, source, signups, target)
    _add(spark, folder, "3", [("b", 4, "expired_card", 7), ("a", 13, "insufficient_funds", 12)])
    got = {(r["user_id"], r["warning"]): r["warned_at"].minute for r in CW.warn(spark, source, signups, target).collect()}
    assert got == {("a", "card_declined"): 3, ("b", "card_details"): 7, ("a", "insufficient_funds"): 12}
    written = spark.read.parquet(*committed_batches(spark, os.path.join(target, "warnings")))
    assert written.count() == 4  # the second attempt of user a wrote nothing
