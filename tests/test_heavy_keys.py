"""Work on heavy users and repeated values is spread over tasks, and several windows share one pass.

All users and payments below are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from retention.operators import features as FT
from retention.operators.clock import event_clock, heavy_users, mark_transactions, parse_attempt_rows
from retention.operators.ranking import global_rank
from retention.plans.features import anchors, features_by_window, sources, user_features
from tests.conftest import assert_same_rows, data_root


@pytest.fixture
def no_broadcast(spark):
    """Joins are forced to shuffle, as between large tables."""
    names = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name in names:
        spark.conf.unset(name)


@pytest.fixture(scope="module")
def shop(spark):
    """One user with two thirds of 30,000 events: 1,000 of them without a transaction id, the others retried up to three times."""
    n = F.col("id")
    own = F.when(n % 3 < 2, F.lit("bot")).otherwise(F.concat(F.lit("u"), (n % 500).cast("string")))
    transaction = F.when(n % 30 == 1, F.lit(None)).otherwise(F.concat(F.lit("t"), F.floor(n / 9).cast("string"), own))
    at = F.timestamp_add("MINUTE", (n * 7 % 25_000).cast("int"), F.lit("2025-03-01").cast("timestamp"))
    events = spark.range(30_000, numPartitions=6).select(own.alias("user_id"), transaction.alias("transaction_id"), at.alias("event_time"))
    users = events.select("user_id").distinct().withColumn("signup", F.lit("2025-03-01").cast("timestamp"))
    return events, users


def test_a_heavy_users_events_are_joined_in_several_tasks(spark, shop, no_broadcast):
    events, users = shop
    assert [r["user_id"] for r in heavy_users(events, per_slice=1_000).collect()] == ["bot"]
    clocked = event_clock(events, users, per_slice=1_000)
    bot = clocked.where("user_id = 'bot'")
    per_task = [r["count"] for r in bot.groupBy(F.spark_partition_id()).count().collect()]
    assert len(per_task) > 3 and max(per_task) < 0.5 * sum(per_task)
    whole = event_clock(events, users)
    assert clocked.select("user_id", "transaction_id", "event_day").exceptAll(whole.select("user_id", "transaction_id", "event_day")).count() == 0
    assert clocked.count() == whole.count() > 20_000


def test_marked_rows_count_distinct_transactions(spark, shop):
    events, users = shop
    for per_slice in (1_000, 10**6):
        marked = mark_transactions(event_clock(events, users, per_slice=per_slice))
        wrong = marked.groupBy("user_id").agg(F.count_if("opens_transaction").alias("marked"), F.count_distinct("transaction_id").alias("ids"))
        assert wrong.where("marked != ids").count() == 0
        early = marked.where("event_day < 3").groupBy("user_id").agg(F.count_if("opens_transaction").alias("a"), F.count_distinct("transaction_id").alias("b"))
        assert early.where("a != b").count() == 0


def test_attempt_features_read_and_join_attempts_once(spark):
    """Only one scan reads more than the ids, by which heavy users are found, and no row is copied for distinct counts."""
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    bundle = sources(spark, data_root("sf0.001"))
    plan = FT.attempt_features(event_clock(parse_attempt_rows(bundle.payment_attempts), anchors(bundle)))._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "payment_attempts" in line]
    assert sum("card_funding" in s for s in scans) == 1
    assert all("card_funding" in s or s.count(":") == 2 for s in scans)
    assert plan.count("Inner") == 1 and "Expand" not in plan


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_windows_built_together_equal_separate_builds(spark, sample):
    bundle = sources(spark, data_root(sample))
    for days, table in features_by_window(bundle, (1, 3, 7, 14)).items():
        assert table.columns == user_features(bundle, days).columns
        assert_same_rows(table.toPandas(), user_features(bundle, days).toPandas())


def test_equal_first_keys_are_ranked_by_several_tasks(spark, no_broadcast):
    """100,000 rows with one first key: the rank follows the second, and no task sorts them all."""
    rows = spark.range(100_000).select(F.lit(7).alias("k"), F.sha1(F.col("id").cast("string")).alias("user_id"))
    ranked = global_rank(rows, "k", ["user_id"])
    per_task = [r["count"] for r in ranked.groupBy(F.spark_partition_id()).count().collect()]
    assert len(per_task) > 3 and max(per_task) < 50_000
    got = ranked.toPandas().sort_values("user_id")
    assert got["rank"].tolist() == list(range(100_000))


def test_ranks_with_null_tiebreaks_and_few_rows(spark):
    rows = [(2, None), (2, "b"), (1, "z"), (2, "a"), (None, "q")]
    got = global_rank(spark.createDataFrame(rows, "k int, t string"), "k", ["t"]).collect()
    assert {(r["k"], r["t"]): r["rank"] for r in got} == {(None, "q"): 0, (1, "z"): 1, (2, None): 2, (2, "a"): 3, (2, "b"): 4}
    assert global_rank(spark.createDataFrame([], "k int, t string"), "k", ["t"]).count() == 0
