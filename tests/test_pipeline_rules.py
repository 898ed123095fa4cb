"""Behaviour of the feature, split, alignment, playbook and ingestion steps on small hand-built rows.

All users, cards and events below are made up for the tests.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from retention.operators import features as FT
from retention.operators.clock import event_clock, parse_attempt_rows, parse_purchase_rows
from retention.operators.prepare import FeatureSpec, align_schema, feature_spec, fill_features, select_feature_groups
from retention.operators.properties import dedupe_properties, signup_anchors
from retention.operators.ranking import global_rank
from retention.operators.splits import SplitError, fold_bounds, walk_forward_folds
from retention.plans.features import user_features
from retention.sources.tables import SCHEMAS, SourceBundle

ATTEMPT_COLS = [f.name for f in SCHEMAS["payment_attempts"].fields]


def _attempts(spark, rows):
    full = []
    for r in rows:
        d = dict(zip(["user_id", "transaction_id", "transaction_time", "amount_in_usd", "failure_code"], r))
        full.append(tuple(d.get(c) for c in ATTEMPT_COLS))
    return spark.createDataFrame(full, SCHEMAS["payment_attempts"])


def _props(spark, rows):
    return spark.createDataFrame(
        [(u, t, "Pro", "US", "organic", None) for u, t in rows], SCHEMAS["user_properties"]
    ).withColumn("loaded_at", F.to_timestamp(F.lit("2025-01-01 00:00:00")))


def _shop(spark):
    """Four subscribers: one who pays and fails, one with a single late purchase, one silent, one without a profile."""
    subs = [("amir", "invol_churn", "train"), ("bela", "not_churned", "train"), ("caro", "vol_churn", "train"), ("dana", None, "test")]
    attempts = [
        ("amir", "t1", "2025-03-05 09:00:00+00:00", 20.0, "expired_card"),
        ("amir", "t2", "2025-03-05 09:30:00+00:00", 20.0, "expired_card"),
        ("amir", "t3", "2025-03-07 23:10:00+00:00", 5.0, None),
        ("amir", "t4", "2025-03-30 10:00:00+00:00", 99.0, None),  # after the first 14 days
        ("bela", "t5", "2025-03-12 08:00:00+00:00", 12.5, None),
    ]
    purchases = [("amir", "p1", "2025-03-07 23:10:00+00:00", 5.0, "subscription", None), ("bela", "p2", "2025-03-12 08:00:00+00:00", 12.5, "subscription", None),
                 ("bela", "p3", "2025-03-13 08:00:00+00:00", 2.5, "gift", None)]
    return SourceBundle(
        spark.createDataFrame(subs, SCHEMAS["subscribers"]),
        _props(spark, [("amir", "2025-03-04 00:00:00+00:00"), ("bela", "2025-03-08 12:00:00+00:00"), ("caro", "2025-03-09 00:00:00+00:00")]),
        spark.createDataFrame([], SCHEMAS["quiz_answers"]),
        _attempts(spark, attempts),
        spark.createDataFrame(purchases, SCHEMAS["purchases"]),
    )


def test_features_of_a_small_shop(spark):
    rows = {r["user_id"]: r for r in user_features(_shop(spark)).collect()}
    assert sorted(rows) == ["amir", "bela", "caro", "dana"]
    amir, bela = rows["amir"], rows["bela"]
    assert (amir["attempt_count"], amir["failure_expired_card_count"], amir["attempt_active_days"]) == (3, 2, 2)
    assert amir["attempt_amount_sum"] == 45.0 and amir["attempts_per_purchase"] == 1.5
    assert (bela["purchase_count"], bela["purchase_amount_mean"], bela["purchase_last_type"]) == (2, 7.5, "gift")
    assert rows["caro"]["attempt_count"] is None and rows["dana"]["signup_hour"] is None


def test_shorter_windows_have_fewer_features(spark):
    spec = feature_spec(user_features(_shop(spark)))
    assert list(spec.columns) == FT.feature_names(14)
    assert [len(FT.feature_names(d)) for d in (1, 3, 7, 14)] == [82, 86, 90, 94]


def test_window_edges_of_a_short_window(spark):
    """Signup is in the afternoon, so days of the window aren't calendar days; one time is given in another zone."""
    props = _props(spark, [("omar", "2025-06-10 15:20:00+00:00")])
    times = {
        "a second early": "2025-06-10 15:19:59+00:00",
        "at signup": "2025-06-10 17:20:00+02:00",
        "last second": "2025-06-13 15:19:59+00:00",
        "at the end": "2025-06-13 15:20:00+00:00",
        "no time": "soon",
    }
    attempts = _attempts(spark, [("omar", name, at, 3.0, None) for name, at in times.items()])
    kept = event_clock(parse_attempt_rows(attempts), signup_anchors(dedupe_properties(props)), days=3).collect()
    assert {r["transaction_id"]: r["event_day"] for r in kept} == {"at signup": 0.0, "last second": 3 - 1 / 86_400}


def test_flags_trim_tabs_and_reject_one_point_zero(spark):
    rows = [(" TRUE ",), ("\tyes",), ("1",), ("1.0",), ("Y",), (None,), ("n/a",)]
    df = spark.createDataFrame(rows, "is_3d_secure string")
    from retention.functions.parsing import flag_token

    got = [r[0] for r in df.select(flag_token("is_3d_secure")).collect()]
    assert got == [1.0, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0]


def test_horizons_are_null_before_the_first_event(spark):
    props = _props(spark, [("u1", "2025-01-01 00:00:00+00:00")])
    att = _attempts(spark, [("u1", "a", "2025-01-06 00:00:00+00:00", None, "x")])
    c = event_clock(parse_attempt_rows(att), signup_anchors(dedupe_properties(props)))
    r = c.groupBy("user_id").agg(*FT.attempt_horizon_exprs(), *FT.attempt_activity_exprs()).collect()[0]
    assert r["attempt_count_d1"] is None and r["attempt_count_d3"] is None
    assert r["attempt_count_d7"] == 1 and r["attempt_failures_d7"] == 1
    assert r["attempt_amount_sum"] == 0.0 and r["attempt_amount_mean"] is None and r["attempt_amount_std"] is None


def test_folds_of_unevenly_spaced_signups(spark):
    """26 users in two folds: blocks of 26 // 5 = 5, so training takes the first 11 and then 16 users."""
    days = [n * n % 53 for n in range(26)]  # several users share a day
    users = spark.createDataFrame([(f"member-{n}", d) for n, d in enumerate(days)], "user_id string, d int")
    users = users.select("user_id", F.timestamp_add("DAY", F.col("d"), F.lit("2025-02-01").cast("timestamp")).alias("signup"))
    order = [f"member-{n}" for d, n in sorted((d, f"{n}") for n, d in enumerate(days))]
    got = {}
    for r in walk_forward_folds(users, folds=2).collect():
        got.setdefault((r["fold"], r["role"]), set()).add(r["user_id"])
    assert got == {
        (0, "train"): set(order[:11]), (0, "tuning"): set(order[11:16]), (0, "evaluation"): set(order[16:21]),
        (1, "train"): set(order[:16]), (1, "tuning"): set(order[16:21]), (1, "evaluation"): set(order[21:26]),
    }
    assert all(r["ordered"] for r in fold_bounds(walk_forward_folds(users, folds=2)).collect())


def test_too_few_users_fail(spark):
    lab = spark.createDataFrame([("u1",), ("u2",)], "user_id string").withColumn("signup", F.current_timestamp())
    with pytest.raises(SplitError):
        walk_forward_folds(lab)


def test_global_rank_equals_row_number_with_ties_in_key(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("user_id"), (F.col("id") % 37).alias("k"))
    ranked = global_rank(df, "k", ["user_id"]).toPandas()
    expect = ranked.sort_values(["k", "user_id"]).reset_index(drop=True)
    assert list(expect["rank"]) == list(range(5000))


def test_new_tables_are_brought_into_the_saved_order(spark):
    saved = FeatureSpec(("visits", "plan", "spend", "region"), ("plan", "region"))
    new = spark.createDataFrame([("k1", 7.0, "Pro", None), ("k2", float("nan"), None, 4), ("k3", float("-inf"), "", 0)], "user_id string, spend double, plan string, clicks int")
    got = {r["user_id"]: tuple(r)[1:] for r in align_schema(new, saved).collect()}
    assert got == {"k1": (0.0, "Pro", 7.0, "unknown"), "k2": (0.0, "unknown", 0.0, "unknown"), "k3": (0.0, "", 0.0, "unknown")}
    assert fill_features(new, feature_spec(new)).where("spend is null or isnan(spend)").count() == 0


def test_feature_families(spark):
    spec = FeatureSpec(tuple(FT.feature_names(14)), ())
    sizes = {g: len(select_feature_groups(spec, [g]).columns) for g in
             ("basic", "quiz", "signup", "purchase", "temporal", "payment", "attempts", "cross", "simple")}
    assert sizes == {"basic": 2, "quiz": 12, "signup": 3, "purchase": 21, "temporal": 24, "payment": 23, "attempts": 44, "cross": 5, "simple": 23}


def test_rows_a_microsecond_apart_are_no_copies(spark):
    from retention.streaming.ingest import ingest_attempts, read_clean

    rows = _attempts(spark, [("u1", "ch_1", "2025-01-02 00:00:00+00:00", 1.0, None)]).drop("received_at")
    times = spark.createDataFrame([("2025-01-02 00:00:00.123456",), ("2025-01-02 00:00:00.123457",), ("2025-01-02 00:00:00.123457",)], "t string")
    source = os.path.join(tempfile.mkdtemp(prefix="ingest-src-"), "part1")
    rows.crossJoin(times.select(F.to_timestamp("t").alias("received_at"))).write.parquet(source)
    assert read_clean(spark, ingest_attempts(spark, source, tempfile.mkdtemp(prefix="ingest-out-"))).count() == 2


def test_ingestion_drops_copies_quarantines_and_restarts(spark):
    from retention.streaming.ingest import ingest_attempts, read_clean

    src = tempfile.mkdtemp(prefix="ingest-src-")
    target = tempfile.mkdtemp(prefix="ingest-out-")
    rows = [("u1", "ch_1", "2025-01-02 00:00:00+00:00", 1.0, None), ("u1", "ch_1", "2025-01-02 00:00:00+00:00", 1.0, None),
            (None, "ch_2", "2025-01-02 00:00:00+00:00", 1.0, None), ("u2", "ch_3", "not a date", float("nan"), None),
            ("u3", "ch_4", "2025-01-03 10:00:00-05:00", float("nan"), "CARD_DECLINED")]
    df = _attempts(spark, rows).withColumn("received_at", F.current_timestamp())
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(src, "part1"))
    paths = ingest_attempts(spark, os.path.join(src, "part1"), target)
    first = sorted(tuple(r) for r in read_clean(spark, paths).select("user_id", "transaction_id").collect())
    paths = ingest_attempts(spark, os.path.join(src, "part1"), target)
    second = read_clean(spark, paths)
    assert first == [("u1", "ch_1"), ("u3", "ch_4")]
    assert sorted(tuple(r) for r in second.select("user_id", "transaction_id").collect()) == first
    from retention.streaming.ingest import read_quarantine

    q = read_quarantine(spark, paths)
    assert q.count() == 2
    u3 = second.where("user_id = 'u3'").collect()[0]
    assert u3["amount_in_usd"] is None and str(u3["event_time"]) == "2025-01-03 15:00:00"


def test_features_do_not_depend_on_partitioning(spark):
    from retention.sources.tables import load_sources
    from tests.conftest import data_root

    b = load_sources(spark, data_root("odd"))
    shuffled = SourceBundle(*[b.table(n).repartition(7) for n in ("subscribers", "user_properties", "quiz_answers", "payment_attempts", "purchases")])
    from tests.conftest import assert_same_rows

    # Sums of doubles may differ in the last bits with another row order, hence the tolerance.
    assert_same_rows(user_features(shuffled).toPandas(), user_features(b).toPandas())


def test_feature_plan_stays_on_the_jvm(spark):
    from tests.conftest import data_root
    from retention.plans.features import build_user_features

    plan = build_user_features(spark, data_root("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "FileScan parquet" in plan
