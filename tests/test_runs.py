"""Saved runs, stored metrics, checked joins and calibration, on small tables and short schedules.

Metric rows and scores below are made up for the tests.
"""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from retention.config import CLASSES, BoostSettings
from retention.operators.properties import CardinalityError, CheckedJoins
from retention.plans import explain, studies
from retention.plans.cohorts import fold_bounds_job
from retention.plans.metric_store import current_metrics, replace_metrics
from retention.session import keep, run_folder
from tests.conftest import data_root

SHORT = BoostSettings(rounds=6, depth=3, rate=0.3, patience=2)


def _metrics(spark, *rows):
    return spark.createDataFrame(rows, "model string, fold int, weighted_f1 double")


def test_upserts_at_once_keep_each_others_rows(spark, tmp_path):
    root = str(tmp_path)
    replace_metrics(spark, root, _metrics(spark, ("old", 0, 0.1), ("old", 1, 0.2), ("tree", 0, 0.3), ("tree", 1, 0.4)))
    fresh = [_metrics(spark, ("tree", 0, 0.5)), *[_metrics(spark, (f"model-{i}", 0, i / 10)) for i in range(3)]]
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda f: replace_metrics(spark, root, f), fresh))
    want = {("old", 0, 0.1), ("old", 1, 0.2), ("tree", 0, 0.5), ("model-0", 0, 0.0), ("model-1", 0, 0.1), ("model-2", 0, 0.2)}
    assert {tuple(r) for r in current_metrics(spark, root).collect()} == want
    assert current_metrics(spark, str(tmp_path / "other")) is None


def test_stored_metrics_of_baselines(spark):
    got = studies.upsert_metrics(spark, data_root("sf0.001")).collect()
    assert {(r["model"], r["fold"]) for r in got} == {(m, f) for m in ("majority", "stratified") for f in range(3)}


def test_checked_joins(spark):
    left = spark.createDataFrame([("a",), ("b",), ("c",)], "user_id string")
    plans = spark.createDataFrame([("a", 1), ("c", 2)], "user_id string, plan int")
    joins = CheckedJoins(left)
    joins.join(plans, "user_id", "plans")
    assert keep(joins.table).count() == 3 and joins.verify() == 3
    again = CheckedJoins(left)
    again.join(plans, "user_id", "plans")
    again.join(plans.union(plans.where("plan = 2")).withColumnRenamed("plan", "twice"), "user_id", "plans loaded twice")
    keep(again.table)
    with pytest.raises(CardinalityError, match="3 rows became 4 when joined with plans loaded twice"):
        again.verify()


def test_studies_stay_within_300_rounds():
    assert studies.STUDY_MODEL.rounds == 300
    for study in (studies.ablation_study, studies.observation_window_study, studies.challenger_window_evaluation, studies.seed_ensemble_study):
        assert study.__defaults__[0] is studies.STUDY_MODEL


def test_window_study(spark):
    got = studies.observation_window_study(spark, data_root("sf0.001"), SHORT).collect()
    assert {(r["window_days"], r["fold"], r["feature_count"]) for r in got} == {(d, f, n) for d, n in ((1, 82), (3, 86), (7, 90), (14, 94)) for f in (0, 1)}


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_calibrated_probabilities(spark, sample):
    rows = explain.calibrate_probabilities(spark, data_root(sample), SHORT).cache()
    per_user = rows.groupBy("user_id").agg(F.sum("probability").alias("total"), F.count("*").alias("n"))
    assert per_user.where("abs(total - 1) > 1e-9 or n != 3").count() == 0
    labelled = rows.where("role = 'tuning'").groupBy("user_id").agg(F.max("is_class").alias("known")).where("known = 1")
    for r in rows.where("role = 'tuning'").join(labelled, "user_id", "left_semi").groupBy("class").agg(
        F.avg("calibrated_rate").alias("rate"), F.avg("is_class").alias("seen"),
        F.avg(F.pow(F.col("calibrated_rate") - F.col("is_class"), 2)).alias("after"), F.avg(F.pow(F.col("raw_probability") - F.col("is_class"), 2)).alias("before"),
    ).collect():
        assert abs(r["rate"] - r["seen"]) < 0.01 and r["after"] <= r["before"] + 0.001
    for c in CLASSES:
        rates = [r["calibrated_rate"] for r in rows.where(F.col("class") == c).orderBy("raw_probability").collect()]
        assert all(a <= b + 1e-12 for a, b in zip(rates, rates[1:])) and 0 <= rates[0] and rates[-1] <= 1


def test_studies_run_on_one_set_of_features(spark, tmp_path, monkeypatch):
    root, built, ran = str(tmp_path), [], []
    monkeypatch.setattr(studies, "workspace", lambda *_: built.append(object()) or built[-1])

    def runner(study):
        def run(spark, root, ws):
            ran.append((study, ws))
            spark.range(1).write.parquet(os.path.join(run_folder(spark, root, study), "summary"))
        return run

    runners = {study: runner(study) for study in ("first_study", "second_study")}
    for _ in range(2):
        assert [s.count() for s in studies._summaries(spark, root, runners).values()] == [1, 1]
    assert len(built) == 1 and ran == [("first_study", built[0]), ("second_study", built[0])]
