"""Model jobs from end to end on the smallest sample, with a short schedule."""

from pyspark.sql import functions as F

from retention.config import BoostSettings
from retention.plans import modeling
from tests.conftest import data_root

SHORT = BoostSettings(rounds=6, depth=3, rate=0.3, patience=2)


def test_fold_predictions_explain_the_metrics(spark):
    root = data_root("sf0.001")
    metrics = modeling.walk_forward_evaluation(spark, root, SHORT).collect()
    rows = modeling.walk_forward_predictions(spark, root).cache()
    assert rows.count() == rows.select("user_id").distinct().count()
    for m in metrics:
        column = "raw_predicted" if m["variant"] == "raw_argmax" else "adjusted_predicted"
        fold = rows.where(F.col("fold") == m["fold"])
        assert fold.count() == m["evaluation_rows"]
        right = fold.where(F.col("actual") == F.col(column)).count() / m["evaluation_rows"]
        assert abs(right - m["accuracy"]) < 1e-9
    reach = modeling.campaign_reach_job(spark, root).where("percent = 100").collect()
    last = rows.where("fold = 2")
    assert {r["churn_type"]: (r["contacted"], r["reached"]) for r in reach} == {c: (last.count(), last.where(F.col("actual") == c).count()) for c in ("vol_churn", "invol_churn")}
    quality = modeling.segment_quality_job(spark, root)
    totals = {tuple(r) for r in quality.groupBy("feature").agg(F.sum("correct"), F.sum("support")).drop("feature").collect()}
    assert len(totals) == 1


def test_aging_starts_from_each_model_s_own_fold(spark):
    root = data_root("sf0.001")
    own = {r["fold"]: r for r in modeling.walk_forward_evaluation(spark, root, SHORT).where("variant = 'tuning_selected_adjustment'").collect()}
    rows = {(r["model_fold"], r["evaluation_fold"]): r for r in modeling.model_aging(spark, root, SHORT).collect()}
    assert set(rows) == {(m, e) for e in range(3) for m in range(e + 1)}
    for (model, fold), r in rows.items():
        assert r["evaluation_rows"] == own[fold]["evaluation_rows"]
        assert abs(r["f1_loss"] - (own[fold]["weighted_f1"] - r["weighted_f1"])) < 1e-9
        assert model != fold or (r["f1_loss"] == 0 and abs(r["accuracy"] - own[fold]["accuracy"]) < 1e-9)
        assert model == fold or r["age_days"] > rows[model, model]["age_days"] >= 0


def test_roles_are_read_without_a_join(spark):
    ws = modeling.workspace(spark, data_root("sf0.001"))
    for filled, table in ((True, ws.features), (False, ws.raw)):
        role = ws.role(1, "tuning", filled)
        assert "Join" not in role._jdf.queryExecution().optimizedPlan().toString()
        users = ws.folds.where("fold = 1 AND role = 'tuning'").select("user_id")
        expected = table.join(users, "user_id").select(*role.columns)
        assert role.count() == users.count() and role.exceptAll(expected).isEmpty() and set(role.columns) == set(table.columns)
