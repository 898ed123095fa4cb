"""Explanation jobs: exact tree attributions and permutation importance of the main model's fold fits,
top contributors, recommended actions and per-user insights.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retention import config
from retention.config import BoostSettings
from retention.operators import calibration as CAL
from retention.operators import decisions as DEC
from retention.operators import drift as DR
from retention.operators import explain as EX
from retention.operators.playbook import recommend_actions as playbook
from retention.operators.prepare import select_feature_groups
from retention.operators.treeshap import tree_attributions
from retention.plans.cohorts import cohorts
from retention.plans.modeling import FoldResult, Workspace, evaluate_fold, fold_predictions, run_folder, run_parallel, workspace
from retention.plans.training import train_and_lock
from retention.session import keep, latest_run
from retention.sources.tables import write_table

ID, LABEL, SPLIT = config.ID_COL, config.LABEL_COL, config.SPLIT_COL
CLASSES = config.CLASSES
SAMPLE_USERS = 1500
NOTE = "Actions follow business rules over the user's features; they are not the model's attribution."


def _fold_results(ws: Workspace, folds: list[int] | None = None, settings: BoostSettings = config.MAIN_MODEL) -> list[FoldResult]:
    """Per fold: the main model fitted on train, with its round and multipliers chosen on tuning (fits run concurrently)."""
    chosen = folds if folds is not None else sorted({f for f, _ in ws.fold_sizes})
    return run_parallel([lambda f=f: evaluate_fold(ws, f, replace(settings, seed=settings.seed + f)) for f in chosen])


def _attributions(ws: Workspace, sample: int | None = None, results: list[FoldResult] | None = None) -> DataFrame:
    parts = None
    for result in results or _fold_results(ws):
        ev = ws.role(result.fold, "evaluation").select(ID, *ws.spec.columns)
        if sample is not None:
            ev = ev.join(EX.sample_users(ev, sample), ID, "inner")
        a = tree_attributions(result.model, ev).withColumn("fold", F.lit(result.fold).cast("int"))
        parts = a if parts is None else parts.unionByName(a)
    return parts


def attribution_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Per-user exact tree attributions of each fold's main model on its evaluation users, summarized per fold, class and feature.

    The per-user table is written to the run folder; the summary is returned.
    """
    ws = workspace(spark, root)
    attr = _attributions(ws)
    folder = run_folder(spark, root, "attribution_analysis")
    attr.write.partitionBy("fold").parquet(os.path.join(folder, "attributions"))
    saved = spark.read.parquet(os.path.join(folder, "attributions"))
    return EX.attribution_importance(saved)


def tree_attributions_job(spark: SparkSession, root: str, settings: BoostSettings = config.MAIN_MODEL) -> DataFrame:
    """Every last-fold evaluation user's exact attributions under that fold's main model, per class and feature, bias included."""
    ws = workspace(spark, root)
    result = _fold_results(ws, [max(f for f, _ in ws.fold_sizes)], settings)[0]
    ev = ws.role(result.fold, "evaluation").select(ID, *ws.spec.columns)
    return tree_attributions(result.model, ev).withColumn("fold", F.lit(result.fold).cast("int"))


def attribution_importance(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute attribution per fold, class and feature over at most 1,500 sampled evaluation users."""
    return EX.attribution_importance(_attributions(workspace(spark, root), SAMPLE_USERS))


def attribution_stability(spark: SparkSession, root: str) -> DataFrame:
    """How stable each feature's mean absolute attribution over all evaluation users is across folds."""
    return EX.attribution_stability(EX.attribution_importance(_attributions(workspace(spark, root))))


def fold_importances(ws: Workspace, settings: BoostSettings = config.MAIN_MODEL) -> tuple[DataFrame, DataFrame]:
    """Attribution strength per fold, class and feature, and permutation drops per fold and feature, of the same fits."""
    results = _fold_results(ws, settings=settings)
    return EX.attribution_importance(_attributions(ws, results=results)), _permutation(ws, results)


def _permutation(ws: Workspace, results: list[FoldResult] | None = None) -> DataFrame:
    """Permutation importance of each fold's main model, the folds scored concurrently."""

    def fold_drops(result: FoldResult) -> DataFrame:
        ev = ws.role(result.fold, "evaluation").select(ID, LABEL, *ws.spec.columns)
        p = EX.permutation_importance(result.model, ev, list(ws.spec.columns), result.multipliers)
        p = p.withColumn("fold", F.lit(result.fold).cast("int"))
        return ws.spark.createDataFrame(p.collect(), p.schema)  # one row per feature

    parts = run_parallel([lambda r=r: fold_drops(r) for r in results or _fold_results(ws)])
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def permutation_importance(spark: SparkSession, root: str) -> DataFrame:
    """F1 drops per fold and feature when the feature is permuted over the evaluation cohort, multipliers fixed."""
    return _permutation(workspace(spark, root)).select("fold", "feature", "weighted_f1_drop", "macro_f1_drop",
                                                        *[f"f1_drop_{c}" for c in CLASSES])


def top_features(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """The k features with the largest fold-mean weighted-F1 drop under permutation."""
    perm = permutation_importance(spark, root)
    mean = perm.groupBy("feature").agg(F.avg("weighted_f1_drop").alias("mean_weighted_f1_drop"), F.avg("macro_f1_drop").alias("mean_macro_f1_drop"))
    w = Window.orderBy(F.desc("mean_weighted_f1_drop"), "feature")
    return mean.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "rank", "feature", "mean_weighted_f1_drop", "mean_macro_f1_drop")


def important_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each categorical feature has drifted since training, next to how much the main model relies on it.

    Reliance is the fall of weighted F1 when the feature is shuffled, as the
    mean over folds, and its place among all features.
    """
    ws = workspace(spark, root)
    drops = _permutation(ws).groupBy("feature").agg(F.avg("weighted_f1_drop").alias("weighted_f1_drop"))
    # One row per feature.
    place = F.row_number().over(Window.orderBy(F.desc("weighted_f1_drop"), "feature")).cast("int")
    tagged = cohorts(ws.bundle, ws.folds).join(ws.raw.select(ID, *config.DRIFT_FEATURES), ID)
    drift = DR.categorical_drift(DR.cohort_distribution(tagged, config.DRIFT_FEATURES))
    return drift.join(drops.withColumn("importance_rank", place), "feature").select(
        "feature", "cohort", "divergence", "cohort_size", "base_size", "weighted_f1_drop", "importance_rank")


def calibrate_probabilities(spark: SparkSession, root: str, settings: BoostSettings = config.MAIN_MODEL) -> DataFrame:
    """Calibrated class probabilities of the last fold's tuning and evaluation users, one row per user and class.

    Learned on tuning users.  The step functions are saved for new scores,
    with a table of predicted against observed rates of evaluation users.
    """
    ws = workspace(spark, root)
    result = _fold_results(ws, [max(f for f, _ in ws.fold_sizes)], settings)[0]
    users = ws.folds.where((F.col("fold") == result.fold) & F.col("role").isin("tuning", "evaluation")).select(ID, "role")
    scored = keep(result.model.predict_proba(ws.features.join(users, ID), keep=(ID, "role", LABEL)))
    fits = CAL.fit_calibration(scored.where("role = 'tuning'"))
    folder = run_folder(spark, root, "calibrate_probabilities")
    for c, fit in fits.items():
        fit.save(os.path.join(folder, "calibration", c))
    rows = CAL.class_rows(CAL.calibrate(scored, fits), [ID, "role"])
    write_table(CAL.reliability(rows.where("role = 'evaluation'")), os.path.join(folder, "reliability"))
    return rows.select(ID, "class", "role", "is_class", "raw_probability", "calibrated_rate", "probability")


def _locked_contributors(spark: SparkSession, root: str, pred: DataFrame, feats: DataFrame) -> DataFrame:
    """Top and bottom attributions of the locked model for the test users in ``pred``."""
    from retention.operators import models as MD
    from retention.operators.prepare import align_schema
    from retention.plans.training import locked_run, saved_feature_list

    model, _ = MD.load_model(os.path.join(locked_run(spark, root), "model"), expected=saved_feature_list(spark, root))
    test = align_schema(feats.where(F.col(SPLIT) == "test"), model.spec).select(ID, *model.spec.columns)
    attr = tree_attributions(model, test)
    return EX.top_contributors(attr, pred.select(ID, F.col("predicted_class").alias("predicted")), test, model.spec.numeric)


def top_contributors(spark: SparkSession, root: str) -> DataFrame:
    """For every test-split user scored by the locked model: the three highest and three lowest attributions
    toward its adjusted prediction, with the feature's value.  Locks a model first when none is saved.
    """
    from retention.plans.features import sources, user_features

    pred = _locked_predictions(spark, root)
    return _locked_contributors(spark, root, pred, user_features(sources(spark, root)))


def wide_contributors(contributors: DataFrame, k: int = 3) -> DataFrame:
    """One row per user: ``top_<i>_*`` and ``bottom_<i>_*`` feature, value and contribution columns (one shuffle)."""
    cells = []
    for direction in ("top", "bottom"):
        for i in range(1, k + 1):
            hit = (F.col("direction") == direction) & (F.col("rank") == i)
            cells += [F.max(F.when(hit, F.col(c))).alias(f"{direction}_{i}_{c}") for c in ("feature", "value", "contribution")]
    return contributors.groupBy(ID).agg(*cells)


def _locked_predictions(spark: SparkSession, root: str) -> DataFrame:
    run = latest_run(spark, root, "train_and_lock", "predictions_detailed")
    if run is None:
        train_and_lock(spark, root)
        run = latest_run(spark, root, "train_and_lock", "predictions_detailed")
    return spark.read.parquet(os.path.join(run, "predictions_detailed"))


def recommend_actions(spark: SparkSession, root: str) -> DataFrame:
    """Three (signal, action) pairs for every test-split user scored by the locked model."""
    from retention.plans.features import sources, user_features

    pred = _locked_predictions(spark, root)
    feats = user_features(sources(spark, root))
    out = playbook(pred.select(ID, "predicted_class").join(feats, ID, "left"))
    return out.select(ID, "predicted_class", *[f"{k}_{i}" for i in (1, 2, 3) for k in ("signal", "action")])


def user_insights(spark: SparkSession, root: str, attributions: bool = True) -> DataFrame:
    """Per scored user: prediction, priority band and margin, probabilities, decision scores, three actions and a note;
    with ``attributions``, also the three strongest attributions for and against the prediction.
    """
    from retention.plans.features import sources, user_features

    pred = _locked_predictions(spark, root)
    feats = user_features(sources(spark, root))
    banded = DEC.priority_band(pred)
    acted = playbook(banded.join(feats.drop(*[c for c in banded.columns if c != ID]), ID, "left"))
    out = acted.select(
        ID, "predicted_class", "band", "margin", *[f"prob_{c}" for c in CLASSES], *[f"score_{c}" for c in CLASSES],
        *[f"{k}_{i}" for i in (1, 2, 3) for k in ("signal", "action")], F.lit(NOTE).alias("note"),
    )
    if attributions:
        out = out.join(wide_contributors(_locked_contributors(spark, root, pred, feats)), ID, "left")
    return out


def select_feature_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """The feature table projected to the payment and quiz families, in feature order without repeats."""
    ws_feats = workspace(spark, root)
    spec = select_feature_groups(ws_feats.spec, ["payment", "quiz", "attempts"])
    return ws_feats.features.select(ID, *spec.columns)


def fill_and_align_features(spark: SparkSession, root: str) -> DataFrame:
    """Test-split features filled (text ``unknown``, numbers 0) and put in the column order saved with the locked model.

    Locks a model first when none is saved.
    """
    from retention.operators.prepare import align_schema
    from retention.plans.features import sources, user_features
    from retention.plans.training import saved_feature_list

    _locked_predictions(spark, root)
    feats = user_features(sources(spark, root))
    return align_schema(feats.where(F.col(SPLIT) == "test"), saved_feature_list(spark, root))


def error_analysis(spark: SparkSession, root: str) -> DataFrame:
    """The last fold's adjusted walk-forward predictions: five error tables written to the run folder.

    Transitions, numeric profiles, segment lifts, confident errors (raw
    probability at least 0.70) and per-class error counts; the transitions
    are returned.  Runs the walk-forward evaluation first when its
    predictions are missing.
    """
    from retention.operators import errors as ER
    from retention.operators import metrics as MET
    from retention.plans.features import sources, user_features

    preds = fold_predictions(spark, root)
    last = preds.agg(F.max("fold")).collect()[0][0]
    scored = preds.where(F.col("fold") == last).select(
        ID, "actual", F.col("adjusted_pred").alias("predicted"),
        F.greatest(*[F.col(f"p_{c}") for c in CLASSES]).alias("max_probability"))
    feats = user_features(sources(spark, root)).drop(LABEL, SPLIT)
    enriched = ER.with_transition(scored.join(feats, ID, "left"))
    out = run_folder(spark, root, "error_analysis")
    transitions = ER.error_transitions(scored)
    transitions.write.parquet(os.path.join(out, "transitions"))
    ER.error_numeric_profile(enriched, config.NUMERIC_ERROR_FEATURES).write.parquet(os.path.join(out, "numeric_profile"))
    ER.error_segment_lift(enriched, config.CATEGORICAL_ERROR_FEATURES).write.parquet(os.path.join(out, "segment_lift"))
    ER.confident_errors(enriched, 0.70, ["subscription_plan", "country_code"]).write.parquet(os.path.join(out, "confident_errors"))
    MET.class_error_counts(scored, actual="actual").write.parquet(os.path.join(out, "class_error_counts"))
    return spark.read.parquet(os.path.join(out, "transitions"))
