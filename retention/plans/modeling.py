"""Model jobs: fold evaluation, walk-forward evaluation, training and locking a model, scoring with it.

The feature table is built once per job and written to the cluster's shared
checkpoint folder, so every fit reads it without recomputing the whole
feature lineage, and nothing stays cached after the job.  Only round scores, multipliers and metric rows reach the driver.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retention import config
from retention.config import BoostSettings
from retention.operators import decisions as DEC
from retention.operators import metrics as MET
from retention.operators import models as MD
from retention.operators.clock import MICROS_PER_DAY
from retention.operators.reach import campaign_reach
from retention.operators.segment_quality import segment_quality
from retention.operators.prepare import FeatureSpec, align_schema, feature_spec, fill_features, select_feature_groups
from retention.plans import cohorts as CO
from retention.plans.features import first_properties, kept_user_features, sources
from retention.session import keep, latest_run, run_folder
from retention.sources.tables import SourceBundle

ID, LABEL, SPLIT = config.ID_COL, config.LABEL_COL, config.SPLIT_COL
CLASSES = config.CLASSES

def run_parallel(tasks, workers: int = 8) -> list:
    """Run independent fits (folds, variants) as concurrent Spark jobs from driver threads; results keep task order.

    Small cohorts leave most executor slots idle during a single fit, so
    independent fits share the cluster instead of queueing.
    """
    from concurrent.futures import ThreadPoolExecutor

    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))


@dataclass
class Workspace:
    """Features, feature spec and folds of one job, computed once."""

    spark: SparkSession
    bundle: SourceBundle
    raw: DataFrame  # with missing values
    features: DataFrame  # with missing values filled
    spec: FeatureSpec
    folds: DataFrame
    fold_sizes: dict
    days: int
    members: tuple[DataFrame, DataFrame]  # every fold's users, one folder per fold and role: as in ``raw`` and as in ``features``

    def role(self, fold: int, role: str, filled: bool = True) -> DataFrame:
        return self.members[filled].where((F.col("fold") == fold) & (F.col("role") == role)).drop("fold", "role")

    def labelled(self) -> DataFrame:
        return self.features.where(F.col(SPLIT) == "train")

    def test_users(self) -> DataFrame:
        return self.features.where(F.col(SPLIT) == "test")


def workspace(spark: SparkSession, root: str, days: int = config.WINDOW_DAYS, bundle: SourceBundle | None = None,
              folds: DataFrame | None = None, features: DataFrame | None = None) -> Workspace:
    """Features and folds of the tables under ``root``; what another job has built already can be handed in."""
    b = bundle or sources(spark, root)
    saved = kept_user_features(b, days) if features is None else keep(features)
    spec = feature_spec(saved)
    finite = {c: F.expr(f"if(abs(cast(`{c}` AS double)) < double('infinity'), cast(`{c}` AS double), NULL)") for c in spec.numeric}
    raw = saved.withColumns(finite)
    fr = folds if folds is not None else keep(CO.folds(b).select("fold", ID, "role", "signup", "rank"))
    sizes = {(r["fold"], r["role"]): r["n"] for r in fr.groupBy("fold", "role").agg(F.count(F.lit(1)).alias("n")).collect()}
    # Every fit and score reads one role's users; they are joined to their features once for all.
    members = keep(saved.join(fr.select(ID, "fold", "role"), ID), by=("fold", "role"))
    # Filling takes saved numbers as they are: on top of ``finite``, every column's expression would be repeated many times over.
    filled = fill_features(saved, spec), fill_features(members, spec)
    return Workspace(spark, b, raw, filled[0], spec, fr, sizes, days, (members.withColumns(finite), filled[1]))


@dataclass
class FoldResult:
    fold: int
    best_round: int
    multipliers: dict
    raw_tuning_f1: float
    tuning_f1: float
    evaluation: DataFrame  # id, label, p_<class>, raw_pred, adjusted_pred
    model: MD.BoostedModel


def evaluate_fold(ws: Workspace, fold: int, settings: BoostSettings, spec: FeatureSpec | None = None, adjust: bool = True,
                  label: str = LABEL) -> FoldResult:
    """Fit on the fold's train role, pick the round and multipliers on tuning, score evaluation.

    Users without one of the class labels take no part in fitting and tuning.
    """
    spec = spec or ws.spec
    cols = [ID, label, *spec.columns]
    train = ws.role(fold, "train").select(*cols)
    tuning = ws.role(fold, "tuning").select(*cols).where(F.col(label).isin(*CLASSES))
    evaluation = ws.role(fold, "evaluation").select(*cols)
    model, scores, best = MD.fit_until_patience(train, tuning, spec, settings, ws.fold_sizes.get((fold, "train")), label)
    model.rounds = best
    tuned = {"not_churned": 1.0, "vol_churn": 1.0, "invol_churn": 1.0}
    raw_f1 = tuning_f1 = scores.where(F.col("round") == best).collect()[0]["weighted_f1"]
    if adjust:
        row = DEC.tune_multipliers(model.predict_proba(tuning), label=label).collect()[0]
        tuned.update({"vol_churn": row["vol_multiplier"], "invol_churn": row["invol_multiplier"]})
        tuning_f1 = row["weighted_f1"]
    probs = model.predict_proba(evaluation)
    scored = DEC.raw_decision(probs, out="raw_pred")
    scored = DEC.weighted_decision(scored, tuned, out="adjusted_pred")
    return FoldResult(fold, best, tuned, raw_f1, tuning_f1, scored, model)


def fold_metrics(result: FoldResult, variant_cols: dict[str, str], label: str = LABEL) -> DataFrame:
    """weighted F1, macro F1 and accuracy of each decision column, one row per variant."""
    parts = []
    for variant, col in variant_cols.items():
        m = MET.metric_record(result.evaluation, actual=label, predicted=col)
        parts.append(m.select(F.lit(result.fold).cast("int").alias("fold"), F.lit(variant).alias("variant"), "weighted_f1", "macro_f1", "accuracy", "users"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ jobs
def _last(ws: Workspace) -> int:
    return max(f for f, _ in ws.fold_sizes)


def _prediction_rows(result: FoldResult, predicted: str = "raw_pred") -> DataFrame:
    return result.evaluation.select(ID, F.col(LABEL).alias("actual"), "p_not_churned", "p_vol_churn", "p_invol_churn",
                                    F.col(predicted).alias("predicted"))


def boosted_classifier(spark: SparkSession, root: str, settings: BoostSettings = config.MAIN_MODEL) -> DataFrame:
    """The main model fitted on the last fold's train role; probabilities and raw decisions on its evaluation role.

    The model is saved with its feature names and classes.
    """
    ws = workspace(spark, root)
    f = _last(ws)
    cols = [ID, LABEL, *ws.spec.columns]
    model = MD.fit_once(ws.role(f, "train").select(*cols), ws.spec, settings, ws.fold_sizes.get((f, "train")))
    MD.save_model(model, os.path.join(run_folder(spark, root, "boosted_classifier"), "model"))
    probs = model.predict_proba(ws.role(f, "evaluation").select(*cols))
    return DEC.raw_decision(probs).select(ID, F.col(LABEL).alias("actual"), "p_not_churned", "p_vol_churn", "p_invol_churn", "predicted")


def best_iteration(spark: SparkSession, root: str, settings: BoostSettings = config.MAIN_MODEL) -> DataFrame:
    """Tuning weighted F1 after every boosting round fitted for the last fold, and the round early stopping keeps."""
    ws = workspace(spark, root)
    f = _last(ws)
    cols = [ID, LABEL, *ws.spec.columns]
    train, tuning = (ws.role(f, r).select(*cols) for r in ("train", "tuning"))
    _, staged, best = MD.fit_until_patience(train, tuning, ws.spec, settings, ws.fold_sizes.get((f, "train")))
    return staged.select(F.col("round").cast("int").alias("round"), "weighted_f1", "macro_f1", "accuracy",
                         (F.col("round") == best).alias("chosen"))


def simple_baseline(spark: SparkSession, root: str, settings: BoostSettings = config.MAIN_MODEL) -> DataFrame:
    """The main learner on the small feature group, early-stopped on tuning weighted F1."""
    ws = workspace(spark, root)
    spec = select_feature_groups(ws.spec, ["simple"])
    res = evaluate_fold(ws, _last(ws), settings, spec, adjust=False)
    return _prediction_rows(res)


def logistic_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Multinomial logistic baseline on the last fold."""
    ws = workspace(spark, root)
    f = _last(ws)
    cols = [ID, LABEL, *ws.spec.columns]
    model = MD.fit_logistic(ws.role(f, "train", filled=False).select(*cols), ws.spec)
    probs = model.predict_proba(ws.role(f, "evaluation", filled=False).select(*cols))
    return DEC.raw_decision(probs).select(ID, F.col(LABEL).alias("actual"), "p_not_churned", "p_vol_churn", "p_invol_churn", "predicted")


# Four levels make 16 leaves at most.
TREE_BASELINE = BoostSettings(rounds=180, depth=4, rate=0.08, l2=1.0, random_strength=0.0, min_rows_per_leaf=30)


def ordinal_frame(train: DataFrame, df: DataFrame, spec: FeatureSpec) -> tuple[DataFrame, DataFrame, FeatureSpec]:
    """Text as its index among sorted training levels (unseen or missing -1), numbers imputed by training median."""
    from retention.operators.encoding import fit_impute, ordinal_encode, ordinal_levels

    levels = ordinal_levels(train, spec.categorical)
    medians = fit_impute(train, spec.numeric, [])

    def encode(x: DataFrame) -> DataFrame:
        for c in spec.categorical:
            code = F.when(F.col(c).isNull(), -1).otherwise(F.col(f"_ord_{c}"))
            x = ordinal_encode(x, levels, c, f"_ord_{c}").withColumn(c, code.cast("double")).drop(f"_ord_{c}")
        return x.withColumns({c: F.coalesce(F.col(c), F.lit(float(v or 0.0))) for c, v in medians.items()})

    return encode(train), encode(df), FeatureSpec(spec.columns, ())


def tree_baseline(spark: SparkSession, root: str, settings: BoostSettings = TREE_BASELINE) -> DataFrame:
    """Boosted trees on ordinal-coded features of the last fold."""
    ws = workspace(spark, root)
    f = _last(ws)
    cols = [ID, LABEL, *ws.spec.columns]
    train, ev, spec = ordinal_frame(*(ws.role(f, r, filled=False).select(*cols) for r in ("train", "evaluation")), ws.spec)
    model = MD.fit_boosted(train, spec, settings, rows=ws.fold_sizes.get((f, "train")))
    return DEC.raw_decision(model.predict_proba(ev)).select(
        ID, F.col(LABEL).alias("actual"), "p_not_churned", "p_vol_churn", "p_invol_churn", "predicted")


def walk_forward(ws: Workspace, settings: BoostSettings, spec: FeatureSpec | None = None, folds=None,
                 seed_offset: bool = True) -> tuple[DataFrame, list[FoldResult]]:
    chosen = list(folds if folds is not None else sorted({f for f, _ in ws.fold_sizes}))

    def task(f: int):
        def run():
            s = BoostSettings(**{**settings.__dict__, "seed": settings.seed + (f if seed_offset else 0)})
            res = evaluate_fold(ws, f, s, spec)
            m = fold_metrics(res, {"raw_argmax": "raw_pred", "tuning_selected_adjustment": "adjusted_pred"})
            # A few metric rows per fold: collected so that later jobs do not carry every fold's plan.
            return res, m.collect(), m.schema
        return run

    outcome = run_parallel([task(f) for f in chosen])
    results = [r for r, _, _ in outcome]
    rows = ws.spark.createDataFrame([row for _, rs, _ in outcome for row in rs], outcome[0][2])
    return rows, results


def walk_forward_evaluation(spark: SparkSession, root: str, settings: BoostSettings = config.MAIN_MODEL) -> DataFrame:
    """Main model on the three folds with raw and tuned decisions; writes predictions, confusion matrices and a summary."""
    ws = workspace(spark, root)
    metrics, results = walk_forward(ws, settings)
    out = run_folder(spark, root, "walk_forward_evaluation")
    preds = None
    for r in results:
        p = r.evaluation.select(F.lit(r.fold).cast("int").alias("fold"), ID, F.col(LABEL).alias("actual"), "raw_pred", "adjusted_pred",
                                *[f"p_{c}" for c in CLASSES], *[f"score_{c}" for c in CLASSES])
        preds = p if preds is None else preds.unionByName(p)
    preds.write.partitionBy("fold").parquet(os.path.join(out, "predictions"))
    saved = spark.read.parquet(os.path.join(out, "predictions"))
    long = saved.select("fold", "actual", F.explode(F.array(
        F.struct(F.lit("raw_argmax").alias("variant"), F.col("raw_pred").alias("predicted")),
        F.struct(F.lit("tuning_selected_adjustment").alias("variant"), F.col("adjusted_pred").alias("predicted")),
    )).alias("_v")).select("fold", "actual", "_v.*")
    MET.confusion_matrix(long, actual="actual", by=["fold", "variant"]).write.parquet(os.path.join(out, "confusion_matrices"))
    MET.metric_summary(metrics, by=["variant"]).write.parquet(os.path.join(out, "summary"))
    sizes = ws.spark.createDataFrame(
        [(f, ws.fold_sizes.get((f, "train"), 0), ws.fold_sizes.get((f, "tuning"), 0), ws.fold_sizes.get((f, "evaluation"), 0))
         for f in sorted({f for f, _ in ws.fold_sizes})],
        "fold int, train_rows long, tuning_rows long, evaluation_rows long",
    )
    return metrics.drop("users").join(sizes, "fold")


def fold_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The saved predictions of the walk-forward evaluation, which runs first if there are none for these tables."""
    if latest_run(spark, root, "walk_forward_evaluation", "summary") is None:
        walk_forward_evaluation(spark, root)
    return spark.read.parquet(os.path.join(latest_run(spark, root, "walk_forward_evaluation", "summary"), "predictions"))


def walk_forward_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The main model's prediction for every evaluation user of the three folds, with both decisions."""
    return fold_predictions(spark, root).select(
        F.col("fold").cast("int").alias("fold"), ID, "actual", F.col("raw_pred").alias("raw_predicted"), F.col("adjusted_pred").alias("adjusted_predicted"),
        *[F.col(f"p_{c}").alias(f"prob_{c}") for c in CLASSES], *[f"score_{c}" for c in CLASSES])


def _last_fold_predictions(spark: SparkSession, root: str) -> DataFrame:
    predictions = fold_predictions(spark, root)
    return predictions.where(F.col("fold") == predictions.agg(F.max("fold")).collect()[0][0])


def campaign_reach_job(spark: SparkSession, root: str) -> DataFrame:
    """How many churners a campaign of any size reaches when it contacts the last fold's users by falling churn probability."""
    return campaign_reach(_last_fold_predictions(spark, root), ("vol_churn", "invol_churn"))


def model_aging(spark: SparkSession, root: str, settings: BoostSettings = config.MAIN_MODEL) -> DataFrame:
    """Quality of each fold's model on its own and on every later fold's evaluation users, and what its age costs.

    Rounds and multipliers stay those of the model's own fold.
    """
    ws = workspace(spark, root)
    _, results = walk_forward(ws, settings)
    evaluated = {r.fold: keep(ws.role(r.fold, "evaluation").select(ID, LABEL, *ws.spec.columns)) for r in results}
    scored = None
    for r in results:
        for fold, users in evaluated.items():
            if fold >= r.fold:
                part = DEC.weighted_decision(r.model.predict_proba(users), r.multipliers).select(
                    F.lit(r.fold).cast("int").alias("model_fold"), F.lit(fold).cast("int").alias("evaluation_fold"), LABEL, "predicted")
                scored = part if scored is None else scored.unionByName(part)
    quality = MET.metric_record(scored, by=["model_fold", "evaluation_fold"])
    times = ws.folds.groupBy("fold").agg(
        F.max(F.when(F.col("role") == "tuning", F.unix_micros("signup"))).alias("trained_until"),
        F.min(F.when(F.col("role") == "evaluation", F.unix_micros("signup"))).alias("evaluated_from"),
        F.count_if(F.col("role") == "evaluation").alias("evaluation_rows"))
    # Six rows: one per pair of folds.
    own = F.max(F.when(F.col("model_fold") == F.col("evaluation_fold"), F.col("weighted_f1"))).over(Window.partitionBy("evaluation_fold"))
    return (
        quality.withColumn("f1_loss", own - F.col("weighted_f1"))
        .join(times.select(F.col("fold").alias("model_fold"), "trained_until"), "model_fold")
        .join(times.select(F.col("fold").alias("evaluation_fold"), "evaluated_from", "evaluation_rows"), "evaluation_fold")
        .select("model_fold", "evaluation_fold", "evaluation_rows", ((F.col("evaluated_from") - F.col("trained_until")) / MICROS_PER_DAY).alias("age_days"),
                "weighted_f1", "macro_f1", "accuracy", "f1_loss")
    )


def segment_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of the last fold's adjusted predictions per plan, country and channel, class by class."""
    scored = _last_fold_predictions(spark, root).select(ID, "actual", F.col("adjusted_pred").alias("predicted"))
    profiles = first_properties(sources(spark, root)).select(ID, *config.PROFILE_CATEGORIES)
    return segment_quality(scored.join(profiles, ID, "left"), config.PROFILE_CATEGORIES)
