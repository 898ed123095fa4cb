"""Model studies on the first two walk-forward folds, and the tables that compare them.

Folds 0 and 1 only, so the last fold plays no part in choosing features,
windows, seeds or settings.  Each study writes its per-fold metrics and a
mean/std summary to its run folder; the registry, contrasts and
leaderboard read those summaries (running a study first when its summary
is missing).
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retention import config
from retention.config import BoostSettings
from retention.operators import baselines as BL
from retention.operators import decisions as DEC
from retention.operators import metrics as MET
from retention.operators import models as MD
from retention.operators.prepare import select_feature_groups
from retention.plans.features import features_by_window, sources
from retention.plans.metric_store import replace_metrics
from retention.plans.modeling import TREE_BASELINE, Workspace, evaluate_fold, ordinal_frame, run_folder, run_parallel, workspace
from retention.session import latest_run

ID, LABEL = config.ID_COL, config.LABEL_COL
CLASSES = config.CLASSES
STUDY_FOLDS = (0, 1)
# Studies compare variants, so shorter fits than the main model's are enough.
STUDY_MODEL = replace(config.MAIN_MODEL, rounds=300, patience=60)

# Feature-set variants: (name, included groups, excluded groups, tuned multipliers).
ABLATIONS = (
    ("basic", ("basic",), (), False),
    ("basic_plus_attempts", ("basic", "attempts"), (), False),
    ("basic_plus_quiz", ("basic", "quiz"), (), False),
    ("basic_plus_purchase", ("basic", "purchase"), (), False),
    ("basic_plus_temporal", ("basic", "temporal"), (), False),
    ("basic_plus_cross", ("basic", "cross"), (), False),
    ("all_minus_quiz", ("all",), ("quiz",), False),
    ("all_minus_payment", ("all",), ("payment",), False),
    ("all_minus_signup", ("all",), ("signup",), False),
    ("all_raw", ("all",), (), False),
    ("all_adjusted", ("all",), (), True),
)


def _metrics_row(result, fold: int, column: str) -> DataFrame:
    return MET.metric_record(result.evaluation, actual=LABEL, predicted=column).select(
        F.lit(fold).cast("int").alias("fold"), "weighted_f1", "macro_f1", "accuracy")


def _write(spark: SparkSession, root: str, study: str, metrics: DataFrame, by: list[str]) -> DataFrame:
    folder = run_folder(spark, root, study)
    metrics.write.parquet(os.path.join(folder, "metrics"))
    saved = spark.read.parquet(os.path.join(folder, "metrics"))
    MET.metric_summary(saved, by=by).write.parquet(os.path.join(folder, "summary"))
    return saved


def _union(parts: list[DataFrame]) -> DataFrame:
    """Stack small metric tables.

    Each part is a handful of metric rows at the end of a long plan (fit,
    score, aggregate); they are collected one at a time and stacked as
    plain rows, so no job carries the plans of every fit at once.
    """
    spark = parts[0].sparkSession
    schema = parts[0].schema
    rows = [r for p in parts for r in p.select(*schema.fieldNames()).collect()]
    return spark.createDataFrame(rows, schema)


def ablation_study(spark: SparkSession, root: str, settings: BoostSettings = STUDY_MODEL, ws: Workspace | None = None) -> DataFrame:
    """Eleven feature-set variants on folds 0 and 1; only ``all_adjusted`` applies tuned multipliers."""
    ws = ws or workspace(spark, root)

    def task(name, include, exclude, adjust, f):
        def run():
            spec = select_feature_groups(ws.spec, include, exclude)
            res = evaluate_fold(ws, f, settings, spec, adjust=adjust)
            col = "adjusted_pred" if adjust else "raw_pred"
            return _metrics_row(res, f, col).select(F.lit(name).alias("variant"), "fold",
                                                    F.lit(len(spec.columns)).alias("feature_count"), "weighted_f1", "macro_f1", "accuracy")
        return run

    parts = run_parallel([task(*v, f) for v in ABLATIONS for f in STUDY_FOLDS])
    return _write(spark, root, "ablation_study", _union(parts), ["variant"])


def _windows(spark: SparkSession, root: str, windows, folds, settings: BoostSettings, ws: Workspace | None) -> DataFrame:
    bundle, fold_rows, spaces = (ws.bundle, ws.folds, {}) if ws else (sources(spark, root), None, {})
    for days, features in features_by_window(bundle, windows).items():
        spaces[days] = workspace(spark, root, days, bundle, fold_rows, features)
        fold_rows = spaces[days].folds

    def task(days, f):
        def run():
            ws = spaces[days]
            res = evaluate_fold(ws, f, settings)
            return _metrics_row(res, f, "adjusted_pred").select(
                F.lit(days).cast("int").alias("window_days"), "fold", F.lit(len(ws.spec.columns)).alias("feature_count"),
                F.lit(ws.fold_sizes.get((f, "evaluation"), 0)).cast("long").alias("evaluation_rows"),
                "weighted_f1", "macro_f1", "accuracy")
        return run

    return _union(run_parallel([task(d, f) for d in windows for f in folds]))


def observation_window_study(spark: SparkSession, root: str, settings: BoostSettings = STUDY_MODEL, ws: Workspace | None = None) -> DataFrame:
    """Features rebuilt for 1, 3, 7 and 14-day windows, evaluated with adjusted decisions on folds 0 and 1."""
    out = _windows(spark, root, (1, 3, 7, 14), STUDY_FOLDS, settings, ws).drop("evaluation_rows")
    return _write(spark, root, "observation_window_study", out, ["window_days"])


def challenger_window_evaluation(spark: SparkSession, root: str, settings: BoostSettings = STUDY_MODEL, ws: Workspace | None = None) -> DataFrame:
    """The 3-day window against the 14-day window, once, on the last fold."""
    out = _windows(spark, root, (3, 14), (2,), settings, ws).drop("fold")
    folder = run_folder(spark, root, "challenger_window_evaluation")
    out.write.parquet(os.path.join(folder, "summary"))
    return spark.read.parquet(os.path.join(folder, "summary"))


def seed_ensemble_study(spark: SparkSession, root: str, settings: BoostSettings = STUDY_MODEL,
                        seeds=config.ENSEMBLE_SEEDS, ws: Workspace | None = None) -> DataFrame:
    """The main model with one seed against the mean of three seeds."""
    ws = ws or workspace(spark, root)
    parts = []
    for f in STUDY_FOLDS:
        cols = [ID, LABEL, *ws.spec.columns]
        tuning = ws.role(f, "tuning").select(*cols)
        evaluation = ws.role(f, "evaluation").select(*cols)
        tune_probs, eval_probs = [], []
        fits = run_parallel([lambda s=s: evaluate_fold(ws, f, replace(settings, seed=s), adjust=(s == seeds[0])) for s in seeds])
        for s, res in zip(seeds, fits):
            if s == seeds[0]:
                parts.append(_metrics_row(res, f, "adjusted_pred").select(F.lit("single_seed").alias("variant"), "fold", "weighted_f1", "macro_f1", "accuracy"))
            tune_probs.append(res.model.predict_proba(tuning))
            eval_probs.append(res.model.predict_proba(evaluation))
        labels_t = tuning.select(ID, LABEL)
        labels_e = evaluation.select(ID, LABEL)
        avg_t = DEC.average_probabilities(tune_probs).join(labels_t, ID)
        avg_e = DEC.average_probabilities(eval_probs).join(labels_e, ID)
        best = DEC.tune_multipliers(avg_t, label=LABEL).collect()[0]
        mult = {"not_churned": 1.0, "vol_churn": best["vol_multiplier"], "invol_churn": best["invol_multiplier"]}
        adjusted = DEC.weighted_decision(avg_e.drop("predicted"), mult)
        parts.append(MET.metric_record(adjusted, actual=LABEL).select(
            F.lit("seed_ensemble").alias("variant"), F.lit(f).cast("int").alias("fold"), "weighted_f1", "macro_f1", "accuracy"))
    return _write(spark, root, "seed_ensemble_study", _union(parts), ["variant"])


def hyperparameter_screen(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    """Four named settings on folds 0 and 1 with rounds picked on tuning and adjusted decisions."""
    ws = ws or workspace(spark, root)

    def task(name, s, f):
        def run():
            res = evaluate_fold(ws, f, s)
            return _metrics_row(res, f, "adjusted_pred").select(
                F.lit(name).alias("setting"), "fold", F.lit(res.best_round).cast("int").alias("best_round"),
                "weighted_f1", "macro_f1", "accuracy")
        return run

    parts = run_parallel([task(n, s, f) for n, s in config.SCREEN_SETTINGS.items() for f in STUDY_FOLDS])
    return _write(spark, root, "hyperparameter_screen", _union(parts), ["setting"])


# ------------------------------------------------------------------ baselines and the metric table
def _eval_metrics(pred: DataFrame, model: str, fold: int, predicted: str = "predicted", actual: str = "actual") -> DataFrame:
    return MET.metric_record(pred, actual=actual, predicted=predicted).select(
        F.lit(model).alias("model"), F.lit(fold).cast("int").alias("fold"), "weighted_f1", "macro_f1", "accuracy",
        F.col("users").alias("evaluation_rows"))


def baseline_metrics(ws: Workspace, models=None, settings: BoostSettings = config.MAIN_MODEL) -> DataFrame:
    wanted = set(models or ("majority", "stratified", "logistic", "tree", "simple_boosted", "raw_argmax", "tuning_selected_adjustment"))
    folds = sorted({f for f, _ in ws.fold_sizes})
    return _union([p for ps in run_parallel([lambda f=f: _fold_baselines(ws, f, wanted, settings) for f in folds]) for p in ps])


def _fold_baselines(ws: Workspace, f: int, wanted: set, settings: BoostSettings) -> list[DataFrame]:
    parts = []
    cols = [ID, LABEL, *ws.spec.columns]
    train = ws.role(f, "train").select(*cols)
    ev = ws.role(f, "evaluation").select(*cols)
    # The baselines fill missing values in their own way.
    gappy = [ws.role(f, r, filled=False).select(*cols) for r in ("train", "evaluation")]
    if "majority" in wanted:
        parts.append(_eval_metrics(BL.majority_baseline(train, ev), "majority", f))
    if "stratified" in wanted:
        parts.append(_eval_metrics(BL.stratified_baseline(train, ev, 42), "stratified", f))
    if "logistic" in wanted:
        lm = MD.fit_logistic(gappy[0], ws.spec)
        parts.append(_eval_metrics(DEC.raw_decision(lm.predict_proba(gappy[1])), "logistic", f, actual=LABEL))
    if "tree" in wanted:
        tr, te, spec = ordinal_frame(*gappy, ws.spec)
        tm = MD.fit_once(tr, spec, TREE_BASELINE)
        parts.append(_eval_metrics(DEC.raw_decision(tm.predict_proba(te)), "tree", f, actual=LABEL))
    if "simple_boosted" in wanted:
        res = evaluate_fold(ws, f, settings, select_feature_groups(ws.spec, ["simple"]), adjust=False)
        parts.append(_eval_metrics(res.evaluation, "simple_boosted", f, predicted="raw_pred", actual=LABEL))
    if wanted & {"raw_argmax", "tuning_selected_adjustment"}:
        res = evaluate_fold(ws, f, BoostSettings(**{**settings.__dict__, "seed": settings.seed + f}))
        parts.append(_eval_metrics(res.evaluation, "raw_argmax", f, predicted="raw_pred", actual=LABEL))
        parts.append(_eval_metrics(res.evaluation, "tuning_selected_adjustment", f, predicted="adjusted_pred", actual=LABEL))
    spark = ws.spark
    return [spark.createDataFrame(p.collect(), p.schema) for p in parts]


def compare_baselines(spark: SparkSession, root: str, settings: BoostSettings = config.MAIN_MODEL, ws: Workspace | None = None) -> DataFrame:
    """Baselines next to the main model on the three folds, stored in the metric table with a ranked summary."""
    stored = replace_metrics(spark, root, baseline_metrics(ws or workspace(spark, root), settings=settings))
    summary = MET.metric_summary(stored, by=["model"]).orderBy(F.desc("weighted_f1_mean"), "model")
    summary.write.parquet(os.path.join(run_folder(spark, root, "compare_baselines"), "summary"))
    return stored


def upsert_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Run the two model-free baselines again and replace only their rows in the stored metric table.

    Without a stored table, it starts with these rows.
    """
    return replace_metrics(spark, root, baseline_metrics(workspace(spark, root), models=("majority", "stratified")))


def _summaries(spark: SparkSession, root: str, runners: dict) -> dict[str, DataFrame]:
    """Every study's saved summary.  Studies that haven't run for these tables run first, all on the same features and folds."""
    ws, found = None, {}
    for study, runner in runners.items():
        run = latest_run(spark, root, study, "summary")
        if run is None:
            ws = ws or workspace(spark, root)
            runner(spark, root, ws=ws)
            # The study's results are on disk; whatever it cached would only take memory from the next one.
            spark.catalog.clearCache()
            run = latest_run(spark, root, study, "summary")
        found[study] = spark.read.parquet(os.path.join(run, "summary"))
    return found


STUDIES = {
    "ablation_study": ("feature_set", "variant", ablation_study),
    "observation_window_study": ("observation_window", "window_days", observation_window_study),
    "seed_ensemble_study": ("ensemble", "variant", seed_ensemble_study),
    "hyperparameter_screen": ("hyperparameters", "setting", hyperparameter_screen),
    "challenger_window_evaluation": ("final_window", "window_days", challenger_window_evaluation),
}


def experiment_registry(spark: SparkSession, root: str, notes: DataFrame | None = None, studies=tuple(STUDIES)) -> DataFrame:
    """The study summaries in one table with group, scope and status (default ``measured``)."""
    parts = []
    for study, s in _summaries(spark, root, {study: STUDIES[study][2] for study in studies}).items():
        group, key, _ = STUDIES[study]
        if study == "challenger_window_evaluation":
            s = s.select(key, F.col("weighted_f1").alias("weighted_f1_mean"), F.lit(None).cast("double").alias("weighted_f1_std"),
                         F.col("macro_f1").alias("macro_f1_mean"), F.col("accuracy").alias("accuracy_mean"), F.lit(1).alias("folds"))
            scope = "last_fold"
        else:
            scope = "folds_0_1"
        parts.append(s.select(
            F.lit(group).alias("group"), F.lit(study).alias("study"), F.col(key).cast("string").alias("variant"),
            F.lit(scope).alias("scope"), F.col("folds").cast("int").alias("folds"), "weighted_f1_mean", "weighted_f1_std",
            "macro_f1_mean", "accuracy_mean"))
    reg = _union(parts)
    if notes is not None:
        reg = reg.join(notes.select("study", "variant", "status"), ["study", "variant"], "left")
    else:
        reg = reg.withColumn("status", F.lit(None).cast("string"))
    return reg.withColumn("status", F.coalesce("status", F.lit("measured")))


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Models and all study variants by mean weighted F1, descending, per study; window variants by their day count.

    Studies that haven't run for these tables run first.
    """
    runners = {"compare_baselines": compare_baselines} | {study: runner for study, (_, _, runner) in STUDIES.items()}
    models = _summaries(spark, root, runners)["compare_baselines"].select(
        F.lit("compare_baselines").alias("study"), F.col("model").alias("variant"), "weighted_f1_mean", "weighted_f1_std")
    variants = experiment_registry(spark, root).select("study", "variant", "weighted_f1_mean", "weighted_f1_std")
    days = F.when(F.col("study").contains("window"), F.col("variant").try_cast("int"))
    place = Window.partitionBy("study").orderBy(days, F.desc("weighted_f1_mean"), "variant")
    ranked = models.unionByName(variants).withColumn("rank", F.row_number().over(place).cast("int"))
    return ranked.select("study", "rank", "variant", "weighted_f1_mean", "weighted_f1_std")


CONTRASTS = (
    ("payment", "ablation_study", "all_raw", "all_minus_payment"),
    ("quiz", "ablation_study", "all_raw", "all_minus_quiz"),
    ("window", "observation_window_study", "14", "3"),
)


def experiment_contrasts(spark: SparkSession, root: str) -> DataFrame:
    """Paired study variants side by side: with and without payment, with and without quiz, 14 against 3 days."""
    reg = experiment_registry(spark, root, studies=sorted({study for _, study, _, _ in CONTRASTS}))
    pairs = spark.createDataFrame(list(CONTRASTS), "contrast string, study string, with_variant string, without_variant string")
    a = reg.select("study", F.col("variant").alias("with_variant"), F.col("weighted_f1_mean").alias("with_weighted_f1"),
                   F.col("macro_f1_mean").alias("with_macro_f1"))
    b = reg.select("study", F.col("variant").alias("without_variant"), F.col("weighted_f1_mean").alias("without_weighted_f1"),
                   F.col("macro_f1_mean").alias("without_macro_f1"))
    out = pairs.join(a, ["study", "with_variant"], "left").join(b, ["study", "without_variant"], "left")
    return out.select("contrast", "study", "with_variant", "without_variant", "with_weighted_f1", "without_weighted_f1",
                      (F.col("with_weighted_f1") - F.col("without_weighted_f1")).alias("weighted_f1_gain"),
                      "with_macro_f1", "without_macro_f1")
