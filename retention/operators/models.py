"""Churn classifiers: boosted trees, fitted many at a time, and a logistic baseline on MLlib.

A boosted fit runs in one task over a bounded number of labelled rows
(``config.FIT_ROWS``); scoring covers every row where it sits.  A row's score
after r rounds is the sum over its first r trees, so early stopping picks a
round on the tuning cohort without refitting.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention import config
from retention.config import BoostSettings
from retention.operators import boosting
from retention.operators.encoding import fit_impute
from retention.operators.metrics import confusion_counts, metrics_from_counts
from retention.operators.prepare import FeatureSpec
from retention.session import checkpoint_root, list_folders, path_exists

ID, LABEL = config.ID_COL, config.LABEL_COL
CLASSES = config.CLASSES
OTHER = "__other__"

# Executors need not have this package installed.
cloudpickle.register_pickle_by_value(boosting)


class ModelMismatch(ValueError):
    pass


def _session() -> SparkSession:
    """The active session; driver threads other than the main one fall back to the default session."""
    return SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()


def _partitioned(df: DataFrame, rows: int, rows_per_partition: int = 50_000) -> DataFrame:
    """Partition count proportional to the training size (a few tasks for small cohorts)."""
    cap = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))
    n = max(1, min(cap * 4, -(-rows // rows_per_partition)))
    return df.repartition(n)


# ------------------------------------------------------------------ category pooling
def fit_levels(train: DataFrame, columns: Sequence[str], min_count: int) -> dict[str, list[str]]:
    """Each text column's levels seen in at least ``min_count`` training rows."""
    if not columns:
        return {}
    cells = F.array(*[F.struct(F.lit(c).alias("col"), F.col(c).cast("string").alias("level")) for c in columns])
    counts = train.select(F.explode(cells).alias("_c")).select("_c.*").groupBy("col", "level").agg(F.count(F.lit(1)).alias("n"))
    levels: dict[str, list[str]] = {c: [] for c in columns}
    for row in counts.where((F.col("n") >= min_count) & F.col("level").isNotNull()).orderBy("col", "level").collect():
        levels[row["col"]].append(row["level"])
    return levels


def pool_levels(df: DataFrame, levels: dict[str, list[str]]) -> DataFrame:
    return df.withColumns(
        {c: F.when(F.col(c).isin(*lv), F.col(c)).otherwise(F.lit(OTHER)) if lv else F.lit(OTHER) for c, lv in levels.items()}
    )


# ------------------------------------------------------------------ boosted trees
@dataclass
class BoostedModel:
    spec: FeatureSpec
    classes: tuple[str, ...]
    trees: boosting.Ensemble
    settings: BoostSettings
    rounds: int | None = None
    path: str | None = None

    @property
    def fitted_rounds(self) -> int:
        return self.trees.rounds

    def predict_proba(self, df: DataFrame, rounds: int | None = None, keep: Sequence[str] = (ID, LABEL)) -> DataFrame:
        """``p_<class>`` per row, adding up to 1, using the first ``rounds`` trees (default: the chosen count)."""
        trees, r = self.trees, rounds if rounds is not None else self.rounds

        @F.pandas_udf("array<double>")
        def probabilities(rows: pd.DataFrame) -> pd.Series:
            return pd.Series(list(trees.probabilities(rows, r)))

        kept = [k for k in keep if k in df.columns]
        scored = df.select(*kept, probabilities(F.struct(*self.spec.columns)).alias("_p"))
        return scored.select(*kept, *[F.col("_p")[trees.classes.index(c)].alias(f"p_{c}") for c in self.classes])

    def predict_swapped(self, df: DataFrame, other: str, keep: Sequence[str] = (ID, LABEL)) -> DataFrame:
        """`predict_proba` of every row with one feature at a time taken from its column with the prefix ``other``.

        ``variant`` names the feature, or is ``__none__`` for the row as it is.
        """
        trees, r, columns = self.trees, self.rounds, list(self.spec.columns)

        @F.pandas_udf("array<double>")
        def probabilities(rows: pd.DataFrame, others: pd.DataFrame) -> pd.Series:
            return pd.Series(list(trees.swapped_probabilities(rows, others.set_axis(columns, axis=1), r).reshape(len(rows), -1)))

        kept, k = [c for c in keep if c in df.columns], len(trees.classes)
        scored = df.select(*kept, probabilities(F.struct(*columns), F.struct(*[f"{other}{c}" for c in columns])).alias("_p"))
        names = F.array(*[F.lit(c) for c in ("__none__", *columns)])
        rows = scored.select(*kept, "_p", F.posexplode(names).alias("_i", "variant"))
        return rows.select(*kept, "variant", *[F.get("_p", F.col("_i") * k + trees.classes.index(c)).alias(f"p_{c}") for c in self.classes])

    def staged_counts(self, df: DataFrame, label: str = LABEL) -> DataFrame:
        """(round, actual, predicted, n): raw-decision counts after every fitted round, summed over the rows.

        Rows are decided where they sit; every batch emits its own small
        count table, and only those counts (rounds x classes^2 per batch)
        are shuffled.  ``actual`` is null for labels outside the class list;
        ties go to the alphabetically first class, as in decisions.
        """
        trees = self.trees

        def count(batches):
            import numpy as np

            k = len(trees.classes)
            for pdf in batches:
                actual = pdf["_y"].map({c: i for i, c in enumerate(trees.classes)}).fillna(k).to_numpy(dtype=np.int64)
                total = np.zeros((trees.rounds, (k + 1) * k), dtype=np.int64)
                for part, decided in trees.staged_decisions(pdf):
                    cell = actual[part][:, None] * k + decided + np.arange(trees.rounds) * total.shape[1]
                    total += np.bincount(cell.ravel(), minlength=total.size).reshape(total.shape)
                rounds, cells = np.nonzero(total)
                yield pd.DataFrame({
                    "round": (rounds + 1).astype(np.int32),
                    "actual": [trees.classes[c // k] if c // k < k else None for c in cells],
                    "predicted": [trees.classes[c % k] for c in cells],
                    "n": total[rounds, cells],
                })

        rows = df.select(F.col(label).cast("string").alias("_y"), *self.spec.columns)
        counts = rows.mapInPandas(count, "round int, actual string, predicted string, n long")
        return counts.groupBy("round", "actual", "predicted").agg(F.sum("n").alias("n"))


def fit_boosted(
    train: DataFrame,
    spec: FeatureSpec,
    settings: BoostSettings = config.MAIN_MODEL,
    classes: Sequence[str] = CLASSES,
    label: str = LABEL,
    rows: int | None = None,
    max_rows: int = config.FIT_ROWS,
    earlier: BoostedModel | None = None,
) -> BoostedModel:
    """Boosted trees over all classes, learned from the rows of ``train`` whose label is one of ``classes``.

    Up to ``max_rows`` labelled rows are learned from as they are; of more,
    a sample of about that size, chosen by a hash of the row.  Text levels
    are never pooled.  ``rows`` spares a count where the caller knows it, and
    ``earlier``, a fit of fewer rounds on the same rows, is carried on.
    """
    mark = F.xxhash64(*[c for c in (ID,) if c in train.columns], label, *spec.columns)
    known = train.where(F.col(label).isin(*classes)).select(F.col(label).alias("_y"), mark.alias("_mark"), *spec.columns)
    rows = known.count() if rows is None or rows > max_rows else rows
    if rows > max_rows:
        known = known.where(F.pmod(F.xxhash64("_mark"), F.lit(1_000_000)) < int(1_000_000 * max_rows / rows))
    columns, categorical, order, chosen = list(spec.columns), list(spec.categorical), sorted(classes), dict(settings.__dict__)
    first = earlier and earlier.trees

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_mark", kind="stable", ignore_index=True)
        return pd.DataFrame([boosting.fit_ensemble(pdf, "_y", columns, categorical, order, chosen, first).pack()], columns=["names", "arrays"])

    fitted = known.groupBy().applyInPandas(fit, "names string, arrays binary").collect()
    if not fitted:
        raise ValueError("no labelled rows to learn from")
    return BoostedModel(spec, tuple(classes), boosting.Ensemble.unpack(*fitted[0]), settings)


def staged_scores(model: BoostedModel, tuning: DataFrame, label: str = LABEL) -> DataFrame:
    """Weighted F1 of raw decisions on ``tuning`` after every round: one row per round."""
    counts = confusion_counts(model.staged_counts(tuning, label), "actual", "predicted", ["round"], model.classes, weight=F.col("n"))
    return metrics_from_counts(counts, model.classes).select("round", "weighted_f1", "macro_f1", "accuracy")


def best_iteration(per_round: Sequence[tuple[int, float]], patience: int) -> int:
    """The round with the best score, scanning rounds in order and stopping ``patience`` rounds after the last gain."""
    best_round, best = None, float("-inf")
    for r, score in sorted(per_round):
        if best_round is None or score > best:
            best_round, best = r, score
        elif r - best_round >= patience:
            break
    if best_round is None:
        raise ValueError("no rounds to choose from")
    return best_round


def fit_once(train: DataFrame, spec: FeatureSpec, settings: BoostSettings, rows: int | None = None, label: str = LABEL,
             earlier: BoostedModel | None = None) -> BoostedModel:
    """`fit_boosted`, or the saved model of an earlier fit on the same rows, features and settings.

    Fits are saved in the shared checkpoint folder under a fingerprint of the
    training rows, so changed data always leads to a new fit.
    """
    cells = F.xxhash64(label, *spec.columns)
    mark = train.agg(F.count("*"), F.sum(cells.cast("decimal(38,0)")), F.bit_xor(cells)).collect()[0]
    what = [str(x) for x in mark] + [spec.to_json(), {k: v for k, v in settings.__dict__.items() if k != "patience"}, label]
    home = os.path.join(checkpoint_root(train.sparkSession), "fits", hashlib.sha256(json.dumps(what).encode()).hexdigest()[:32])
    for name in list_folders(train.sparkSession, home):
        # The manifest is written last.
        if path_exists(train.sparkSession, os.path.join(home, name, "manifest", "_SUCCESS")):
            return load_model(os.path.join(home, name), spec)[0]
    model = fit_boosted(train, spec, settings, label=label, rows=rows, earlier=earlier)
    save_model(model, os.path.join(home, uuid.uuid4().hex))
    return model


def fit_until_patience(
    train: DataFrame, tuning: DataFrame, spec: FeatureSpec, settings: BoostSettings, rows: int | None = None, label: str = LABEL
) -> tuple[BoostedModel, DataFrame, int]:
    """The model, its tuning scores per round and the round that early stopping keeps.

    The first trees of a long fit are those of a short one, so a short fit is
    enough if patience runs out within it.  Otherwise it is carried on to
    twice the rounds, or through the whole schedule if no more than the
    patience would be left of it.
    """
    rounds, model = min(settings.rounds, 2 * settings.patience), None
    while True:
        model = fit_once(train, spec, replace(settings, rounds=rounds), rows, label, model)
        scores = staged_scores(model, tuning, label)
        per_round = scores.collect()  # one row per round
        scores = scores.sparkSession.createDataFrame(per_round, scores.schema)
        best = best_iteration([(r["round"], r["weighted_f1"]) for r in per_round], settings.patience)
        if rounds == settings.rounds or best + settings.patience <= rounds:
            return model, scores, best
        rounds = 2 * rounds if 2 * rounds + settings.patience < settings.rounds else settings.rounds


# ------------------------------------------------------------------ persistence
def save_model(model: BoostedModel, path: str, multipliers: dict | None = None, extra: dict | None = None) -> None:
    """The trees and a manifest with the feature list, classes, rounds and multipliers; the manifest is written last."""
    spark = _session()
    spark.createDataFrame([model.trees.pack()], "names string, arrays binary").coalesce(1).write.parquet(os.path.join(path, "trees"))
    manifest = {
        "spec": json.loads(model.spec.to_json()),
        "classes": list(model.classes),
        "rounds": model.rounds,
        "settings": model.settings.__dict__,
        "multipliers": multipliers or {},
        **(extra or {}),
    }
    spark.createDataFrame([(json.dumps(manifest, sort_keys=True),)], "manifest string").coalesce(1).write.text(
        os.path.join(path, "manifest")
    )
    model.path = path


def load_model(path: str, expected: FeatureSpec | None = None) -> tuple[BoostedModel, dict]:
    """Load a saved model; refuse it when its feature names or order differ from ``expected``."""
    spark = _session()
    manifest = json.loads(spark.read.text(os.path.join(path, "manifest")).collect()[0][0])
    spec = FeatureSpec(tuple(manifest["spec"]["columns"]), tuple(manifest["spec"]["categorical"]))
    if expected is not None and spec.columns != expected.columns:
        raise ModelMismatch("saved model features differ from the feature list in name or order")
    trees = boosting.Ensemble.unpack(*spark.read.parquet(os.path.join(path, "trees")).select("names", "arrays").collect()[0])
    model = BoostedModel(spec, tuple(manifest["classes"]), trees, BoostSettings(**manifest["settings"]), manifest["rounds"], path)
    return model, manifest


def feature_importance(model: BoostedModel) -> DataFrame:
    """Every feature's share of the gain of all splits, descending."""
    trees = model.trees
    gains = pd.Series(trees.gains).groupby(trees.owners).sum()
    rows = [(c, float(g / (gains.sum() or 1.0))) for c, g in zip(trees.columns, gains)]
    return _session().createDataFrame(rows, "feature string, importance double").orderBy(F.desc("importance"), "feature")


# ------------------------------------------------------------------ logistic baseline
@dataclass
class LogisticModel:
    spec: FeatureSpec
    classes: tuple[str, ...]
    pipeline: PipelineModel
    medians: dict
    scales: dict
    levels: dict[str, list[str]]

    def predict_proba(self, df: DataFrame, keep: Sequence[str] = (ID, LABEL)) -> DataFrame:
        kept = [k for k in keep if k in df.columns]
        x = pool_levels(_scale_impute(df, self.medians, self.scales), self.levels)
        out = self.pipeline.transform(x)
        arr = vector_to_array(F.col("probability"))
        order = sorted(self.classes)
        return out.select(*kept, *[arr[order.index(c)].alias(f"p_{c}") for c in self.classes])


def _scale_impute(df: DataFrame, medians: dict, scales: dict) -> DataFrame:
    """Numbers: training median where missing, over their spread.  Text: the training mode where missing."""
    numbers = {c: F.coalesce(F.col(c).cast("double"), F.lit(float(medians.get(c) or 0.0))) / F.lit(float(scales[c])) for c in scales}
    return df.withColumns(numbers | {c: F.coalesce(F.col(c), F.lit(v)) for c, v in medians.items() if c not in scales})


def fit_logistic(train: DataFrame, spec: FeatureSpec, classes: Sequence[str] = CLASSES, label: str = LABEL, min_count: int = 5) -> LogisticModel:
    """Median/mode imputation, pooled one-hot indicators, unit-std scaling, then multinomial L2 logistic regression (C = 1).

    Rows whose label is not one of ``classes`` are left out of the fit.
    """
    train = train.where(F.col(label).isin(*classes))
    numeric = list(spec.numeric)
    stats = train.agg(
        *[F.median(c).alias(f"med_{c}") for c in numeric],
        *[F.stddev_pop(c).alias(f"sd_{c}") for c in numeric],
        F.count(F.lit(1)).alias("_n"),
    ).collect()[0]
    medians = {c: stats[f"med_{c}"] for c in numeric}
    scales = {c: (stats[f"sd_{c}"] if stats[f"sd_{c}"] else 1.0) for c in numeric}
    n = stats["_n"]
    medians |= {c: v or "unknown" for c, v in fit_impute(train, [], spec.categorical).items()}
    levels = fit_levels(_scale_impute(train, medians, scales), spec.categorical, min_count)
    order = sorted(classes)
    label_index = F.array_position(F.array(*[F.lit(c) for c in order]), F.col(label)).cast("double") - 1
    stages = []
    if spec.categorical:
        stages.append(StringIndexer(inputCols=list(spec.categorical), outputCols=[f"_ix_{c}" for c in spec.categorical],
                                    handleInvalid="keep", stringOrderType="alphabetAsc"))
        stages.append(
            OneHotEncoder(inputCols=[f"_ix_{c}" for c in spec.categorical], outputCols=[f"_oh_{c}" for c in spec.categorical], dropLast=True, handleInvalid="keep")
        )
    stages.append(VectorAssembler(inputCols=[*[f"_oh_{c}" for c in spec.categorical], *numeric], outputCol="features"))
    stages.append(
        LogisticRegression(
            featuresCol="features", labelCol="_label", family="multinomial", maxIter=1000, tol=1e-3,
            regParam=1.0 / max(n, 1), elasticNetParam=0.0, standardization=False,
        )
    )
    prepared = pool_levels(_scale_impute(train, medians, scales), levels).withColumn("_label", label_index)
    pipeline = Pipeline(stages=stages).fit(_partitioned(prepared, n))
    return LogisticModel(spec, tuple(classes), pipeline, medians, scales, levels)
