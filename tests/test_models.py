"""Models on planted signal: rows, ranges, early stopping, save and load.

The users and their activity are made up for the tests.
"""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from retention.config import BoostSettings
from retention.operators import boosting
from retention.operators import decisions as DEC
from retention.operators import metrics as MET
from retention.operators import models as MD
from retention.operators.prepare import FeatureSpec


@pytest.fixture(scope="module")
def planted(spark):
    n = 1200
    df = spark.range(n).select(
        F.format_string("u%05d", "id").alias("user_id"),
        (F.col("id") % 7).cast("double").alias("failures"),
        ((F.col("id") * 13) % 5).cast("double").alias("cost"),
        (F.rand(5) * 3).alias("noise"),
        F.when(F.col("id") % 3 == 0, "Pro").otherwise("Basic").alias("plan"),
    )
    label = F.when(F.col("failures") >= 4, "invol_churn").when(F.col("cost") >= 3, "vol_churn").otherwise("not_churned")
    return df.withColumn("churn_status", label).cache()


SPEC = FeatureSpec(("plan", "failures", "cost", "noise"), ("plan",))


def test_boosted_probabilities_and_staged_scores(spark, planted):
    settings = BoostSettings(rounds=5, depth=3, rate=0.3, patience=3)
    model = MD.fit_boosted(planted, SPEC, settings)
    probs = model.predict_proba(planted).cache()
    bad = probs.where(F.abs(F.col("p_not_churned") + F.col("p_vol_churn") + F.col("p_invol_churn") - 1) > 1e-9).count()
    assert bad == 0 and probs.count() == 1200
    acc = MET.metric_record(DEC.raw_decision(probs)).collect()[0]["accuracy"]
    majority = planted.groupBy("churn_status").count().agg(F.max("count")).collect()[0][0] / 1200
    assert acc > majority
    # The staged score after the last round equals the full model's score.
    staged = model.predict_proba(planted, rounds=4).join(model.predict_proba(planted, rounds=None), "user_id")
    assert staged.count() == 1200
    rounds = {r["round"]: r["accuracy"] for r in MD.staged_scores(model, planted).collect()}
    assert sorted(rounds) == [1, 2, 3, 4, 5]
    for r, accuracy in rounds.items():
        decided = DEC.raw_decision(model.predict_proba(planted, rounds=r))
        assert MET.metric_record(decided).collect()[0]["accuracy"] == pytest.approx(accuracy, abs=1e-12)


def test_rare_levels_count_and_unseen_ones_get_the_overall_share(spark):
    rows = spark.range(5000).select(
        F.format_string("u%05d", "id").alias("user_id"), F.format_string("bank %03d", F.col("id") % 500).alias("bank"),
        F.when(F.col("id") % 500 >= 250, "vol_churn").otherwise("not_churned").alias("churn_status"))
    spec = FeatureSpec(("bank",), ("bank",))
    model = MD.fit_boosted(rows, spec, BoostSettings(rounds=20, depth=2, rate=0.3))
    asked = spark.createDataFrame([("a", "bank 399"), ("b", "bank 001"), ("c", "no such bank"), ("d", None)], "user_id string, bank string")
    p = {r["user_id"]: r["p_vol_churn"] for r in model.predict_proba(asked).collect()}
    assert p["a"] > 0.8 and p["b"] < 0.2 and p["c"] == p["d"]


def test_a_fit_beyond_its_row_limit_learns_from_a_sample(spark, planted):
    settings = BoostSettings(rounds=10, depth=3, rate=0.3)
    model = MD.fit_boosted(planted, SPEC, settings, max_rows=400)
    assert 300 < model.trees.covers[0].sum() < 500
    assert MD.fit_boosted(planted, SPEC, settings).trees.covers[0].sum() == 1200
    assert MET.metric_record(DEC.raw_decision(model.predict_proba(planted))).collect()[0]["accuracy"] > 0.9


def test_no_leaf_is_smaller_than_asked(spark, planted):
    covers = MD.fit_boosted(planted, SPEC, BoostSettings(rounds=10, depth=4, min_rows_per_leaf=30)).trees.covers
    assert covers[covers > 0].min() >= 30


def test_best_iteration_patience():
    scores = [(1, 0.1), (2, 0.3), (3, 0.2), (4, 0.25), (5, 0.5), (6, 0.1)]
    assert MD.best_iteration(scores, 2) == 2
    assert MD.best_iteration(scores, 3) == 5


def test_save_load_and_refuse_mismatch(spark, planted):
    model = MD.fit_boosted(planted, SPEC, BoostSettings(rounds=2, depth=2, rate=0.3))
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "m")
    MD.save_model(model, path, {"vol_churn": 1.5})
    loaded, manifest = MD.load_model(path, expected=SPEC)
    assert manifest["multipliers"] == {"vol_churn": 1.5}
    a = model.predict_proba(planted).orderBy("user_id").collect()
    b = loaded.predict_proba(planted).orderBy("user_id").collect()
    assert all(abs(x["p_vol_churn"] - y["p_vol_churn"]) < 1e-12 for x, y in zip(a, b))
    with pytest.raises(MD.ModelMismatch):
        MD.load_model(path, expected=FeatureSpec(("cost", "plan", "failures", "noise"), ("plan",)))


def test_split_scores_and_sums_match_plain_ones():
    rng = np.random.default_rng(3)
    binned = np.stack([rng.integers(0, 300, 4000), rng.integers(0, 4, 4000)], axis=1)
    splits = boosting._Splits(binned, np.arange(299) < np.array([[299], [3]]))
    node, weights = rng.integers(0, 9, 4000), np.vstack([np.ones(4000), rng.integers(-50, 50, (2, 4000)) / 64])
    left, whole = splits.sums(weights, np.arange(4000), node, 9), np.array([np.bincount(node, w, 9) for w in weights])
    scores = boosting._split_scores(left, whole, 5.0)
    for cut in (0, 150, 301):
        column, last = (s[cut] for s in splits.slots)
        expected = 0.0
        for n in range(9):
            for side in (binned[:, column] <= last, binned[:, column] > last):
                count, first, second = weights[:, (node == n) & side].sum(axis=1)
                expected += (first**2 + second**2 + (first + second) ** 2) / (count + 5.0)
        assert scores[cut] == pytest.approx(expected)


def test_a_fit_is_reused_until_its_rows_change(spark, planted):
    settings = BoostSettings(rounds=2, depth=2, rate=0.3)
    first = MD.fit_once(planted, SPEC, settings)
    assert MD.fit_once(planted.orderBy("noise"), SPEC, settings).path == first.path
    changed = planted.withColumn("cost", F.when(F.col("user_id") == "u00007", 99.0).otherwise(F.col("cost")))
    assert MD.fit_once(changed, SPEC, settings).path != first.path


def test_short_fit_gives_the_round_of_the_whole_schedule(spark, planted):
    settings = BoostSettings(rounds=12, depth=2, rate=0.3, patience=2)
    whole = [tuple(r) for r in MD.staged_scores(MD.fit_boosted(planted, SPEC, settings), planted).orderBy("round").collect()]
    model, scores, best = MD.fit_until_patience(planted, planted, SPEC, settings)
    found = [tuple(r) for r in scores.orderBy("round").collect()]
    assert found == whole[: len(found)] and model.fitted_rounds == len(found)
    assert best == MD.best_iteration([r[:2] for r in whole], settings.patience)


def test_a_longer_fit_carries_on_from_the_trees_of_a_shorter_one(spark, planted, monkeypatch):
    rows, settings = planted.toPandas(), BoostSettings(depth=3, rate=0.3, subsample=0.8, min_rows_per_leaf=5)

    def fit(rounds, earlier=None):
        return boosting.fit_ensemble(rows, "churn_status", list(SPEC.columns), ["plan"], sorted(MD.CLASSES), settings.__dict__ | {"rounds": rounds}, earlier)

    whole, short = fit(9), fit(4)
    short.covers[0] = -1.0  # covers play no part in fitting, so this shows that the tree was taken over
    longer = fit(9, short)
    assert (longer.covers[0] == -1.0).all() and (longer.covers[1:] == whole.covers[1:]).all()
    for part in ("inputs", "cuts", "values", "gains"):
        assert (getattr(longer, part) == getattr(whole, part)).all()

    steps, once = [], MD.fit_boosted

    def noted(*args, earlier=None, **more):
        steps.append((earlier and earlier.fitted_rounds, args[2].rounds))
        return once(*args, earlier=earlier, **more)

    monkeypatch.setattr(MD, "fit_boosted", noted)
    monkeypatch.setattr(MD, "best_iteration", lambda per_round, patience: len(per_round))
    MD.fit_until_patience(planted, planted, SPEC, BoostSettings(rounds=7, depth=2, rate=0.3, patience=1, seed=5))
    assert steps == [(None, 2), (2, 4), (4, 7)]


def test_logistic_baseline_fills_gaps_from_training(spark, planted):
    gappy = planted.withColumn("cost", F.when(F.col("user_id") > "u00100", F.col("cost"))).withColumn(
        "plan", F.when(F.col("user_id") > "u00100", F.col("plan")))
    model = MD.fit_logistic(gappy, SPEC)
    assert (model.medians["cost"], model.medians["plan"]) == (2.0, "Basic")
    same = spark.createDataFrame([("a", None, 1.0, None, 0.5), ("b", "Basic", 1.0, 2.0, 0.5)],
                                 "user_id string, plan string, failures double, cost double, noise double")
    a, b = model.predict_proba(same).orderBy("user_id").collect()
    assert a[1:] == b[1:]


def test_inputs_that_follow_from_each_other_are_summed_up_together():
    rng = np.random.default_rng(1)
    days = rng.integers(0, 12, 500)
    binned = np.stack([days, days // 2, days // 3, days // 6, rng.integers(0, 30, 500), rng.integers(0, 3, 500)], axis=1)
    usable = np.arange(31) < binned.max(axis=0)[:, None]
    splits = boosting._Splits(binned, usable)
    assert len(splits.codes) < binned.shape[1]
    weights, rows = rng.integers(-9, 9, (2, 500)).astype(float), np.flatnonzero(days > 3)
    node = days[rows] % 4
    sums = splits.sums(weights, rows, node, 4)
    assert sums.shape == (2, 4, usable.sum())
    for at, (j, b) in enumerate(zip(*splits.slots)):
        for m in range(4):
            below = rows[(node == m) & (binned[rows, j] <= b)]
            assert (sums[:, m, at] == weights[:, below].sum(axis=1)).all()


def test_most_columns_are_told_apart_by_a_few_rows(monkeypatch):
    rng, looked_at, count = np.random.default_rng(3), [], np.bincount
    binned = rng.integers(0, 20, (50_000, 40))
    binned[:, 39] = binned[:, 0] // 2
    monkeypatch.setattr(np, "bincount", lambda x, *args, **kwargs: looked_at.append(len(x)) or count(x, *args, **kwargs))
    bundles = boosting._bundles(binned, binned.max(axis=0) + 1)
    assert sorted(sorted(int(j) for j in inputs) for inputs, _, _ in bundles) == [[0, 39], *[[j] for j in range(1, 39)]]
    for inputs, codes, members in bundles:
        assert (members[codes] == binned[:, inputs]).all()
    assert sum(looked_at) < 100 * len(binned)


def test_a_fit_isn_t_carried_on_for_a_last_stretch_within_the_patience(planted, monkeypatch):
    fitted, fit = [], MD.fit_once
    monkeypatch.setattr(MD, "fit_once", lambda train, spec, settings, *args: fitted.append(settings.rounds) or fit(train, spec, settings, *args))
    # No round counts as the last gain before the schedule ends.
    monkeypatch.setattr(MD, "best_iteration", lambda per_round, patience: len(per_round))
    MD.fit_until_patience(planted, planted, SPEC, BoostSettings(rounds=9, depth=2, rate=0.3, patience=2, seed=11))
    assert fitted == [4, 9]
