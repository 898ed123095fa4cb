"""Published aggregates and worked examples, as literals."""

import math

import pytest

from retention.operators import decisions as DEC
from retention.operators import metrics as MET

ORDER = ("not_churned", "vol_churn", "invol_churn")


def _rows_from_matrix(matrix):
    rows = []
    for a, counts in zip(ORDER, matrix):
        for p, n in zip(ORDER, counts):
            rows += [(a, p)] * n
    return rows


def test_metrics_from_published_confusion_matrix(spark):
    df = spark.createDataFrame(_rows_from_matrix([[5481, 986, 1160], [2437, 843, 528], [1597, 377, 1591]]), "actual string, predicted string")
    r = MET.metric_record(df, actual="actual").collect()[0]
    assert r["weighted_f1"] == pytest.approx(0.5068247625800478, rel=1e-12)
    assert r["macro_f1"] == pytest.approx(0.461586873867621, rel=1e-12)
    assert r["accuracy"] == pytest.approx(0.5276666666666666, rel=1e-12)


def test_class_error_counts_from_published_transitions(spark):
    df = spark.createDataFrame(_rows_from_matrix([[5294, 836, 1497], [2363, 747, 698], [1401, 337, 1827]]), "actual string, predicted string")
    got = {(r["class"], r["measure"]): r["count"] for r in MET.class_error_counts(df, actual="actual").collect()}
    assert got[("not_churned", "tp")] == 5294 and got[("not_churned", "fp")] == 3764 and got[("not_churned", "fn")] == 2333
    assert got[("vol_churn", "tp")] == 747 and got[("vol_churn", "fp")] == 1173 and got[("vol_churn", "fn")] == 3061
    assert got[("invol_churn", "tp")] == 1827 and got[("invol_churn", "fp")] == 2195 and got[("invol_churn", "fn")] == 1738


def test_metric_summary_mean_and_sample_std(spark):
    df = spark.createDataFrame([(0, 0.5340319116113361), (1, 0.5050320533065475), (2, 0.5033417232668022)], "fold int, weighted_f1 double")
    r = MET.metric_summary(df, cols=["weighted_f1"]).collect()[0]
    assert r["weighted_f1_mean"] == pytest.approx(0.5141352293948952, rel=1e-12)
    assert r["weighted_f1_std"] == pytest.approx(0.01725174705145371, rel=1e-9)
    assert r["folds"] == 3


def test_vol_multiplier_changes_the_decision(spark):
    df = spark.createDataFrame([("u1", 0.50, 0.30, 0.20)], "user_id string, p_not_churned double, p_vol_churn double, p_invol_churn double")
    assert DEC.raw_decision(df).collect()[0]["predicted"] == "not_churned"
    assert DEC.weighted_decision(df, {"vol_churn": 2.0}).collect()[0]["predicted"] == "vol_churn"


def test_argmax_ties_go_to_alphabetical_class(spark):
    df = spark.createDataFrame([("a", 0.4, 0.4, 0.2), ("b", 0.3, 0.35, 0.35), ("c", 1 / 3, 1 / 3, 1 / 3), ("d", 0.4, 0.2, 0.4)],
                               "user_id string, p_not_churned double, p_vol_churn double, p_invol_churn double")
    got = {r["user_id"]: r["predicted"] for r in DEC.raw_decision(df).collect()}
    assert got == {"a": "not_churned", "b": "invol_churn", "c": "invol_churn", "d": "invol_churn"}


def _mann_whitney_brute(x, y):
    allv = sorted(x + y)
    ranks = {}
    i = 0
    while i < len(allv):
        j = i
        while j < len(allv) and allv[j] == allv[i]:
            j += 1
        ranks[allv[i]] = (i + 1 + j) / 2
        i = j
    n1, n2 = len(x), len(y)
    n = n1 + n2
    u = sum(ranks[v] for v in x) - n1 * (n1 + 1) / 2
    ties = sum(t ** 3 - t for t in (allv.count(v) for v in set(allv)))
    var = n1 * n2 / 12 * ((n + 1) - ties / (n * (n - 1)))
    z = (abs(u - n1 * n2 / 2) - 0.5) / math.sqrt(var)
    return u, min(1.0, math.erfc(z / math.sqrt(2)))


def test_tune_multipliers_matches_grid_brute_force(spark):
    import random

    rnd = random.Random(3)
    rows = []
    for i in range(300):
        w = [rnd.random() + 0.01 for _ in range(3)]
        s = sum(w)
        rows.append((f"u{i}", rnd.choice(ORDER), w[0] / s, w[1] / s, w[2] / s))
    df = spark.createDataFrame(rows, "user_id string, churn_status string, p_not_churned double, p_vol_churn double, p_invol_churn double")
    got = DEC.tune_multipliers(df).collect()[0]

    def f1s(pairs):
        out = 0.0
        for c in ORDER:
            tp = sum(1 for a, p in pairs if a == c and p == c)
            sup = sum(1 for a, _ in pairs if a == c)
            pred = sum(1 for _, p in pairs if p == c)
            out += (0.0 if sup + pred == 0 else 2 * tp / (sup + pred)) * sup
        return out / len(pairs)

    best = None
    for a in range(5, 31):
        for b in range(5, 31):
            vm, im = a / 10, b / 10
            pairs = []
            for _, act, pn, pv, pi in rows:
                sn, sv, si = pn, pv * vm, pi * im
                pred = "invol_churn" if si >= sn and si >= sv else ("not_churned" if sn >= sv else "vol_churn")
                pairs.append((act, pred))
            score = round(f1s(pairs), 12)
            if best is None or score > best[0]:
                best = (score, vm, im)
    assert (got["vol_multiplier"], got["invol_multiplier"]) == (best[1], best[2])
    assert got["weighted_f1"] == pytest.approx(best[0], abs=1e-12)


def test_margin_bands_are_inclusive(spark):
    df = spark.createDataFrame([("a", 0.5, 0.4, 0.1), ("b", 0.625, 0.375, 0.0), ("c", 0.7, 0.3, 0.0)],
                               "user_id string, score_not_churned double, score_vol_churn double, score_invol_churn double")
    got = {r["user_id"]: (round(r["margin"], 12), r["band"]) for r in DEC.priority_band(df).collect()}
    assert got["a"][1] == "review" and got["b"][1] == "medium" and got["c"][1] == "high"
