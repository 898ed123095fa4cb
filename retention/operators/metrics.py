"""Classification metrics from confusion counts, for any grouping in one aggregation.

F1 is ``2 tp / (support + predicted)``; every 0/0 is 0; the macro mean
includes classes that never occur; the weighted mean weights by support.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retention import config

CLASSES = config.CLASSES
SHORT = {"not_churned": "not", "vol_churn": "vol", "invol_churn": "invol"}
OTHER = "other"


def _cell(a: str, p: str) -> str:
    return f"n_{SHORT.get(a, a)}__{SHORT.get(p, p)}"


def confusion_counts(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = (), classes: Sequence[str] = CLASSES, weight: Column | None = None
) -> DataFrame:
    """One row per group with a count column per (actual, predicted) pair."""
    w = weight if weight is not None else F.lit(1)
    known = F.col(actual).isin(*classes)
    cells = [
        F.coalesce(F.sum(F.when((F.col(actual) == a) & (F.col(predicted) == p), w)), F.lit(0)).cast("long").alias(_cell(a, p))
        for a in classes
        for p in classes
    ]
    # Rows whose actual label is missing or outside the class list still count as predictions.
    others = [
        F.coalesce(F.sum(F.when(~F.coalesce(known, F.lit(False)) & (F.col(predicted) == p), w)), F.lit(0)).cast("long").alias(_cell(OTHER, p))
        for p in classes
    ]
    return df.groupBy(*by).agg(*cells, *others)


def metrics_from_counts(counts: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """Adds users, accuracy, per-class precision/recall/f1/support and the macro and weighted F1."""
    # SQL text: every model fit needs these sums, and building them call by call takes longer than running them.
    def total(names) -> str:
        return "(" + " + ".join(["0", *(f"`{name}`" for name in names)]) + ")"

    def div(num: str, den: str) -> str:
        return f"if({den} = 0, 0D, cast({num} AS double) / cast({den} AS double))"

    others = {p: [_cell(OTHER, p)] if _cell(OTHER, p) in counts.columns else [] for p in classes}
    n = total([*(_cell(a, p) for a in classes for p in classes), *(name for p in classes for name in others[p])])
    cols = {"users": f"cast({n} AS long)", "accuracy": div(total(_cell(c, c) for c in classes), n)}
    f1s, weighted = ["0D"], ["0D"]
    for c in classes:
        tp = f"`{_cell(c, c)}`"
        support = total(_cell(c, p) for p in classes)
        predicted = total([*(_cell(a, c) for a in classes), *others[c]])
        f1 = div(f"(2 * {tp})", f"({support} + {predicted})")
        cols[f"precision_{c}"] = div(tp, predicted)
        cols[f"recall_{c}"] = div(tp, support)
        cols[f"f1_{c}"] = f1
        cols[f"support_{c}"] = f"cast({support} AS long)"
        cols[f"predicted_{c}"] = f"cast({predicted} AS long)"
        cols[f"tp_{c}"] = f"cast({tp} AS long)"
        f1s.append(f1)
        weighted.append(f"{f1} * cast({support} AS double)")
    cols["macro_f1"] = f"({' + '.join(f1s)}) / {len(classes)}D"
    cols["weighted_f1"] = div(f"({' + '.join(weighted)})", n)
    return counts.withColumns({name: F.expr(text) for name, text in cols.items()})


METRIC_RECORD_COLUMNS = [
    "users",
    "accuracy",
    "weighted_f1",
    "macro_f1",
    *[f"{m}_{c}" for c in CLASSES for m in ("precision", "recall", "f1", "support")],
]


def metric_record(df: DataFrame, actual: str = config.LABEL_COL, predicted: str = "predicted", by: Sequence[str] = (), classes: Sequence[str] = CLASSES) -> DataFrame:
    """One row of metrics per group."""
    m = metrics_from_counts(confusion_counts(df, actual, predicted, by, classes), classes)
    return m.select(*by, *METRIC_RECORD_COLUMNS)


def classification_report(df: DataFrame, actual: str = config.LABEL_COL, predicted: str = "predicted", by: Sequence[str] = (), classes: Sequence[str] = CLASSES) -> DataFrame:
    """Precision, recall, F1, support and predicted count per class, in long form."""
    m = metrics_from_counts(confusion_counts(df, actual, predicted, by, classes), classes)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("class"),
                F.col(f"precision_{c}").alias("precision"),
                F.col(f"recall_{c}").alias("recall"),
                F.col(f"f1_{c}").alias("f1"),
                F.col(f"support_{c}").alias("support"),
                F.col(f"predicted_{c}").alias("predicted_count"),
            )
            for c in classes
        ]
    )
    return m.select(*by, F.explode(rows).alias("_r")).select(*by, "_r.*")


def confusion_matrix(df: DataFrame, actual: str = config.LABEL_COL, predicted: str = "predicted", by: Sequence[str] = (), classes: Sequence[str] = CLASSES) -> DataFrame:
    """Actual x predicted counts per group in fixed class order, zero cells included."""
    counts = confusion_counts(df, actual, predicted, by, classes)
    cells = F.array(
        *[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(_cell(a, p)).alias("count")) for a in classes for p in classes]
    )
    return counts.select(*by, F.explode(cells).alias("_c")).select(*by, "_c.*")


def class_error_counts(df: DataFrame, actual: str = config.LABEL_COL, predicted: str = "predicted", by: Sequence[str] = (), classes: Sequence[str] = CLASSES) -> DataFrame:
    """True positives, false positives and false negatives per class, in long form."""
    m = metrics_from_counts(confusion_counts(df, actual, predicted, by, classes), classes)
    rows = []
    for c in classes:
        tp = F.col(f"tp_{c}")
        rows += [
            F.struct(F.lit(c).alias("class"), F.lit("tp").alias("measure"), tp.alias("count")),
            F.struct(F.lit(c).alias("class"), F.lit("fp").alias("measure"), (F.col(f"predicted_{c}") - tp).alias("count")),
            F.struct(F.lit(c).alias("class"), F.lit("fn").alias("measure"), (F.col(f"support_{c}") - tp).alias("count")),
        ]
    return m.select(*by, F.explode(F.array(*rows)).alias("_r")).select(*by, "_r.*")


def confusion_lists(classes: Sequence[str] = CLASSES) -> Column:
    """The counts of `confusion_counts` as one list per actual class, each by predicted class."""
    return F.array(*[F.array(*[F.col(_cell(a, p)) for p in classes]) for a in classes])


def metric_summary(metrics: DataFrame, by: Sequence[str] = (), cols: Sequence[str] = ("weighted_f1", "macro_f1", "accuracy"), count_name: str = "folds") -> DataFrame:
    """``<metric>_mean`` and sample ``<metric>_std`` across rows (folds) per group."""
    aggs = [F.count(F.lit(1)).cast("int").alias(count_name)]
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_std")]
    return metrics.groupBy(*by).agg(*aggs)


def class_distribution(df: DataFrame, by: Sequence[str], kinds: dict[str, str]) -> DataFrame:
    """Count and share of each class per group and kind (e.g. actual, predicted); null classes skipped."""
    rows = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(c).alias("class")) for k, c in kinds.items()])
    long = df.select(*by, F.explode(rows).alias("_k")).select(*by, "_k.kind", "_k.class").where(F.col("class").isNotNull())
    counts = long.groupBy(*by, "kind", "class").agg(F.count(F.lit(1)).alias("count"))
    totals = long.groupBy(*by, "kind").agg(F.count(F.lit(1)).alias("_total"))
    return counts.join(totals, [*by, "kind"]).select(*by, "kind", "class", "count", (F.col("count") / F.col("_total")).alias("share"))
