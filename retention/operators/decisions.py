"""Class decisions from per-class probabilities, and the search for class multipliers.

Scored tables carry one probability column per class (``p_<class>`` by
default).  Decisions are column expressions, so they run inside the scan's
code-generated stage; only the multiplier search aggregates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retention import config
from retention.functions.choice import argmax_class, top_two_margin
from retention.operators.metrics import confusion_counts, metrics_from_counts

CLASSES = config.CLASSES


def prob_col(c: str, prefix: str = "p_") -> str:
    return f"{prefix}{c}"


def raw_decision(
    scored: DataFrame,
    classes: Sequence[str] = CLASSES,
    prefix: str = "p_",
    out: str = "predicted",
    tie_order: Sequence[str] | None = None,
) -> DataFrame:
    """The class with the highest probability; ties go to the alphabetically first class."""
    order = list(tie_order or sorted(classes))
    return scored.withColumn(out, argmax_class({c: F.col(prob_col(c, prefix)) for c in classes}, order))


def decision_scores(classes: Sequence[str], multipliers: Mapping[str, float], prefix: str = "p_") -> dict[str, Column]:
    """``score_<class>`` = probability times the class multiplier (1 when absent), not renormalized."""
    return {f"score_{c}": F.col(prob_col(c, prefix)) * F.lit(float(multipliers.get(c, 1.0))) for c in classes}


def weighted_decision(
    scored: DataFrame,
    multipliers: Mapping[str, float],
    classes: Sequence[str] = CLASSES,
    prefix: str = "p_",
    out: str = "predicted",
) -> DataFrame:
    """Decision scores and their argmax (ties to the alphabetically first class)."""
    with_scores = scored.withColumns(decision_scores(classes, multipliers, prefix))
    return with_scores.withColumn(out, argmax_class({c: F.col(f"score_{c}") for c in classes}, sorted(classes)))


def multiplier_grid(steps: Sequence[int] = config.MULTIPLIER_GRID_STEPS, scale: int = config.MULTIPLIER_GRID_SCALE) -> list[float]:
    return [k / scale for k in steps]


def tune_multipliers(
    scored: DataFrame,
    label: str = config.LABEL_COL,
    by: Sequence[str] = (),
    prefix: str = "p_",
    steps: Sequence[int] = config.MULTIPLIER_GRID_STEPS,
    scale: int = config.MULTIPLIER_GRID_SCALE,
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Best weighted F1 over the grid of vol and invol multipliers (not_churned fixed at 1).

    Ties go to the lowest vol multiplier, then the lowest invol multiplier.
    No grid is joined to the users.  For each user and vol value the
    invol decision is monotone in the invol multiplier, so one threshold
    index per (user, vol value) describes the whole grid column; the
    thresholds are counted with map-side partial aggregation and the
    676 confusion matrices are expanded from that small table.
    """
    by = list(by)
    grid = multiplier_grid(steps, scale)
    m = len(grid)
    pn, pv, pi = (F.col(prob_col(c, prefix)) for c in ("not_churned", "vol_churn", "invol_churn"))
    vol_values = F.array(*[F.struct(F.lit(i).alias("a_idx"), F.lit(steps[i]).cast("double").alias("a_num")) for i in range(m)])
    b_values = F.array(*[F.lit(s).cast("double") / F.lit(float(scale)) for s in steps])
    per_user = scored.select(*by, F.col(label).alias("_actual"), pn.alias("_pn"), pv.alias("_pv"), pi.alias("_pi"),
                             F.explode(vol_values).alias("_a"))
    a = F.col("_a.a_num") / F.lit(float(scale))
    vol_score = F.col("_pv") * a
    fails = F.size(
        F.filter(b_values, lambda b: ~((b * F.col("_pi") >= F.col("_pn")) & (b * F.col("_pi") >= vol_score)))
    )
    below = F.when(F.col("_pn") >= vol_score, F.lit("not_churned")).otherwise(F.lit("vol_churn"))
    thresholds = per_user.groupBy(*by, F.col("_a.a_idx").alias("a_idx"), "_actual", fails.alias("k"), below.alias("below")).agg(
        F.count(F.lit(1)).alias("n")
    )
    expanded = thresholds.select("*", F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias("b_idx")).withColumn(
        "_pred", F.when(F.col("b_idx") >= F.col("k"), F.lit("invol_churn")).otherwise(F.col("below"))
    )
    counts = confusion_counts(expanded, "_actual", "_pred", [*by, "a_idx", "b_idx"], classes, weight=F.col("n"))
    scored_grid = metrics_from_counts(counts, classes)
    grid_arr = F.array(*[F.lit(g) for g in grid])
    best = scored_grid.groupBy(*by).agg(
        F.max_by(
            F.struct("a_idx", "b_idx", "weighted_f1"),
            F.struct(F.round("weighted_f1", 12), -F.col("a_idx"), -F.col("b_idx")),
        ).alias("_best")
    )
    return best.select(
        *by,
        F.element_at(grid_arr, F.col("_best.a_idx") + 1).alias("vol_multiplier"),
        F.element_at(grid_arr, F.col("_best.b_idx") + 1).alias("invol_multiplier"),
        F.col("_best.weighted_f1").alias("weighted_f1"),
    )


def with_margin(scored: DataFrame, classes: Sequence[str] = CLASSES, prefix: str = "score_") -> DataFrame:
    return scored.withColumn("margin", top_two_margin([F.col(f"{prefix}{c}") for c in classes]))


def priority_band(
    scored: DataFrame,
    classes: Sequence[str] = CLASSES,
    prefix: str = "score_",
    review: float = config.REVIEW_MARGIN,
    medium: float = config.MEDIUM_MARGIN,
) -> DataFrame:
    """Margin between the best and second-best decision score, banded; margins are not confidence."""
    m = with_margin(scored, classes, prefix)
    band = (
        F.when(F.col("margin") <= F.lit(review), "review").when(F.col("margin") <= F.lit(medium), "medium").otherwise("high")
    )
    return m.withColumn("band", band)


def margin_histogram(banded: DataFrame, predicted: str = "predicted", bins: int = 20) -> DataFrame:
    """Counts of margins in equal bins on ``[0, max(0.01, largest margin)]`` per predicted class, zeros included.

    Bin b holds ``low <= margin < high``; the last bin also holds the top.
    The top is one scalar, so it is computed once and the bin of each row
    is found by comparing against the bin's own edges.
    """
    top_row = banded.agg(F.max("margin").alias("m")).collect()[0]["m"]
    top = max(0.01, float(top_row) if top_row is not None else 0.0)
    t = F.lit(top)
    edges = F.sequence(F.lit(1), F.lit(bins))
    b = F.size(F.filter(edges, lambda k: ((k - 1) * t) / F.lit(bins) <= F.col("margin")))
    counted = banded.groupBy(predicted, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    classes = banded.select(predicted).distinct()
    grid = classes.select(predicted, F.explode(edges).alias("bin"))
    return grid.join(counted, [predicted, "bin"], "left").select(
        predicted,
        F.col("bin").cast("int").alias("bin"),
        (((F.col("bin") - 1) * t) / F.lit(bins)).alias("bin_low"),
        ((F.col("bin") * t) / F.lit(bins)).alias("bin_high"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def average_probabilities(members: Sequence[DataFrame], classes: Sequence[str] = CLASSES, id_col: str = config.ID_COL, prefix: str = "p_") -> DataFrame:
    """Unweighted mean of member probabilities per user and class, then the raw decision.

    Members are stacked and averaged by ``user_id`` (one shuffle with
    partial aggregation), not joined pairwise.
    """
    stacked = None
    for m in members:
        part = m.select(id_col, *[prob_col(c, prefix) for c in classes])
        stacked = part if stacked is None else stacked.unionByName(part)
    avg = stacked.groupBy(id_col).agg(*[F.avg(prob_col(c, prefix)).alias(prob_col(c, prefix)) for c in classes])
    return raw_decision(avg, classes, prefix)
