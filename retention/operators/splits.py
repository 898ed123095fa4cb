"""Time-ordered splits of labelled users: walk-forward folds, a cutoff split and cohort tags.

Users are ranked by ``(signup, user_id)`` with the bucketed global rank, so
no step moves all users into one task.  Only the user count and the fold
bounds reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retention import config
from retention.operators.ranking import global_rank

ID = config.ID_COL
ROLES = ("train", "tuning", "evaluation")
COHORT_OF_ROLE = {"train": "historical_train", "tuning": "tuning", "evaluation": "final_evaluation"}


class SplitError(ValueError):
    pass


def labelled_with_signup(users: DataFrame, first_props: DataFrame) -> DataFrame:
    """Distinct labelled (``split = 'train'``) users with their parsed signup, null signups dropped."""
    lab = users.where(F.col(config.SPLIT_COL) == "train").select(ID, config.LABEL_COL).dropDuplicates([ID])
    return lab.join(first_props.select(ID, "signup"), ID, "inner").where(F.col("signup").isNotNull())


def rank_by_signup(labelled: DataFrame) -> DataFrame:
    keyed = labelled.withColumn("_signup_us", F.unix_micros("signup"))
    return global_rank(keyed, "_signup_us", [ID], out="rank").drop("_signup_us")


def fold_plan(n: int, folds: int = 3, block: int | None = None) -> list[tuple[int, int, int]]:
    """``(fold, t, block)`` per fold: train is ranks below t, then one tuning and one evaluation block."""
    b = block if block is not None else n // (folds + 3)
    if b <= 0:
        raise SplitError(f"{n} users are too few for {folds} folds")
    plan = []
    for i in range(folds):
        t = n - (folds + 1 - i) * b
        if t <= 0:
            raise SplitError(f"{n} users are too few for {folds} folds of block {b}")
        plan.append((i, t, b))
    return plan


def _roles_of(rank: Column, plan: list[tuple[int, int, int]]) -> Column:
    entries = []
    for fold, t, b in plan:
        role = (
            F.when(rank < t, F.lit("train"))
            .when(rank < t + b, F.lit("tuning"))
            .when(rank < t + 2 * b, F.lit("evaluation"))
        )
        entries.append(F.struct(F.lit(fold).alias("fold"), role.alias("role")))
    return F.filter(F.array(*entries), lambda e: e["role"].isNotNull())


def walk_forward_folds(labelled: DataFrame, folds: int = 3, block: int | None = None) -> DataFrame:
    """One row per (fold, user) in a role: ``fold, user_id, role, signup, rank`` (plus the label)."""
    ranked = rank_by_signup(labelled)
    n = labelled.count()
    plan = fold_plan(n, folds, block)
    exploded = ranked.select("*", F.explode(_roles_of(F.col("rank"), plan)).alias("_r"))
    return exploded.select(
        F.col("_r.fold").cast("int").alias("fold"), ID, F.col("_r.role").alias("role"), "signup", "rank",
        *[c for c in labelled.columns if c not in (ID, "signup")],
    )


def fold_bounds(fold_rows: DataFrame) -> DataFrame:
    """Size and signup range of each (fold, role), and whether it lies wholly after the previous role."""
    agg = fold_rows.groupBy("fold", "role").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("signup").alias("first_signup"),
        F.max("signup").alias("last_signup"),
        F.min("rank").alias("_lo"),
        F.max("rank").alias("_hi"),
    )
    order = F.when(F.col("role") == "train", 0).when(F.col("role") == "tuning", 1).otherwise(2)
    prev_hi = F.lag("_hi").over(Window.partitionBy("fold").orderBy(order))
    return agg.withColumn(
        "ordered", F.when(F.col("role") == "train", F.lit(True)).otherwise(F.coalesce(F.col("_lo") > prev_hi, F.lit(False)))
    ).select("fold", "role", "rows", "first_signup", "last_signup", "ordered")


def cutoff_split(labelled: DataFrame, validation_days: int = 30) -> DataFrame:
    """Train is signup before ``latest signup - days``, validation at or after it; fails if a side is empty."""
    latest = labelled.agg(F.max("signup").alias("m")).collect()[0]["m"]
    if latest is None:
        raise SplitError("no labelled user has a signup")
    cutoff = F.lit(latest) - F.make_dt_interval(F.lit(validation_days))
    out = labelled.select(ID, F.when(F.col("signup") < cutoff, "train").otherwise("validation").alias("side"), "signup")
    sides = {r["side"]: r["n"] for r in out.groupBy("side").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sides.get("train") or not sides.get("validation"):
        raise SplitError(f"cutoff split left a side empty: {sides}")
    return out


def stack_cohorts(users: DataFrame, fold_rows: DataFrame, fold: int) -> DataFrame:
    """Every distinct subscriber tagged by its role in ``fold``; test users as ``test``, others ``unused``."""
    roles = fold_rows.where(F.col("fold") == fold).select(ID, "role")
    mapping = F.create_map(*[x for kv in COHORT_OF_ROLE.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    tagged = users.select(ID, config.SPLIT_COL).dropDuplicates([ID]).join(roles, ID, "left")
    return tagged.select(
        ID,
        F.when(F.col(config.SPLIT_COL) == "test", F.lit("test"))
        .otherwise(F.coalesce(mapping[F.col("role")], F.lit("unused")))
        .alias("cohort"),
    )
