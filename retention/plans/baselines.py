"""Encoder, baseline and card-aggregate jobs over the last fold's users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention import config
from retention.operators import activity as A
from retention.operators import baselines as BL
from retention.operators import encoding as EN
from retention.plans import cohorts as CO
from retention.plans.features import distinct_users, first_properties, sources
from retention.sources.tables import SourceBundle

ID = config.ID_COL


def last_fold_roles(bundle: SourceBundle) -> DataFrame:
    return CO.folds(bundle).where(F.col("fold") == CO.last_fold())


def _train_profile(bundle: SourceBundle) -> DataFrame:
    train = last_fold_roles(bundle).where(F.col("role") == "train").select(ID)
    return train.join(first_properties(bundle), ID, "inner")


def one_hot_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Plan and country levels among training users, levels seen fewer than 5 times pooled."""
    return EN.one_hot_vocabulary(_train_profile(sources(spark, root)), ["subscription_plan", "country_code"], 5)


def ordinal_encode(spark: SparkSession, root: str) -> DataFrame:
    """Each subscriber's plan as its index among sorted training plans; unseen or no profile row gives -1."""
    b = sources(spark, root)
    levels = EN.ordinal_levels(_train_profile(b), ["subscription_plan"])
    users = distinct_users(b).select(ID).distinct()
    props = first_properties(b).select(ID, "subscription_plan", F.lit(False).alias("_missing"))
    u = users.join(props, ID, "left").withColumn("_missing", F.col("_missing").isNull())
    return EN.ordinal_encode(u, levels, "subscription_plan", "plan_code", missing_row="_missing").select(ID, "plan_code")


def _train_eval(bundle: SourceBundle) -> tuple[DataFrame, DataFrame]:
    roles = last_fold_roles(bundle)
    return roles.where(F.col("role") == "train"), roles.where(F.col("role") == "evaluation")


def majority_baseline(spark: SparkSession, root: str) -> DataFrame:
    """The most frequent training class predicted for every evaluation user of the last fold."""
    train, ev = _train_eval(sources(spark, root))
    return BL.majority_baseline(train, ev)


def stratified_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Seeded draws in proportion to training class shares for the last fold's evaluation users."""
    train, ev = _train_eval(sources(spark, root))
    return BL.stratified_baseline(train, ev, seed=42)


def modal_card_brand(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent card brand text per paying user."""
    return A.modal_value(sources(spark, root).payment_attempts, ID, "card_brand")


def secure_true_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of true among recognized 3-D Secure tokens per paying user."""
    return A.true_rate(sources(spark, root).payment_attempts, ID, "is_3d_secure")
