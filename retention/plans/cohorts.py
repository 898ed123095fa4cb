"""Cohort jobs: source loading, dataset checks, walk-forward folds and cohort tags."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention import config
from retention.operators import splits as SP
from retention.operators.checks import DatasetError, check_dataset, label_report
from retention.operators.properties import property_cardinality
from retention.plans.features import distinct_users, first_properties, sources
from retention.session import run_folder
from retention.sources.tables import SourceBundle, source_counts

ID = config.ID_COL


def labelled(bundle: SourceBundle) -> DataFrame:
    return SP.labelled_with_signup(distinct_users(bundle), first_properties(bundle))


def folds(bundle: SourceBundle, n_folds: int = 3, block: int | None = None) -> DataFrame:
    """Walk-forward fold rows with the label attached: fold, user_id, role, signup, rank, churn_status."""
    return SP.walk_forward_folds(labelled(bundle), n_folds, block)


def last_fold(n_folds: int = 3) -> int:
    return n_folds - 1


def cohorts(bundle: SourceBundle, fold_rows: DataFrame | None = None, n_folds: int = 3) -> DataFrame:
    fr = fold_rows if fold_rows is not None else folds(bundle, n_folds)
    return SP.stack_cohorts(distinct_users(bundle), fr, last_fold(n_folds))


# ------------------------------------------------------------------ jobs
def load_sources_job(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Row counts per source table; a missing table or required column fails the job.

    The id and label checks are written beside the counts as a one-row
    validation report; ``strict`` turns a failed check into an error.
    """
    b = sources(spark, root)
    report = label_report(b.subscribers)
    report.write.json(os.path.join(run_folder(spark, root, "load_sources"), "validation"))
    if strict:
        r = report.collect()[0]
        if r["null_ids"] or r["bad_labels"] or not r["classes_complete"]:
            raise DatasetError(
                f"subscribers fail validation: {r['null_ids']} null ids, {r['bad_labels']} bad labels, "
                f"observed classes {r['observed_classes']}"
            )
    return source_counts(b)


def check_dataset_job(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Violation counts of the subscriber invariants per split; ``strict`` fails on a conflict or a bad label."""
    return check_dataset(sources(spark, root).subscribers, strict=strict)


def property_cardinality_job(spark: SparkSession, root: str) -> DataFrame:
    """Users with more than one profile row, which a strict many-to-one join would refuse."""
    return property_cardinality(sources(spark, root).user_properties)


def walk_forward_folds_job(spark: SparkSession, root: str) -> DataFrame:
    """Train, tuning and evaluation roles of labelled users in three time-ordered folds."""
    return folds(sources(spark, root)).select("fold", ID, "role", "signup")


def fold_bounds_job(spark: SparkSession, root: str) -> DataFrame:
    """Size, signup range and ordering check of each role in each fold."""
    return SP.fold_bounds(folds(sources(spark, root)))


def cutoff_split_job(spark: SparkSession, root: str) -> DataFrame:
    """Labelled users split 30 days before the latest signup into train and validation."""
    return SP.cutoff_split(labelled(sources(spark, root)), 30)


def stack_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    """Every subscriber tagged with its cohort in the last fold, or as test."""
    return cohorts(sources(spark, root))
