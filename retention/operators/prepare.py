"""Model inputs: the feature spec, missing-value fill, schema alignment and feature groups."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retention import config
from retention.operators.features import feature_families

ID, LABEL, SPLIT = config.ID_COL, config.LABEL_COL, config.SPLIT_COL
KEYS = (ID, LABEL, SPLIT)


@dataclass(frozen=True)
class FeatureSpec:
    """Ordered model inputs: which are categories (text) and which are numbers."""

    columns: tuple[str, ...]
    categorical: tuple[str, ...]

    @property
    def numeric(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c not in self.categorical)

    def to_json(self) -> str:
        return json.dumps({"columns": list(self.columns), "categorical": list(self.categorical)})

    @staticmethod
    def from_json(text: str) -> "FeatureSpec":
        d = json.loads(text)
        return FeatureSpec(tuple(d["columns"]), tuple(d["categorical"]))


def feature_spec(df: DataFrame, exclude: Iterable[str] = KEYS) -> FeatureSpec:
    """Every column but id, label and split is an input; string columns are categorical."""
    ex = set(exclude)
    cols = tuple(f.name for f in df.schema.fields if f.name not in ex)
    cats = tuple(f.name for f in df.schema.fields if f.name not in ex and isinstance(f.dataType, T.StringType))
    return FeatureSpec(cols, cats)


def fill_features(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Null text becomes ``unknown``; null, NaN and infinite numbers become 0.0."""
    # SQL text, as building wide tables' expressions call by call takes seconds.
    out = {}
    for c in spec.columns:
        if c in spec.categorical:
            out[c] = F.expr(f"coalesce(cast(`{c}` AS string), 'unknown')")
        else:
            out[c] = F.expr(f"if(abs(cast(`{c}` AS double)) < double('infinity'), cast(`{c}` AS double), 0D)")
    return df.withColumns(out)


def align_schema(df: DataFrame, spec: FeatureSpec, keep: Sequence[str] = KEYS) -> DataFrame:
    """Inputs in training order: extras dropped, absent text ``unknown``, absent numbers 0.0."""
    cols = [F.col(k) for k in keep if k in df.columns]
    for c in spec.columns:
        if c in df.columns:
            cols.append(F.col(c))
        elif c in spec.categorical:
            cols.append(F.lit("unknown").alias(c))
        else:
            cols.append(F.lit(0.0).alias(c))
    return fill_features(df.select(*cols), spec)


SIMPLE_COLUMNS = (
    "subscription_plan",
    "country_code",
    "quiz_rows",
    "quiz_missing_answers",
    "quiz_answered",
    *[f"quiz_{a}" for a in config.QUIZ_ANSWERS],
    "quiz_cost_concern",
    "attempt_count",
    "attempt_success_count",
    "attempt_failure_count",
    "attempt_failure_rate",
    "attempt_amount_sum",
    "attempt_amount_mean",
    "purchase_count",
    "purchase_amount_sum",
    "purchase_amount_mean",
)


def group_columns(columns: Sequence[str], group: str) -> list[str]:
    if group == "all":
        return list(columns)
    if group == "simple":
        return [c for c in SIMPLE_COLUMNS if c in columns]
    family = set(feature_families()[group])
    return [c for c in columns if c in family]


def select_feature_groups(spec: FeatureSpec, include: Sequence[str], exclude: Sequence[str] = ()) -> FeatureSpec:
    """Union of the included families minus the excluded ones, in feature order, without repeats."""
    chosen: list[str] = []
    for g in include:
        for c in group_columns(spec.columns, g):
            if c not in chosen:
                chosen.append(c)
    dropped = {c for g in exclude for c in group_columns(spec.columns, g)}
    ordered = [c for c in spec.columns if c in chosen and c not in dropped]
    return FeatureSpec(tuple(ordered), tuple(c for c in spec.categorical if c in ordered))
