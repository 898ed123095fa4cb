"""Argmax over per-class columns with an explicit tie order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def argmax_class(columns: dict[str, Column], tie_order: Sequence[str]) -> Column:
    """Class whose column is largest; on equal values the earlier class in ``tie_order`` wins."""
    ordered = list(tie_order)
    best = F.lit(ordered[-1])
    # Walk the tie order backwards so that earlier classes override later ones.
    for i in range(len(ordered) - 2, -1, -1):
        name = ordered[i]
        beats_rest = F.lit(True)
        for other in ordered[i + 1 :]:
            beats_rest = beats_rest & (columns[name] >= columns[other])
        later = F.lit(True)
        for earlier in ordered[:i]:
            later = later & (columns[name] > columns[earlier])
        best = F.when(beats_rest & later, F.lit(name)).otherwise(best)
    return best


def top_two_margin(columns: Sequence[Column]) -> Column:
    """Largest value minus the second largest (0 when they are equal)."""
    arr = F.array_sort(F.array(*columns))
    n = len(columns)
    return F.element_at(arr, n) - F.element_at(arr, n - 1)
