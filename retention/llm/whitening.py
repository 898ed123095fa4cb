"""Whitens vectors: uncorrelated components of unit variance, the leading ones first.

Sums and products of integer components are exact, so the covariance is the
same however rows are dealt.  Its leading eigenvalues are found by slicing the
spectrum: the signs in an LDL' factorisation of the covariance less a shift
tell how many eigenvalues lie above the shift.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm.vectors import as_matrix, integer_vectors, widest

#: A component with a smaller share of the variance holds rounding errors only.
LEAST_SHARE = 1e-13


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed `shift`: the positive pivots of an LDL' factorisation of matrix - shift.

    The largest entry left is the next pivot, alone on the diagonal or in a
    block of two off it (one positive and one negative eigenvalue), which
    keeps the factorisation stable for every shift.
    """
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        diagonal = np.abs(np.diag(a))
        i = int(diagonal.argmax())
        off = np.abs(a - np.diag(np.diag(a)))
        r, c = divmod(int(off.argmax()), len(a))
        if diagonal[i] == 0 and off[r, c] == 0:
            return above
        pivots = [i] if diagonal[i] >= 0.64 * off[r, c] else [r, c]
        rest = np.delete(np.arange(len(a)), pivots)
        block, side = a[np.ix_(pivots, pivots)], a[np.ix_(rest, pivots)]
        above += int(block[0, 0] > 0) if len(pivots) == 1 else 1
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(block, side.T)
        a = (a + a.T) / 2
    return above


def _solve(matrix: np.ndarray, shift: float, vector: np.ndarray) -> np.ndarray | None:
    """The direction of (matrix - shift)^-1 vector, or None if that matrix can't be inverted."""
    try:
        longer = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
    except np.linalg.LinAlgError:
        return None
    most = np.abs(longer).max()
    return longer / most / np.linalg.norm(longer / most) if np.isfinite(most) else None


def _refine(matrix: np.ndarray, low: float, high: float, found: list[np.ndarray], scale: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from the middle of an interval, apart from the eigenvectors already found."""
    basis = np.array(found).reshape(-1, len(matrix))
    apart = lambda v: v - basis.T @ (basis @ v)
    rng, value = np.random.default_rng(len(found)), (low + high) / 2
    vector = apart(apart(rng.normal(size=len(matrix))))
    vector /= np.linalg.norm(vector)
    residual = np.inf
    for step in range(50):
        longer = _solve(matrix, value, vector)
        if longer is None:  # the shift is an eigenvalue to the last bit
            longer = _solve(matrix, value + 1e-15 * scale, vector)
        vector = apart(apart(longer))
        vector /= np.linalg.norm(vector)
        quotient, last = float(vector @ matrix @ vector), residual
        residual = float(np.linalg.norm(matrix @ vector - quotient * vector))
        # The first two steps keep the middle as their shift, so that the vector turns to the eigenvalue inside.
        value = quotient if step and low <= quotient <= high else (low + high) / 2
        if residual <= 1e-12 * scale and residual >= last / 2:  # as exact as doubles allow
            break
    return quotient, vector


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    Counts halve an interval until it holds one eigenvalue only, Rayleigh
    quotient iteration finds it, and counts on both sides of the value confirm
    its number.  Eigenvalues too close to tell apart get orthogonal vectors.
    """
    size = len(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0)) or 1.0
    counts = {-1.01 * scale: size, 1.01 * scale: 0}
    count = lambda shift: counts[shift] if shift in counts else counts.setdefault(shift, count_above(matrix, shift))
    values: list[float] = []
    vectors: list[np.ndarray] = []
    tolerance = 1e-13 * scale
    for j in range(1, min(k, size) + 1):
        low = max(s for s, n in counts.items() if n >= j)
        high = min(s for s, n in counts.items() if n < j)
        while True:
            if count(low) - count(high) == 1 or high - low <= tolerance:
                value, vector = _refine(matrix, low, high, vectors, scale)
                if count(value - tolerance) >= j > count(value + tolerance):
                    break
                if high - low <= tolerance:
                    raise ArithmeticError(f"eigenvalue {j} between {low} and {high} can't be confirmed")
            middle = (low + high) / 2
            low, high = (middle, high) if count(middle) >= j else (low, middle)
        values.append(value)
        vectors.append(vector)
    order = np.argsort(-np.array(values), kind="stable")
    return np.array(values)[order], np.array(vectors).reshape(-1, size)[order].T


def _moments(rows: DataFrame, width: int, change, exact: bool = True, products: bool = True) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows, and sums and products of the columns of `change(x)`: a small matrix per task, added up by Spark.

    Exact moments are of integers, others of doubles.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, batch.num_rows, 8192):
                y = change(as_matrix(batch.slice(at, 8192).column("x"), width))
                y = np.column_stack([np.ones(len(y)), y])
                product = (y if products else y[:, :1]).T @ y  # of integers, exact in doubles
                total = (0 if total is None else total) + (np.rint(product).astype(np.int64) if exact else product)
        if total is not None:
            i, j = np.triu_indices(len(total), m=total.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], ["i", "j", "value"])

    summed = rows.mapInArrow(add, f"i int, j int, value {'long' if exact else 'double'}").groupBy("i", "j").agg(F.sum("value")).collect()
    side = 1 + max((r["j"] for r in summed), default=0)
    table = np.zeros((side, side), dtype=object if exact else np.float64)
    for i, j, value in summed:
        table[i, j] = table[j, i] = value
    return int(table[0, 0]), table[0, 1:], table[1:, 1:]


def whiten(vectors: DataFrame, scale: int, components: int, column: str = "embedding") -> DataFrame:
    """One row per vector and component: vec_id, component (from 1), n, deviation, whitened, explained, identity_error.

    Components of the vectors count as floor(scale * component); adding a
    constant to all of them changes nothing.  `n` is the number of vectors and
    `deviation` the squared distance from their mean, times n squared, as an
    exact decimal.  `explained` is the component's share of all variance.
    `identity_error` is one value, measured on all results: the largest
    difference between their covariance and the identity.

    Null vectors and those with null, NaN or infinite components are left out;
    shorter ones count as filled up with zeros, and repeated rows count each
    time.  Components without variance can't be whitened and are left out, so
    equal vectors give no rows.
    """
    width = widest(vectors, column)[1]
    rows = integer_vectors(vectors, scale, width, column)
    n, total, _ = _moments(rows, width, lambda x: x, products=False)
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double"
    values = np.zeros(0)
    if n:
        middle = np.array([round(t / n) for t in total], dtype=np.int64)
        _, rest, products = _moments(rows, width, lambda x: x - middle)
        # n * n * covariance, from exact integers.
        exact = n * products - np.outer(rest, rest)
        covariance = np.array([[float(v) / n / n for v in row] for row in exact])
        values, axes = leading_eigenpairs(covariance, components)
        share = values / (np.trace(covariance) or 1.0)
        values, axes, share = values[share > LEAST_SHARE], axes[:, share > LEAST_SHARE], share[share > LEAST_SHARE]
    if not len(values):
        return rows.sparkSession.createDataFrame([], schema + ", identity_error double")
    shift, turn = np.array([float(r) / n for r in rest]), axes / np.sqrt(values)
    change = lambda x: ((x - middle) - shift) @ turn
    _, sums, squares = _moments(rows, width, change, exact=False)
    error = float(np.abs(squares / n - np.outer(sums, sums) / n / n - np.eye(len(values))).max())
    own = [int(r) for r in rest]
    square = sum(r * r for r in own)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                x = as_matrix(part.column("x"), width) - middle
                # |n z - r|^2 in whole numbers of any size
                lengths, along = (x * x).sum(axis=1).tolist(), (x.astype(object) @ np.array(own, dtype=object)).tolist()
                deviation = pa.array([n * n * a - 2 * n * b + square for a, b in zip(lengths, along)], pa.decimal128(38, 0))
                each = pa.array(np.repeat(np.arange(len(x)), k))
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id").take(each), pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()), pa.array(np.full(len(each), n)),
                     deviation.take(each), pa.array(((x - shift) @ turn).ravel()), pa.array(np.tile(share, len(x)))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained"],
                )

    return rows.mapInArrow(project, schema).withColumn("identity_error", F.lit(error))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
