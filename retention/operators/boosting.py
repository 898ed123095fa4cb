"""Gradient-boosted trees for one fit's labelled rows, as arrays that a Spark task can fit, score and explain with.

Studies fit many models on small labelled cohorts.  A fit of hundreds of
rounds is a long chain of short steps, so each fit runs whole inside one
task over a bounded number of rows, and many fits run side by side; scoring
covers all rows where they sit.

Trees are symmetric: all nodes of one level share a split, so a row's leaf
is a number whose binary digits are its answers to the tree's questions.
Text columns enter as the share of each class among a level's training rows;
a training row's own tenth of the rows is left out of its share.

This module is pickled by value, so executors need numpy and pandas but not
this package.
"""

from __future__ import annotations

import io
import json
from dataclasses import dataclass

import numpy as np

# Cells of the largest numpy intermediate.
BLOCK_CELLS = 4_000_000
# Most combinations of bins that a bundle of inputs may have.
BUNDLE_CELLS = 256
# Rows that a first look at two bundles takes; all rows decide.
ROWS_TO_COMPARE = 4096
NODES_AT_ONCE = 4
# Gradients are rounded to this part of one, so that their sums are exact in any order.
EXACT = 2.0**32
PARTS = 10
SMOOTHING = 5.0


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class Ensemble:
    columns: list[str]
    categorical: list[str]
    classes: list[str]
    levels: dict[str, list[str]]     # every training level of each text column
    shares: dict[str, np.ndarray]    # (levels + 1, classes - 1) class shares; the last row serves unseen levels
    start: np.ndarray                # (classes,) scores before the first tree
    inputs: np.ndarray               # (trees, depth) input that each level asks about
    cuts: np.ndarray                 # (trees, depth) the answer is "input > cut"
    values: np.ndarray               # (trees, 2^depth, classes) leaf scores
    covers: np.ndarray               # (trees, 2^depth) training rows per leaf
    gains: np.ndarray                # (inputs,) total split gain

    @property
    def rounds(self) -> int:
        return len(self.inputs)

    @property
    def owners(self) -> np.ndarray:
        """Column index behind every input."""
        width = [len(self.classes) - 1 if c in self.categorical else 1 for c in self.columns]
        return np.repeat(np.arange(len(self.columns)), width)

    def matrix(self, pdf) -> np.ndarray:
        """The rows' inputs; missing numbers lie below every cut."""
        import pandas as pd

        parts = []
        for c in self.columns:
            if c in self.categorical:
                parts.append(self.shares[c][pd.Index(self.levels[c]).get_indexer(pdf[c])])
            else:
                x = pdf[c].to_numpy(dtype=np.float64, na_value=np.nan)
                parts.append(np.where(np.isnan(x), -np.inf, x)[:, None])
        return np.hstack(parts)

    def leaves(self, x: np.ndarray, rounds: int | slice | np.ndarray | None = None) -> np.ndarray:
        """(rows, trees) leaf of every row in the first ``rounds`` trees, or in those that a slice or their numbers name."""
        trees = rounds if isinstance(rounds, (slice, np.ndarray)) else slice(rounds)
        inputs, cuts = self.inputs[trees], self.cuts[trees]
        out = np.zeros((len(x), len(inputs)), dtype=np.int64)
        for d in range(inputs.shape[1]):
            out = 2 * out + (x[:, inputs[:, d]] > cuts[:, d])
        return out

    def blocks(self, rows: int):
        """Row slices small enough for (rows, trees, classes) intermediates."""
        step = max(1, BLOCK_CELLS // max(1, self.rounds * len(self.classes)))
        return [slice(lo, lo + step) for lo in range(0, rows, step)]

    def scores(self, x: np.ndarray, rounds: int | None = None) -> np.ndarray:
        """(rows, classes) scores after the first ``rounds`` trees."""
        out = np.empty((len(x), len(self.classes)))
        for part in self.blocks(len(x)):
            leaf = self.leaves(x[part], rounds)
            out[part] = self.start + self.values[np.arange(leaf.shape[1]), leaf].sum(axis=1)
        return out

    def probabilities(self, pdf, rounds: int | None = None) -> np.ndarray:
        return _softmax(self.scores(self.matrix(pdf), rounds))

    def swapped_probabilities(self, pdf, others, rounds: int | None = None) -> np.ndarray:
        """(rows, 1 + columns, classes): the rows as they are, then with one column at a time taken from ``others``.

        Only the trees that ask about the column are walked again.
        """
        x, other, owners = self.matrix(pdf), self.matrix(others), self.owners
        asked = owners[self.inputs[:rounds]]
        out = np.empty((len(x), 1 + len(self.columns), len(self.classes)))
        for part in self.blocks(len(x)):
            leaf = self.leaves(x[part], rounds)
            out[part] = (self.start + self.values[np.arange(leaf.shape[1]), leaf].sum(axis=1))[:, None]
            for c in range(len(self.columns)):
                trees = np.flatnonzero((asked == c).any(axis=1))
                swapped = self.leaves(np.where(owners == c, other[part], x[part]), trees)
                out[part, 1 + c] += (self.values[trees, swapped] - self.values[trees, leaf[:, trees]]).sum(axis=1)
        return _softmax(out)

    def staged_decisions(self, pdf):
        """Per block of rows: its slice and the (rows, trees) most likely class after every tree."""
        x = self.matrix(pdf)
        for part in self.blocks(len(x)):
            leaf = self.leaves(x[part])
            yield part, (self.start + self.values[np.arange(self.rounds), leaf].cumsum(axis=1)).argmax(axis=2)

    def pack(self) -> tuple[str, bytes]:
        """The names as JSON and the numbers as one compressed archive."""
        names = {"columns": self.columns, "categorical": self.categorical, "classes": self.classes, "levels": self.levels}
        arrays = {k: getattr(self, k) for k in ("start", "inputs", "cuts", "values", "covers", "gains")}
        file = io.BytesIO()
        np.savez_compressed(file, **arrays, **{f"shares_{i}": self.shares[c] for i, c in enumerate(self.categorical)})
        return json.dumps(names), file.getvalue()

    @staticmethod
    def unpack(names: str, arrays: bytes) -> "Ensemble":
        head, data = json.loads(names), np.load(io.BytesIO(arrays), allow_pickle=False)
        shares = {c: data[f"shares_{i}"] for i, c in enumerate(head["categorical"])}
        return Ensemble(**head, shares=shares, **{k: data[k] for k in ("start", "inputs", "cuts", "values", "covers", "gains")})


def _class_shares(values, y: np.ndarray, k: int, part: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """A text column's levels, their class shares for scoring, and the training rows' own shares."""
    import pandas as pd

    codes, levels = pd.factorize(values, sort=True)
    missing = len(levels)
    codes = np.where(codes < 0, missing, codes)
    prior = (np.bincount(y, minlength=k) + 1.0) / (len(y) + k)
    counts = np.bincount((codes * PARTS + part) * k + y, minlength=(missing + 1) * PARTS * k).reshape(missing + 1, PARTS, k)
    whole = counts.sum(axis=1)
    others = whole[codes] - counts[codes, part]

    def smooth(n):
        return ((n + SMOOTHING * prior) / (n.sum(axis=1, keepdims=True) + SMOOTHING))[:, 1:]

    return [str(v) for v in levels], smooth(whole), smooth(others)


def _squares(sums: np.ndarray) -> np.ndarray:
    """Squared gradient sums over all classes, given those of all but the last."""
    return (sums**2).sum(axis=0) + sums.sum(axis=0) ** 2


def _split_scores(left: np.ndarray, whole: np.ndarray, l2: float) -> np.ndarray:
    """Every cut's score, summed up over the nodes; a few nodes at a time, so that their numbers stay in the processor's cache."""
    total = np.zeros(left.shape[2])
    for lo in range(0, left.shape[1], NODES_AT_ONCE):
        low = left[:, lo:lo + NODES_AT_ONCE]
        high = whole[:, lo:lo + NODES_AT_ONCE, None] - low
        for node in _squares(low[1:]) / (low[0] + l2 + 1e-9) + _squares(high[1:]) / (high[0] + l2 + 1e-9):
            total += node
    return total


def _bundles(binned: np.ndarray, bins: np.ndarray) -> list[tuple[list[int], np.ndarray, np.ndarray]]:
    """Inputs whose bins occur in few combinations, summed up together: per bundle its inputs, every row's combination and their bins.

    Many columns hold few values or follow from each other, so a bundle of
    several inputs has hardly more combinations than one input has bins.
    """
    found, columns = [], np.ascontiguousarray(binned.T, dtype=np.int32)
    few = slice(None, None, max(1, len(binned) // ROWS_TO_COMPARE))
    for j in np.argsort(-bins, kind="stable"):
        best, column = None, columns[j]
        # A few rows show how many combinations there are at least, which rules out most bundles.
        least = [np.count_nonzero(np.bincount(codes[few] * bins[j] + column[few])) - size for _, codes, size in found]
        for i in np.argsort(least, kind="stable"):
            _, codes, size = found[i]
            if size + least[i] > BUNDLE_CELLS or (best is not None and least[i] > best[0]):
                continue
            joint = codes * bins[j] + column
            seen = np.bincount(joint, minlength=size * bins[j]) > 0
            more = np.count_nonzero(seen) - size
            if size + more <= BUNDLE_CELLS and (best is None or (more, i) < best[:2]):
                best = more, i, joint, seen
        if best is None:
            found.append(([j], column, int(bins[j])))
        else:
            _, i, joint, seen = best
            found[i] = [*found[i][0], j], (seen.cumsum(dtype=np.int32) - 1)[joint], np.count_nonzero(seen)
    out = []
    for inputs, codes, size in found:
        members = np.zeros((size, len(inputs)), dtype=np.int64)
        members[codes] = binned[:, inputs]
        out.append((inputs, codes, members))
    return out


class _Splits:
    """Sums of row weights below every possible cut, node by node."""

    def __init__(self, binned: np.ndarray, usable: np.ndarray):
        bundles = _bundles(binned, binned.max(axis=0) + 1)
        self.below, slots = [], []
        for inputs, _, members in bundles:
            own = [(i, j, b) for i, j in enumerate(inputs) for b in np.flatnonzero(usable[j])]
            self.below.append(np.array([members[:, i] <= b for i, _, b in own], dtype=np.float64).reshape(len(own), len(members)).T)
            slots += [(j, b) for _, j, b in own]
        self.width = max(len(below) for below in self.below)
        self.codes = np.array([codes for _, codes, _ in bundles], dtype=np.min_scalar_type(self.width - 1))
        self.slots = tuple(np.array(slots, dtype=np.int64).reshape(-1, 2).T)  # input and bin of every cut

    def sums(self, weights: np.ndarray, rows: np.ndarray, node: np.ndarray, nodes: int) -> np.ndarray:
        """(weights, nodes, cuts) sums over the given rows."""
        if nodes > 1:
            # Node by node, sums are added up in a small stretch of memory.
            order = np.argsort(node.astype(np.int16), kind="stable")
            rows, node = rows[order], node[order]
        weights, out, at = weights[:, rows], np.empty((len(weights), nodes, len(self.slots[0]))), 0
        first, length = node * self.width, nodes * self.width
        cells = np.empty((len(weights), length))
        plain = (weights[0] == 1).all()
        # New memory for every bundle would take longer than the sums.
        picked, cell = np.empty(len(rows), dtype=self.codes.dtype), np.empty(len(rows), dtype=np.int64)
        for codes, below in zip(self.codes, self.below):
            size, cuts = below.shape
            np.add(first, np.take(codes, rows, out=picked, mode="clip"), out=cell)
            for i, w in enumerate(weights):
                cells[i] = np.bincount(cell, None if plain and i == 0 else w, length)
            out[:, :, at:at + cuts] = (cells.reshape(-1, self.width)[:, :size] @ below).reshape(len(weights), nodes, cuts)
            at += cuts
        return out


def fit_ensemble(pdf, label: str, columns: list[str], categorical: list[str], classes: list[str], settings: dict,
                 earlier: Ensemble | None = None) -> Ensemble:
    """Boosted softmax trees on all rows of ``pdf``; equal rows in equal order give equal trees.

    The first trees of a long schedule are those of a short one, so the trees
    of an ``earlier``, shorter fit on the same rows are taken over as they are.
    ``random_strength`` scales noise on split scores, in units of what a
    meaningless split gains by chance.
    """
    rng = np.random.default_rng(settings["seed"])
    k, depth, l2, least = len(classes), settings["depth"], settings["l2"], settings["min_rows_per_leaf"]
    y = pdf[label].map({c: i for i, c in enumerate(classes)}).to_numpy(dtype=np.int64)
    n = len(y)
    part = rng.permutation(n) % PARTS
    levels, shares, own = {}, {}, {}
    for c in categorical:
        levels[c], shares[c], own[c] = _class_shares(pdf[c], y, k, part)
    start = np.log((np.bincount(y, minlength=k) + 1.0) / (n + k))
    model = Ensemble(list(columns), list(categorical), list(classes), levels, shares, start, *[np.empty(0)] * 5)
    owners = model.owners
    x = model.matrix(pdf)
    for c in categorical:
        x[:, owners == columns.index(c)] = own[c]

    bins = settings["max_bins"]
    cuts = np.full((x.shape[1], bins - 1), np.inf)
    binned = np.empty(x.shape, dtype=np.int64)
    for j in range(x.shape[1]):
        # Cuts are values of the column, the largest left out: each leaves rows on both sides.
        seen = np.unique(x[:, j])
        found = seen[:-1] if len(seen) <= bins else np.unique(np.quantile(x[:, j], np.arange(1, bins) / bins, method="lower"))
        found = found[found < seen[-1]]
        cuts[j, : len(found)] = found
        binned[:, j] = np.searchsorted(found, x[:, j], side="left")
    usable = np.isfinite(cuts) | (cuts == -np.inf)

    rounds = settings["rounds"]
    model.inputs = np.zeros((rounds, depth), dtype=np.int64)
    model.cuts = np.full((rounds, depth), np.inf)
    model.values = np.zeros((rounds, 2**depth, k))
    model.covers = np.zeros((rounds, 2**depth))
    model.gains = np.zeros(x.shape[1])
    splits, everyone = _Splits(binned, usable), np.arange(n)
    truth, scores = np.eye(k)[y], np.tile(start, (n, 1))
    done = 0 if earlier is None else min(earlier.rounds, rounds)
    if done:
        for whole, first in ((model.inputs, earlier.inputs), (model.cuts, earlier.cuts), (model.values, earlier.values), (model.covers, earlier.covers)):
            whole[:done] = first[:done]
        model.gains += earlier.gains
    for t in range(done):
        # Later trees draw the same random numbers as in one long fit.
        rng.random(n)
        rng.standard_normal((depth, *usable.shape))
        scores += model.values[t, model.leaves(x, slice(t, t + 1))[:, 0]]
    for t in range(done, rounds):
        p = _softmax(scores)
        g, h = truth - p, p * (1 - p)
        used = (rng.random(n) < settings["subsample"]).astype(np.float64)
        noise = settings["random_strength"] * g.var(axis=0).sum()
        # The classes' gradients add up to zero, so the last one follows from the others.
        weights = np.vstack([used, np.round(g[:, :-1].T * EXACT) / EXACT * used])
        leaf = np.zeros(n, dtype=np.int64)
        left, whole = splits.sums(weights, everyone, leaf, 1), weights.sum(axis=1)[:, None]
        for d in range(depth):
            score = _split_scores(left, whole, l2)
            if least > 1:
                right = whole[0, :, None] - left[0]
                score[(((left[0] > 0) & (left[0] < least)) | ((right > 0) & (right < least))).any(axis=0)] = -np.inf
            noisy = np.full(usable.shape, -np.inf)
            noisy[splits.slots] = score
            noisy += noise * rng.standard_normal(usable.shape)
            j, b = np.unravel_index(noisy.argmax(), noisy.shape)
            up = np.zeros(n, dtype=np.int64)
            if noisy[j, b] > -np.inf:
                model.inputs[t, d], model.cuts[t, d] = j, cuts[j, b]
                before = (_squares(whole[1:]) / (whole[0] + l2 + 1e-9)).sum()
                model.gains[j] += max(0.0, score[(splits.slots[0] == j) & (splits.slots[1] == b)][0] - before)
                up = (binned[:, j] > b).astype(np.int64)
            parent, leaf = leaf, 2 * leaf + up
            if d + 1 < depth:
                # Only the smaller half of every node is summed up; the other half is the rest.
                leaves = np.bincount(leaf, minlength=2 ** (d + 1))
                smaller = leaves.reshape(-1, 2).argmin(axis=1)
                rows = np.flatnonzero(smaller[parent] == up)
                part = splits.sums(weights, rows, parent[rows], len(smaller))
                halves, parents = np.empty((*part.shape[:2], 2, part.shape[2])), np.arange(len(smaller))
                halves[:, parents, smaller], halves[:, parents, 1 - smaller] = part, left - part
                left = halves.reshape(len(weights), len(leaves), part.shape[2])
                whole = np.array([np.bincount(leaf, w, 2 ** (d + 1)) for w in weights])
        model.covers[t] = np.bincount(leaf, minlength=2**depth)
        for c in range(k):
            top, bottom = np.bincount(leaf, g[:, c], 2**depth), np.bincount(leaf, h[:, c], 2**depth)
            model.values[t, :, c] = settings["rate"] * top / (bottom + l2 + 1e-9)
        scores += model.values[t, leaf]
    return model
