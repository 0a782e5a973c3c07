"""A yes-or-no decision tree for small tables, light enough to be applied inside a task."""

from dataclasses import dataclass

import numpy as np

# A side of a split is decisive if it has one label alone, at least this many rows, and this share of its node.
_DECISIVE_ROWS, _DECISIVE_SHARE = 30, 0.2


@dataclass(frozen=True)
class Split:
    feature: int
    threshold: float
    at_most: "Split | bool"
    above: "Split | bool"


def fit_tree(features: np.ndarray, labels: np.ndarray, max_depth: int) -> Split | bool:
    """Split off the largest decisive side, or else split by entropy.

    So a rule without exceptions is learnt once, from all its rows, and not again in every branch (Buja and Lee, "Data
    Mining Criteria for Tree-Based Regression and Classification", KDD 2001). Ties go to the earlier feature, and an
    evenly divided leaf says yes.
    """
    best = None
    if max_depth and labels.any() and not labels.all():
        candidates = (
            _best_threshold(values, labels, feature)
            for feature, values in enumerate(features.T)
        )
        best = min(filter(None, candidates), default=None)
    if best is None:
        return bool(2 * labels.sum() >= len(labels))
    _, feature, threshold = best
    low = features[:, feature] <= threshold
    at_most, above = (
        fit_tree(features[side], labels[side], max_depth - 1) for side in (low, ~low)
    )
    return at_most if at_most == above else Split(feature, threshold, at_most, above)


def predict(tree: Split | bool, row: list[float]) -> bool:
    while not isinstance(tree, bool):
        tree = tree.at_most if row[tree.feature] <= tree.threshold else tree.above
    return tree


def _best_threshold(
    values: np.ndarray, labels: np.ndarray, feature: int
) -> tuple[float, int, float] | None:
    levels, level_of_row = np.unique(values, return_inverse=True)
    if len(levels) < 2:
        return None
    rows, yes = (
        np.cumsum(np.bincount(level_of_row))[:-1],
        np.cumsum(np.bincount(level_of_row, labels))[:-1],
    )
    rows, yes = np.array([rows, len(labels) - rows]), np.array(
        [yes, labels.sum() - yes]
    )
    entropy = -sum(
        count * np.log(np.maximum(count, 1) / rows) for count in (yes, rows - yes)
    ).sum(axis=0)
    pure_rows = (rows * (yes % rows == 0)).max(axis=0)
    cost = np.where(
        pure_rows >= max(_DECISIVE_ROWS, _DECISIVE_SHARE * len(labels)),
        -pure_rows,
        entropy.round(7),
    )
    best = cost.argmin()
    return float(cost[best]), feature, float(levels[best : best + 2].mean())
