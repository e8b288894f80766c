"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from storkline.llm.logistic import sigmoid


class Forest(NamedTuple):
    """Tree ensemble stored as parallel node arrays. Leaves point to themselves, so traversal takes `depth` steps."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def chances(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row, vectorised over rows and trees."""
        rows = np.arange(len(features))[:, None]
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            left_mask = features[rows, self.feature[nodes]] <= self.threshold[nodes]
            nodes = np.where(left_mask, self.left[nodes], self.right[nodes])
        return sigmoid(self.base + self.value[nodes].sum(axis=1))


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting."""

    trees: int = 30
    depth: int = 3
    learning_rate: float = 0.3
    ridge: float = 1.0
    min_leaf_rows: int = 2
    min_gain: float = 0.5


class _Split(NamedTuple):
    feature: int
    threshold: float
    middle_value: float


class _TreeBuilder:
    """Builds trees into a shared node list using Newton steps on the logistic loss.

    After a split on a constrained feature, the mean of the two child values is an upper bound for the leaves of
    one subtree and a lower bound for the other. This makes each tree monotonic, and therefore the ensemble too.
    """

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        monotonic: Sequence[int],
        settings: BoostingParams,
    ):
        self.columns = np.ascontiguousarray(features.T)
        self.labels = labels
        self.monotonic = np.array(monotonic)
        self.settings = settings
        self.base = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        self.margins = np.full(len(labels), self.base)
        self.sorted_rows = np.argsort(self.columns, axis=1, kind="stable")
        self.nodes: list[tuple] = []

    def add_tree(self) -> int:
        probabilities = sigmoid(self.margins)
        self.gradients, self.curvatures = probabilities - self.labels, probabilities * (
            1 - probabilities
        )
        return self._add_node(self.sorted_rows, self.settings.depth, (-np.inf, np.inf))

    def _add_node(
        self, sorted_rows: np.ndarray, depth: int, bounds: tuple[float, float]
    ) -> int:
        split = self._best_split(sorted_rows, bounds) if depth else None
        if split is None:
            rows = sorted_rows[0]
            value, _ = self._step(
                self.gradients[rows].sum(), self.curvatures[rows].sum(), bounds
            )
            self.margins[rows] += self.settings.learning_rate * value
            self.nodes.append(
                (
                    0,
                    0.0,
                    len(self.nodes),
                    len(self.nodes),
                    self.settings.learning_rate * value,
                )
            )
        else:
            lower = (bounds[0], split.middle_value)
            upper = (split.middle_value, bounds[1])
            bounds_per_child = {
                1: (lower, upper),
                -1: (upper, lower),
                0: (bounds, bounds),
            }[self.monotonic[split.feature]]
            left_mask = (self.columns[split.feature] <= split.threshold)[sorted_rows]
            children = [
                self._add_node(
                    sorted_rows[mask].reshape(len(sorted_rows), -1),
                    depth - 1,
                    child_bounds,
                )
                for mask, child_bounds in zip((left_mask, ~left_mask), bounds_per_child)
            ]
            self.nodes.append((split.feature, split.threshold, *children, 0.0))
        return len(self.nodes) - 1

    def _step(
        self, grad_sum: np.ndarray, hess_sum: np.ndarray, bounds: tuple[float, float]
    ) -> tuple:
        """Return the optimal leaf value within `bounds` and its gain (twice the loss reduction)."""
        hess_sum = hess_sum + self.settings.ridge
        value = np.clip(-grad_sum / hess_sum, *bounds)
        return value, -value * (2 * grad_sum + hess_sum * value)

    def _best_split(
        self, sorted_rows: np.ndarray, bounds: tuple[float, float]
    ) -> _Split | None:
        num_rows = sorted_rows.shape[1]
        min_rows = self.settings.min_leaf_rows
        if num_rows < 2 * min_rows or np.ptp(self.labels[sorted_rows[0]]) == 0:
            return None
        values = np.take_along_axis(self.columns, sorted_rows, axis=1)
        cum_grad = self.gradients[sorted_rows].cumsum(axis=1)
        cum_hess = self.curvatures[sorted_rows].cumsum(axis=1)
        grad_sum = cum_grad[0, -1]
        hess_sum = cum_hess[0, -1]
        splits = slice(min_rows - 1, num_rows - min_rows)
        left, left_gain = self._step(cum_grad[:, splits], cum_hess[:, splits], bounds)
        right, right_gain = self._step(
            grad_sum - cum_grad[:, splits], hess_sum - cum_hess[:, splits], bounds
        )

        below = values[:, splits]
        above = values[:, 1:][:, splits]
        is_valid = (below < above) & (self.monotonic[:, None] * (right - left) >= 0)
        gains = np.where(is_valid, left_gain + right_gain, -np.inf)
        best = np.unravel_index(gains.argmax(), gains.shape)
        if (
            gains[best] - self._step(grad_sum, hess_sum, bounds)[1]
            < self.settings.min_gain
        ):
            return None
        threshold = min(
            (below[best] + above[best]) / 2, np.nextafter(above[best], -np.inf)
        )
        return _Split(int(best[0]), threshold, (left[best] + right[best]) / 2)


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    monotonic: Sequence[int],
    settings: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit to 0/1 `labels`. Scores are non-decreasing in features where `monotonic` is 1, non-increasing where -1.

    Boosting stops early once a tree finds no split. With no training rows, the model always predicts 0.5.
    """
    builder = _TreeBuilder(features, labels, monotonic, settings)
    roots = []
    for _ in range(settings.trees):
        first_node = len(builder.nodes)
        roots.append(builder.add_tree())
        if roots[-1] == first_node:
            break
    return Forest(
        *map(np.array, zip(*builder.nodes)),
        np.array(roots),
        settings.depth,
        builder.base
    )
