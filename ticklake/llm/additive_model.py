"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log odds are a sum of lookup tables over binned features. Cyclic gradient boosting updates each
table in turn with a shallow tree scaled by the learning rate. Main effects are fitted first,
followed by the pairwise interactions with the highest gain on the residuals.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

Term = tuple[int, ...]

# L2 regularisation added to each leaf's Hessian to shrink updates for leaves with few rows.
_DAMPING = 2.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters: ``bins`` per feature, interaction ``pairs``, cycles and learning rate."""

    bins: int = 32
    pairs: int = 6
    feature_cycles: int = 60
    pair_cycles: int = 30
    learning_rate: float = 0.05


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. ``tables`` maps one or two feature indices to per-bin log-odds terms."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        return list(map(np.searchsorted, self.edges, features.T))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return _sigmoid(log_odds)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit a model to ``features`` and binary ``labels``. With no training rows, it predicts 0.5."""
    intercept = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    model = AdditiveModel(
        [_compute_bin_edges(column, config.bins) for column in features.T],
        intercept,
        {},
    )
    bins = model.bins(features)
    log_odds = np.full(len(labels), intercept)

    def fit_tree(term: Term) -> tuple[float, np.ndarray]:
        shape = [len(model.edges[feature]) + 1 for feature in term]
        flat_bins = np.ravel_multi_index([bins[feature] for feature in term], shape)
        probabilities = _sigmoid(log_odds)
        slopes, curvatures = (
            np.bincount(flat_bins, weights, np.prod(shape)).reshape(shape)
            for weights in (labels - probabilities, probabilities * (1 - probabilities))
        )
        return (_fit_main_effect_tree if len(term) == 1 else _fit_interaction_tree)(
            slopes, curvatures
        )

    def boost(terms: Sequence[Term], cycles: int) -> None:
        for term in [*terms] * cycles:
            step = config.learning_rate * fit_tree(term)[1]
            model.tables[term] = model.tables.get(term, 0) + step
            log_odds[:] += step[tuple(bins[feature] for feature in term)]

    nonconstant_features = [
        feature for feature, edges in enumerate(model.edges) if len(edges)
    ]
    boost([(feature,) for feature in nonconstant_features], config.feature_cycles)
    pairs_by_gain = sorted(
        combinations(nonconstant_features, 2), key=lambda pair: -fit_tree(pair)[0]
    )
    boost(pairs_by_gain[: config.pairs], config.pair_cycles)
    return model


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges midway between adjacent values: half quantile-based, half equal-width.

    Quantile binning alone would merge the sparse tail, where low-quality texts lie, into one bin.
    """
    uniques = np.unique(values)
    if len(uniques) < 2:
        return np.zeros(0)
    fractions = np.linspace(0, 1, num_bins // 2, endpoint=False)
    candidate_edges = np.append(
        np.quantile(values, fractions),
        uniques[0] + fractions * (uniques[-1] - uniques[0]),
    )
    upper_indices = np.unique(
        np.searchsorted(uniques, candidate_edges, "right").clip(1, len(uniques) - 1)
    )
    return (uniques[upper_indices - 1] + uniques[upper_indices]) / 2


def _prefix_sums(sums: np.ndarray) -> np.ndarray:
    """Return cumulative sums along every axis, each with a leading zero."""
    for axis in range(sums.ndim):
        sums = np.insert(sums.cumsum(axis), 0, 0, axis)
    return sums


def _fit_main_effect_tree(
    slopes: np.ndarray, curvatures: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the gain and lookup table of the best tree with two splits on one feature."""

    def compute_leaf_sums(cumsum: np.ndarray) -> np.ndarray:
        low, high = np.sort(np.indices((len(cumsum), len(cumsum))), axis=0)
        return np.array(
            [cumsum[low], cumsum[high] - cumsum[low], cumsum[-1] - cumsum[high]]
        )

    gain, splits, leaf_values = _find_best_splits(
        compute_leaf_sums(_prefix_sums(slopes)),
        compute_leaf_sums(_prefix_sums(curvatures)),
    )
    return (
        gain,
        leaf_values[np.searchsorted(sorted(splits), np.arange(len(slopes)), "right")],
    )


def _fit_interaction_tree(
    slopes: np.ndarray, curvatures: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the gain and lookup table of the best tree with one split on each of two features."""

    def compute_leaf_sums(cumsum: np.ndarray) -> np.ndarray:
        top, left = cumsum[:, -1:], cumsum[-1:, :]
        return np.array(
            [cumsum, top - cumsum, left - cumsum, cumsum[-1, -1] - top - left + cumsum]
        )

    gain, (row_split, column_split), leaf_values = _find_best_splits(
        compute_leaf_sums(_prefix_sums(slopes)),
        compute_leaf_sums(_prefix_sums(curvatures)),
    )
    rows, columns = np.indices(slopes.shape)
    return gain, leaf_values[2 * (rows >= row_split) + (columns >= column_split)]


def _find_best_splits(
    slopes: np.ndarray, curvatures: np.ndarray
) -> tuple[float, tuple, np.ndarray]:
    """Return the best gain, its splits and leaf values, given leaf sums for each pair of splits."""
    leaf_values = slopes / (curvatures + _DAMPING)
    gains = (leaf_values * slopes).sum(axis=0)
    splits = np.unravel_index(gains.argmax(), gains.shape)
    return gains[splits], splits, leaf_values[:, splits[0], splits[1]]
