"""A generative label model that combines noisy labelling functions into probabilistic labels.

Each labelling function (LF) either fires or abstains. Given the latent label, an LF depends on at
most one other (a Chow-Liu forest), so correlated LFs are not double-counted. Expectation
maximisation estimates both the forest and the firing rates from the frequency of each vote
pattern. Rows with a known label anchor the fit.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np

from payweir.llm.linear import sigmoid

_SMOOTHING = 0.01
# Minimum fraction of an LF's entropy that another must explain to keep their edge. Weaker edges
# would only absorb the agreement from which the latent label is inferred.
_MIN_DEPENDENCE = 0.1


class LabelModel(NamedTuple):
    """Fitted label model parameters.

    ``firing[label, lf, parent_vote]`` is the probability that the LF fires. An independent LF has
    parent -1 and the same rate for both parent votes. ``accuracies`` holds each LF's precision.
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of binary votes."""
        rates = self.firing[:, np.arange(votes.shape[1]), votes[:, self.parents]]
        log_lik_neg, log_lik_pos = np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
        return sigmoid(
            np.log(self.prior / (1 - self.prior)) + log_lik_pos - log_lik_neg
        )


def fit_label_model(
    votes: np.ndarray,
    weights: np.ndarray,
    labels: np.ndarray,
    first_guess: np.ndarray,
    iterations: int = 20,
) -> LabelModel:
    """Fit to weighted rows of ``votes``, initialising NaN ``labels`` from ``first_guess``."""
    return run_expectation_maximisation(
        partial(expected_counts, votes, weights, labels, first_guess), iterations
    )


def run_expectation_maximisation(
    e_step: Callable[[LabelModel | None], np.ndarray], iterations: int = 20
) -> LabelModel:
    """Run EM, where ``e_step`` sums :func:`expected_counts` over local or distributed rows."""
    model = None
    for _ in range(iterations):
        model = _estimate_parameters(e_step(model) + _SMOOTHING)
    return model


def expected_counts(
    votes: np.ndarray,
    weights: np.ndarray,
    labels: np.ndarray,
    first_guess: np.ndarray,
    model: LabelModel | None,
) -> np.ndarray:
    """Return weighted expected counts, indexed by ``[label, lf_i, vote_i, lf_j, vote_j]``."""
    posterior = np.where(
        np.isnan(labels), model.posterior(votes) if model else first_guess, labels
    )
    label_weights = weights * np.array([1 - posterior, posterior])
    one_hot = np.stack([1 - votes, votes], axis=2).astype(float)
    return np.einsum(
        "yr,ria,rjb->yiajb", label_weights, one_hot, one_hot, optimize=True
    )


def _estimate_parameters(joint: np.ndarray) -> LabelModel:
    lf_indices = np.arange(joint.shape[1])
    marginals = joint[:, :, :, 0].sum(axis=3)
    totals = marginals[:, 0].sum(axis=1)
    rates = marginals / totals[:, None, None]
    independent_joint = marginals[:, :, :, None, None] * rates[:, None, None]
    mutual_info = (joint * np.log(joint / independent_joint)).sum(axis=(0, 2, 4))
    parents = _maximum_spanning_tree(mutual_info)
    entropies = mutual_info.diagonal()
    thresholds = _MIN_DEPENDENCE * np.minimum(entropies, entropies[parents])
    parents[mutual_info[lf_indices, parents] < thresholds] = -1

    # One pseudo-count at the LF's marginal rate smooths the estimates for rare parent votes.
    parent_joint = np.moveaxis(joint[:, lf_indices, :, parents], 0, 1)
    firing = (parent_joint[:, :, 1] + rates[:, :, 1:]) / (parent_joint.sum(axis=2) + 1)
    firing[:, parents < 0] = rates[:, parents < 0, 1:]
    accuracies = marginals[1, :, 1] / marginals[:, :, 1].sum(axis=0)
    return LabelModel(totals[1] / totals.sum(), parents, firing, accuracies)


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning tree rooted at LF 0 (Prim's algorithm)."""
    parents = np.full(len(edge_weights), -1)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
