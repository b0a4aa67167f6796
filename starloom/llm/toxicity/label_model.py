"""A generative label model that learns the accuracies of labeling functions (LFs) and their correlations.

Votes are modeled as a dependency forest: each LF depends on the latent label and on at most one other LF. The forest
maximizes conditional mutual information (Chow and Liu, 1968), so two LFs that nearly always agree count roughly as
one. Weak dependencies are pruned because they could act as a proxy for the label itself. The forest and the firing
rates are fitted jointly by expectation maximization (EM).

Fitting only needs the count of each vote pattern, so the input is bounded by the number of LFs, not the corpus size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_EM_ITERATIONS = 100
_MIN_CORRELATION = 0.25
# Prior firing rates of an LF on its target class and on the other class, and the prior's pseudo-count in texts.
_PRIOR_OWN = 0.3
_PRIOR_OTHER = 0.01
_PRIOR_TEXTS = 1.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * log_odds))


def _unpack_votes(vote_masks: np.ndarray, n_lfs: int) -> np.ndarray:
    return vote_masks[:, None] >> np.arange(n_lfs) & 1


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model. ``rates[label, lf, v]`` is an LF's firing rate when its parent fired (v = 1) or abstained.

    An LF with no dependency is its own parent. ``accuracies`` is the fraction of each LF's votes that are correct,
    and ``correlations`` holds the pairwise LF correlations conditional on the label.
    """

    prevalence: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, vote_masks: np.ndarray) -> np.ndarray:
        """Return the posterior probability of toxicity for each vote bitmask."""
        votes = _unpack_votes(vote_masks, len(self.parents))
        rates = self.rates[:, np.arange(len(self.parents)), votes[:, self.parents]]
        log_lik_clean, log_lik_toxic = np.log(np.where(votes, rates, 1 - rates)).sum(
            axis=2
        )
        return sigmoid(
            log_lik_toxic
            - log_lik_clean
            + np.log(self.prevalence / (1 - self.prevalence))
        )


def _build_max_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree (Prim's algorithm). Root node 0 is its own parent."""
    parents = np.zeros(len(weights), dtype=int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        parent, child = np.divmod(
            np.where(np.outer(in_tree, ~in_tree), weights, -np.inf).argmax(),
            len(weights),
        )
        parents[child], in_tree[child] = parent, True
    return parents


def _run_m_step(
    votes: np.ndarray, weights: np.ndarray, polarities: np.ndarray
) -> LabelModel:
    """Re-estimate the model from ``weights[label]``, the expected number of texts per vote pattern for each label."""
    lf_indices = np.arange(votes.shape[1])
    states = np.stack([1 - votes, votes], axis=2).astype(float)
    joint_counts = (
        np.einsum("yb,bis,bjt->yijst", weights, states, states, optimize=True) + 1e-9
    )
    totals = joint_counts.sum(axis=(3, 4), keepdims=True)
    independent_counts = (
        joint_counts.sum(axis=4, keepdims=True)
        * joint_counts.sum(axis=3, keepdims=True)
        / totals
    )
    covariance = (joint_counts - independent_counts)[..., 1, 1].sum(axis=0)
    std = np.sqrt(np.maximum(np.diag(covariance), 1e-6))
    correlations = covariance / np.outer(std, std)
    parents = _build_max_spanning_tree(
        (joint_counts * np.log(joint_counts / independent_counts)).sum(axis=(0, 3, 4))
    )
    parents = np.where(
        np.abs(correlations[parents, lf_indices]) >= _MIN_CORRELATION,
        parents,
        lf_indices,
    )

    edge_counts = joint_counts[:, parents, lf_indices]
    edge_counts[:, parents == lf_indices] = edge_counts[:, parents == lf_indices].sum(
        axis=2, keepdims=True
    )
    target_labels = (polarities > 0).astype(int)
    prior = np.where(np.arange(2)[:, None] == target_labels, _PRIOR_OWN, _PRIOR_OTHER)
    rates = (edge_counts[..., 1] + _PRIOR_TEXTS * prior[..., None]) / (
        edge_counts.sum(axis=3) + _PRIOR_TEXTS
    )

    vote_counts = weights @ votes + _PRIOR_TEXTS * prior
    prevalence = (weights[1].sum() + 0.1) / (weights.sum() + 1)
    accuracies = vote_counts[target_labels, lf_indices] / vote_counts.sum(axis=0)
    return LabelModel(prevalence, parents, rates, accuracies, correlations)


def fit_label_model(
    vote_masks: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    polarities: Sequence[int],
) -> LabelModel:
    """Fit the label model to vote bitmasks, their text ``counts`` and their true ``labels`` (NaN if unknown).

    EM is initialized from the majority vote. Known labels are optional and are held fixed where present.
    """
    votes = _unpack_votes(vote_masks, len(polarities))
    signs = np.array(polarities)
    posterior = sigmoid(3.0 * votes @ signs)
    for _ in range(_EM_ITERATIONS):
        posterior = np.where(np.isnan(labels), posterior, labels)
        model = _run_m_step(votes, counts * np.stack([1 - posterior, posterior]), signs)
        posterior = model.posterior(vote_masks)
    return model
