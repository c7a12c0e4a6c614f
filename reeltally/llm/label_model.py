"""A generative model of noisy labeling functions (LFs), fitted by expectation-maximization.

Given the latent class, each LF depends on at most one other. The dependencies form the tree that
maximizes conditional mutual information (Chow and Liu, 1968), so correlated LFs are not
double-counted. The model needs only the frequency of each vote pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from reeltally.llm.boosting import sigmoid

SMOOTHING = 0.05
TOLERANCE = 1e-5

# LFs with conditional mutual information below this value, in nats, are treated as independent.
MIN_MUTUAL_INFORMATION = 0.002


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model with tree-structured dependencies between labeling functions.

    ``joint[y, i, j, a, b]`` is the joint probability of class y, LF i voting a and LF j voting b.
    ``parents[i]`` is the LF that LF i depends on, or i itself for a root.
    """

    joint: np.ndarray
    parents: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each vote pattern."""
        lf_indices = np.arange(len(self.parents))
        vote_matrix = _unpack_votes(votes, len(lf_indices))
        parent_votes = vote_matrix[:, self.parents]
        prior = self.joint[:, 0, 0].sum(axis=(1, 2))
        pair_probs = self.joint[:, lf_indices, self.parents, vote_matrix, parent_votes]
        parent_probs = self.joint.sum(axis=3)[:, lf_indices, self.parents, parent_votes]
        parent_probs = np.where(
            self.parents == lf_indices, prior[:, None, None], parent_probs
        )
        log_prob_neg, log_prob_pos = np.log(prior)[:, None] + np.log(
            pair_probs / parent_probs
        ).sum(axis=2)
        return sigmoid(log_prob_pos - log_prob_neg)

    def accuracies(self) -> np.ndarray:
        """Return each LF's precision: the probability that a text it flags is positive."""
        flagged_probs = self.joint[..., 1, 1].diagonal(axis1=1, axis2=2)
        return flagged_probs[1] / flagged_probs.sum(axis=0)

    def correlations(self) -> np.ndarray:
        """Return the signed mutual information of each pair of LFs given the class, in nats.

        A class contributes a negative term if the two LFs are negatively correlated within it.
        """
        marginal_i = self.joint.sum(axis=4, keepdims=True)
        marginal_j = self.joint.sum(axis=3, keepdims=True)
        log_lift = np.log(
            self.joint
            * self.joint.sum(axis=(3, 4), keepdims=True)
            / (marginal_i * marginal_j)
        )
        return (
            np.sign(log_lift[..., 1, 1]) * (self.joint * log_lift).sum(axis=(3, 4))
        ).sum(axis=0)


def fit_label_model(
    votes: np.ndarray, weights: np.ndarray, labels: np.ndarray, num_lfs: int
) -> LabelModel:
    """Fit the model to weighted vote patterns. ``labels`` holds their class, or NaN if unknown.

    Starts with independent LFs, then repeatedly adds an edge between the most correlated pair that
    is not yet connected and refits, until no such pair remains. Each fit runs to convergence.
    """
    vote_matrix = _unpack_votes(votes, num_lfs).astype(float)
    posteriors = np.where(np.isnan(labels), np.where(votes > 0, 0.9, 0.01), labels)
    parents = np.arange(num_lfs)
    tree_ids = np.arange(num_lfs)
    while True:
        model = LabelModel(
            _estimate_joint_probabilities(vote_matrix, weights, posteriors),
            parents.copy(),
        )
        new_posteriors = np.where(np.isnan(labels), model.posterior(votes), labels)
        delta = weights @ np.abs(new_posteriors - posteriors)
        posteriors = new_posteriors
        if delta > TOLERANCE * weights.sum():
            continue
        edge_scores = model.correlations() * (tree_ids[:, None] != tree_ids)
        if edge_scores.max() < MIN_MUTUAL_INFORMATION:
            return model
        child, parent = np.unravel_index(edge_scores.argmax(), edge_scores.shape)
        _attach_subtree(parents, child, parent)
        tree_ids[tree_ids == tree_ids[child]] = tree_ids[parent]


def _attach_subtree(parents: np.ndarray, child: int, parent: int) -> None:
    """Attach the child's tree to ``parent``, reversing the edges from ``child`` to its old root."""
    while parents[child] != child:
        parents[child], child, parent = parent, parents[child], child
    parents[child] = parent


def _unpack_votes(votes: np.ndarray, num_lfs: int) -> np.ndarray:
    return (votes[:, None] >> np.arange(num_lfs)) & 1


def _estimate_joint_probabilities(
    vote_matrix: np.ndarray, weights: np.ndarray, posteriors: np.ndarray
) -> np.ndarray:
    indicators = (1 - vote_matrix, vote_matrix)
    counts = [
        [
            [(left.T * class_weights) @ right for right in indicators]
            for left in indicators
        ]
        for class_weights in (weights * (1 - posteriors), weights * posteriors)
    ]
    smoothed = np.transpose(counts, (0, 3, 4, 1, 2)) + SMOOTHING
    return smoothed / smoothed[:, 0, 0].sum()
