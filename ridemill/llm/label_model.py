"""A generative model of labeling function (LF) votes given a document's latent true label.

Each LF depends on the label and optionally on one other LF, so that correlated rules are not
double-counted (Ratner et al., "Data Programming", 2016). The dependencies form the maximum
spanning tree over conditional mutual information (Chow and Liu, 1968).
Expectation maximisation needs only the frequency of each vote pattern, which Spark aggregates.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

# Caps the table of distinct vote patterns at about a million rows.
MAX_LABELING_FUNCTIONS = 20

EM_STEPS = 25

# Pseudocounts per label and LF for documents where only that LF votes, correctly or incorrectly.
PRIOR_RIGHT, PRIOR_WRONG = 0.2, 0.02
PRIOR_PER_CELL = 1e-3


def _unpack_votes(vote_masks: np.ndarray, num_lfs: int) -> np.ndarray:
    return vote_masks[:, None] >> np.arange(num_lfs) & 1


def _build_max_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree. The root, node 0, is its own parent."""
    parents = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents


@dataclass(frozen=True)
class LabelModel:
    """Label model parameters, where `joint[y, i, j, a, b]` is P(LF i = a, LF j = b | label y).

    Labels are 0 and 1; an LF abstains (0) or votes (1). An LF that is its own parent depends only
    on the label.
    """

    votes_for: np.ndarray
    prior: np.ndarray
    joint: np.ndarray
    parents: np.ndarray

    @property
    def vote_rates(self) -> np.ndarray:
        """The probability that an LF votes, indexed by label and LF."""
        return self.joint[:, :, 0, 1].sum(axis=-1)

    @property
    def accuracies(self) -> np.ndarray:
        """The probability that each LF is correct, given that it votes."""
        vote_probs = self.prior[:, None] * self.vote_rates
        return np.choose(self.votes_for, vote_probs) / vote_probs.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations of LF votes, controlling for the label."""
        rates = self.vote_rates
        covariance_by_label = (
            self.joint[..., 1, 1] - rates[:, :, None] * rates[:, None, :]
        )
        covariance = np.tensordot(self.prior, covariance_by_label, 1)
        return covariance / np.sqrt(
            np.outer(covariance.diagonal(), covariance.diagonal())
        )

    def posterior(self, vote_masks: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each vote bitmask."""
        votes = _unpack_votes(vote_masks, len(self.parents))
        log_odds = np.full(len(vote_masks), np.log(self.prior[1] / self.prior[0]))
        for lf, parent in enumerate(self.parents):
            pair = self.joint[:, lf, parent]
            if parent == lf:
                likelihood = pair.sum(axis=2)[:, votes[:, lf]]
            else:
                likelihood = (pair / pair.sum(1, keepdims=True))[
                    :, votes[:, lf], votes[:, parent]
                ]
            log_odds += np.log(likelihood[1] / likelihood[0])
        return sigmoid(log_odds)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _run_m_step(
    votes: np.ndarray,
    expected_counts: np.ndarray,
    lf_labels: np.ndarray,
    with_dependencies: bool,
) -> LabelModel:
    """Fit by maximum likelihood to `expected_counts[y, k]` documents with label y and `votes[k]`."""
    num_lfs = len(lf_labels)
    one_hot = (
        np.stack([1 - votes, votes], axis=-1).reshape(len(votes), -1).astype(float)
    )
    cooccurrences = np.array(
        [(one_hot.T * counts) @ one_hot for counts in expected_counts]
    )
    joint = (
        cooccurrences.reshape(2, num_lfs, 2, num_lfs, 2).transpose(0, 1, 3, 2, 4)
        + PRIOR_PER_CELL
    )
    joint /= joint.sum(axis=(3, 4), keepdims=True)
    prior = expected_counts.sum(axis=1) / expected_counts.sum()
    parents = np.arange(num_lfs)
    if with_dependencies:
        marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
            axis=3, keepdims=True
        )
        mutual_info = (joint * np.log(joint / marginal_product)).sum(axis=(3, 4))
        parents = _build_max_spanning_tree(np.tensordot(prior, mutual_info, 1))
    return LabelModel(lf_labels, prior, joint, parents)


def fit_label_model(
    doc_counts: Mapping[tuple[int, int | None], int], lf_labels: Sequence[int]
) -> LabelModel:
    """Fit a label model to document counts keyed by vote bitmask and known label (usually None).

    `lf_labels` holds the label each LF votes for. EM is initialised by majority vote, and the first
    steps assume independent LFs. Known labels stay fixed and have at least the total weight of all
    unlabeled documents, so their influence does not depend on corpus size.
    """
    lf_labels = np.array(lf_labels, int)
    rows = sorted(
        (mask, -1 if label is None else label, n)
        for (mask, label), n in doc_counts.items()
    )
    vote_masks, labels, counts = np.array(rows, np.int64).reshape(-1, 3).T
    votes = _unpack_votes(vote_masks, len(lf_labels))
    is_labeled = labels >= 0
    unlabeled_weight = (
        min(1, counts[is_labeled].sum() / max(counts[~is_labeled].sum(), 1)) or 1
    )
    weights = counts * np.where(is_labeled, 1, unlabeled_weight)

    # Pseudocounts: one single-vote pattern per LF, plus an all-abstain pattern with label 0.
    all_votes = np.vstack(
        [votes, np.eye(len(lf_labels) + 1, len(lf_labels), dtype=int)]
    )
    lf_pseudocounts = np.where(lf_labels == [[0], [1]], PRIOR_RIGHT, PRIOR_WRONG)
    pseudocounts = np.hstack([lf_pseudocounts, [[1], [0]]])

    posterior = sigmoid(2.0 * (votes @ (2 * lf_labels - 1)) - 2)
    for with_dependencies in np.repeat([False, True], EM_STEPS):
        posterior = np.where(is_labeled, labels, posterior)
        expected_counts = np.hstack(
            [[weights * (1 - posterior), weights * posterior], pseudocounts]
        )
        model = _run_m_step(all_votes, expected_counts, lf_labels, with_dependencies)
        posterior = model.posterior(vote_masks)
    return model
