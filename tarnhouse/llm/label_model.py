"""A generative label model over noisy voters, fitted by expectation-maximisation (EM).

Every row has a latent class, 1 or 0. Each voter (labelling function) votes 1 (positive), -1
(negative) or 0 (abstain), and has one accuracy per class (Dawid and Skene, 1979). Abstentions carry
no information about the class. Optionally, each voter also depends on one parent in a tree of the
strongest class-conditional dependencies (Chow and Liu, 1968), so that correlated voters are not
double-counted.

Spark aggregates all rows into counts per vote pattern. These counts are sufficient statistics for
the fit, and the number of patterns is bounded by the number of voters, not by the corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.runtime import collect_bounded

# Covers every vote pattern for 13 voters with three possible votes each.
MAX_PATTERNS = 3**13
MAX_ITERATIONS = 200
NEAR_COPY_CORRELATION = 0.9
TOLERANCE = 1e-6
# Pseudocounts per voter and class. They encode a prior that voters are better than chance, which
# breaks the symmetry between the classes and prevents extreme estimates on small samples.
_PRIOR_VOTES = np.array([[2.0, 1.0], [1.0, 2.0]])
_AGAINST, _ABSTAIN, _FOR = range(3)


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters.

    ``accuracies`` holds the fraction of each voter's votes that are correct, and ``correlations``
    the within-class correlation of each dependent pair. ``evidence[j, p, v]`` is the
    log-likelihood ratio of vote ``v`` from voter ``j`` when voter ``parents[j]`` votes ``p``.
    """

    voters: list[str]
    prior: float
    accuracies: dict[str, float]
    correlations: dict[tuple[str, str], float]
    parents: list[int | None]
    evidence: np.ndarray

    def posterior(self, votes: Mapping[str, Column]) -> Column:
        """Return the posterior probability of class 1, given one vote column per voter."""
        vote_codes = [votes[name] + 1 for name in self.voters]
        log_odds = F.lit(math.log(self.prior / (1 - self.prior)))
        for vote_code, parent, log_ratios in zip(
            vote_codes, self.parents, self.evidence
        ):
            parent_code = _ABSTAIN if parent is None else vote_codes[parent]
            log_odds += F.get(
                F.lit(log_ratios.ravel().tolist()), 3 * parent_code + vote_code
            )
        return 1 / (1 + F.exp(-log_odds))


def vote(positive_condition: str, negative_condition: str) -> Column:
    """Return 1 where the positive SQL condition holds, else -1 where the negative does, else 0."""
    return F.expr(
        f"CASE WHEN {positive_condition} THEN 1 WHEN {negative_condition} THEN -1 ELSE 0 END"
    )


def fit_label_model(
    df: DataFrame,
    votes: Mapping[str, Column],
    known: Column | None = None,
    correlated: bool = False,
) -> LabelModel:
    """Estimate voter accuracies from all rows, and voter dependencies if ``correlated`` is set.

    ``known`` is an optional ground-truth label, null for unlabelled rows. If any rows are labelled,
    the total weight of unlabelled rows is capped at theirs, so unlabelled data cannot dominate.
    """
    known = F.lit(None) if known is None else known
    pattern_counts = df.groupBy(F.array(*votes.values()), known.cast("double")).count()
    pattern_rows = sorted(
        collect_bounded(pattern_counts, MAX_PATTERNS, "patterns of votes"), key=repr
    )
    vote_codes = (
        np.array([row[0] for row in pattern_rows], int).reshape(-1, len(votes)) + 1
    )
    labels, weights = (
        np.array([row[i] for row in pattern_rows], float) for i in (1, 2)
    )
    is_unlabelled = np.isnan(labels)
    if is_unlabelled.any() and not is_unlabelled.all():
        weights[is_unlabelled] *= min(
            1.0, weights[~is_unlabelled].sum() / weights[is_unlabelled].sum()
        )

    soft_majority = ((vote_codes == _FOR).sum(1) + 0.5) / (
        (vote_codes != _ABSTAIN).sum(1) + 1
    )
    posterior = np.where(is_unlabelled, soft_majority, labels)
    # If modelled as independent, a group of near-duplicate voters would be mistaken for the latent
    # class. Add their dependencies up front, before any class estimates are available.
    parents = [None] * len(votes)
    if correlated:
        parents = _dependency_tree(
            vote_codes, _class_weights(weights, 0.5), NEAR_COPY_CORRELATION
        )
    posterior, prior, evidence = _run_expectation_maximization(
        vote_codes, weights, is_unlabelled, posterior, parents
    )
    if correlated:
        parents = _dependency_tree(vote_codes, _class_weights(weights, posterior))
        posterior, prior, evidence = _run_expectation_maximization(
            vote_codes, weights, is_unlabelled, posterior, parents
        )

    names = list(votes)
    class_weights = _class_weights(weights, posterior)
    return LabelModel(
        voters=names,
        prior=prior,
        accuracies={
            name: _accuracy(vote_codes[:, j], class_weights)
            for j, name in enumerate(names)
        },
        correlations={
            (names[parent], names[j]): _correlation(
                vote_codes[:, parent], vote_codes[:, j], class_weights
            )
            for j, parent in enumerate(parents)
            if parent is not None
        },
        parents=parents,
        evidence=evidence,
    )


def _run_expectation_maximization(
    vote_codes: np.ndarray,
    weights: np.ndarray,
    is_unlabelled: np.ndarray,
    posterior: np.ndarray,
    parents: Sequence[int | None],
) -> tuple[np.ndarray, float, np.ndarray]:
    """Alternate between updating voter parameters (M-step) and class posteriors (E-step)."""
    voters = np.arange(len(parents))
    parent_codes = np.full_like(vote_codes, _ABSTAIN)
    for j, parent in enumerate(parents):
        if parent is not None:
            parent_codes[:, j] = vote_codes[:, parent]

    evidence = np.zeros((len(parents), 3, 3))
    for _ in range(MAX_ITERATIONS):
        class_weights = _class_weights(weights, posterior)
        prior = (class_weights[1].sum() + 1) / (class_weights.sum() + 2)
        for j in voters:
            counts = (
                _expected_joint_counts(
                    parent_codes[:, j], vote_codes[:, j], class_weights
                )[..., ::2]
                + _PRIOR_VOTES[:, None]
            )
            likelihood = counts / counts.sum(2, keepdims=True)
            evidence[j, :, ::2] = np.log(likelihood[1] / likelihood[0])
        # Ignore voters that are worse than chance instead of inverting their votes.
        evidence[evidence[..., _FOR] < 0] = 0

        log_odds = math.log(prior / (1 - prior)) + evidence[
            voters, parent_codes, vote_codes
        ].sum(1)
        prev_posterior = posterior
        posterior = np.where(is_unlabelled, (1 + np.tanh(log_odds / 2)) / 2, posterior)
        if np.abs(posterior - prev_posterior).max(initial=0) < TOLERANCE:
            break
    return posterior, float(prior), evidence


def _dependency_tree(
    vote_codes: np.ndarray, class_weights: np.ndarray, min_correlation: float = 0.0
) -> list[int | None]:
    """Return each voter's parent in the forest that maximises the BIC-penalised likelihood gain."""
    n_voters = vote_codes.shape[1]
    gain = np.zeros((n_voters, n_voters))
    for a, b in combinations(range(n_voters), 2):
        joint = (
            _expected_joint_counts(vote_codes[:, a], vote_codes[:, b], class_weights)
            + 1e-9
        )
        independent = joint.sum(1, keepdims=True) * joint.sum(2, keepdims=True)
        independent /= joint.sum((1, 2), keepdims=True)
        net_gain = (joint * np.log(joint / independent)).sum() - 4 * math.log(
            class_weights.sum() + 2
        )
        if (
            net_gain > 0
            and abs(_correlation(vote_codes[:, a], vote_codes[:, b], class_weights))
            >= min_correlation
        ):
            gain[a, b] = gain[b, a] = net_gain

    parents: dict[int, int | None] = {0: None}
    while len(parents) < n_voters:
        edges = ((a, b) for a in parents for b in range(n_voters) if b not in parents)
        parent, child = max(edges, key=lambda edge: gain[edge])
        parents[child] = parent if gain[parent, child] > 0 else None
    return [parents[j] for j in range(n_voters)]


def _class_weights(weights: np.ndarray, posterior: np.ndarray | float) -> np.ndarray:
    return np.stack([weights * (1 - posterior), weights * posterior])


def _expected_joint_counts(
    codes_a: np.ndarray, codes_b: np.ndarray, class_weights: np.ndarray
) -> np.ndarray:
    """Return expected row counts, indexed by class and by the votes of two voters."""
    counts = [
        np.bincount(3 * codes_a + codes_b, weights, 9) for weights in class_weights
    ]
    return np.array(counts, float).reshape(2, 3, 3)


def _accuracy(vote_codes: np.ndarray, class_weights: np.ndarray) -> float:
    counts = (
        _expected_joint_counts(vote_codes, vote_codes, class_weights).sum(1)[:, ::2]
        + _PRIOR_VOTES
    )
    return float(np.trace(counts) / counts.sum())


def _correlation(
    codes_a: np.ndarray, codes_b: np.ndarray, class_weights: np.ndarray
) -> float:
    pooled_cov = sum(
        weights.sum() * np.cov(codes_a, codes_b, aweights=weights + 1e-12, ddof=0)
        for weights in class_weights
    )
    return float(pooled_cov[0, 1] / math.sqrt(pooled_cov[0, 0] * pooled_cov[1, 1]))
