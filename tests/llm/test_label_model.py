"""Test that the label model recovers simulation parameters without ground-truth labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarnhouse.llm.label_model import fit_label_model
from tests.support import create_df

ACCURACIES = {"a": 0.9, "b": 0.85, "c": 0.8, "d": 0.75, "e": 0.6}


def simulate_votes(spark, echoes=()):
    """Simulate labeling functions with a 20% abstain rate. ``echoes`` names noisy copies of ``e``."""
    rng = np.random.default_rng(0)
    true_labels = rng.choice([1, -1], 8_000, p=[0.3, 0.7])
    votes = {
        name: true_labels
        * rng.choice(
            [1, -1, 0], len(true_labels), p=[0.8 * accuracy, 0.8 * (1 - accuracy), 0.2]
        )
        for name, accuracy in ACCURACIES.items()
    }
    votes |= {
        name: votes["e"] * rng.choice([1, -1], len(true_labels), p=[0.97, 0.03])
        for name in echoes
    }
    schema = ", ".join(f"{name} int" for name in ["truth", *votes])
    votes_df = create_df(
        spark, schema, np.column_stack([true_labels, *votes.values()]).tolist()
    )
    return votes_df, {name: F.col(name) for name in votes}


def compute_accuracy(df, prediction):
    return df.select(F.avg((prediction == (F.col("truth") > 0)).cast("int"))).first()[0]


def test_recovers_accuracies_and_outperforms_majority_vote(spark):
    votes_df, votes = simulate_votes(spark)
    model = fit_label_model(votes_df, votes, correlated=True)
    assert model.accuracies == pytest.approx(ACCURACIES, abs=0.03)
    assert model.prior == pytest.approx(0.3, abs=0.03)
    assert not model.correlations
    majority_vote = sum(votes.values()) > 0
    assert compute_accuracy(votes_df, model.posterior(votes) > 0.5) > compute_accuracy(
        votes_df, majority_vote
    )


def test_detects_and_downweights_correlated_labeling_functions(spark):
    votes_df, votes = simulate_votes(spark, echoes="fgh")
    naive_model, correlated_model = (
        fit_label_model(votes_df, votes, correlated=enabled)
        for enabled in (False, True)
    )
    correlated_pairs = [
        pair
        for pair, correlation in correlated_model.correlations.items()
        if correlation > 0.8
    ]
    assert {name for pair in correlated_pairs for name in pair} == set("efgh")
    assert correlated_model.accuracies["e"] == pytest.approx(0.6, abs=0.04)
    accuracies = [
        compute_accuracy(votes_df, model.posterior(votes) > 0.5)
        for model in (naive_model, correlated_model)
    ]
    assert accuracies[0] < 0.8 < 0.9 < accuracies[1]
