"""Weak supervision: heuristic labellers and a model of their accuracy, fitted without ground truth.

Each labeller votes good or bad on a text, or abstains. Votes are assumed conditionally independent
given the true class, so accuracies can be estimated from their agreement (Dawid and Skene, 1979).
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from payledger.llm import text_measures as m
from payledger.llm.text_measures import Measure, Text

GOOD, ABSTAIN, BAD = 1, 0, -1

# Pseudo-counts that give each labeller a prior accuracy of 70% on both classes.
_PRIOR_RIGHT, _PRIOR_VOTES = 1.4, 2.0
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-9


class Labeller(NamedTuple):
    """A named heuristic that votes on a text."""

    name: str
    vote: Callable[[Text], int]


def ratio_labeller(
    name: str, numerator: Measure, denominator: Measure, good: float, bad: float
) -> Labeller:
    """Build a labeller that votes on a ratio, abstaining between the `good` and `bad` thresholds."""
    direction = 1 if good > bad else -1

    def vote(text: Text) -> int:
        if not text[denominator]:
            return BAD
        ratio = direction * text[numerator] / text[denominator]
        return (
            GOOD
            if ratio >= direction * good
            else BAD if ratio <= direction * bad else ABSTAIN
        )

    return Labeller(name, vote)


LABELLERS = (
    ratio_labeller("length", m.n_words, lambda text: 1, good=50, bad=19),
    ratio_labeller("symbols", m.n_symbols, m.n_words, good=0.01, bad=0.1),
    ratio_labeller("letters", m.n_letters, m.word_chars, good=0.95, bad=0.85),
    ratio_labeller("capitals", m.n_capitals, m.n_letters, good=0.05, bad=0.2),
    ratio_labeller("word_length", m.word_chars, m.n_words, good=6, bad=7),
    ratio_labeller("function_words", m.n_function_words, m.n_words, good=0.2, bad=0.08),
    ratio_labeller("sentences", m.n_sentence_lines, m.n_lines, good=0.95, bad=0.7),
    ratio_labeller("repeated_lines", m.n_dup_lines, m.n_lines, good=0, bad=0.3),
    ratio_labeller("repeated_passages", m.n_repeat_words, m.n_words, good=0.1, bad=0.3),
    ratio_labeller("dominant_word", m.top_word_count, m.n_words, good=0.1, bad=0.2),
    ratio_labeller("variety", m.n_distinct_words, m.n_words, good=0.4, bad=0.15),
)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


class LabelModel(NamedTuple):
    """The prior probability of a good text and each labeller's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good for each row of votes."""
        good_vote_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_vote_weights = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        # Ignore labellers that are worse than chance to prevent label switching.
        evidence = (votes == GOOD) @ good_vote_weights.clip(0) - (
            votes == BAD
        ) @ bad_vote_weights.clip(0)
        return sigmoid(np.log(self.good_share / (1 - self.good_share)) + evidence)


def fit_label_model(votes: np.ndarray, text_counts: np.ndarray) -> LabelModel:
    """Fit the model by expectation-maximisation on distinct vote patterns and their text counts."""

    def estimate_accuracy(weights: np.ndarray, label: int) -> np.ndarray:
        total_votes = weights @ (votes != ABSTAIN)
        return (weights @ (votes == label) + _PRIOR_RIGHT) / (
            total_votes + _PRIOR_VOTES
        )

    # Initialise from the BAD votes, since each type of low-quality text triggers only a few labellers.
    posterior = 0.5 ** (votes == BAD).sum(axis=1)
    for _ in range(_MAX_ITERATIONS):
        good_counts = text_counts * posterior
        bad_counts = text_counts * (1 - posterior)
        good_share = (good_counts.sum() + 1) / (text_counts.sum() + 2)
        model = LabelModel(
            good_share,
            estimate_accuracy(good_counts, GOOD),
            estimate_accuracy(bad_counts, BAD),
        )
        prev_posterior = posterior
        posterior = model.posterior(votes)
        if np.allclose(prev_posterior, posterior, rtol=0, atol=_TOLERANCE):
            break
    return model
