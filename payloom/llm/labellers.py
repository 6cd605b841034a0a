"""Heuristic quality labellers, and a label model that estimates their accuracy from their votes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import inf

import numpy as np

GOOD, ABSTAIN, BAD = 1, 0, -1


@dataclass(frozen=True)
class Labeller:
    """Votes good if a metric is within ``good``, bad if outside ``tolerated``, else abstains."""

    measure: str
    good: tuple[float, float]
    tolerated: tuple[float, float]

    def votes(self, metrics: Mapping[str, np.ndarray]) -> np.ndarray:
        """Return the vote for each text."""
        value = metrics[self.measure]
        is_good = (self.good[0] <= value) & (value <= self.good[1])
        is_bad = (value < self.tolerated[0]) | (self.tolerated[1] < value)
        return np.select([is_good, is_bad], [GOOD, BAD], ABSTAIN).astype(np.int8)


# Heuristics for prose in languages with space-delimited words. The overlap is intentional.
LABELLERS = (
    Labeller("words", good=(50, inf), tolerated=(3, inf)),
    Labeller("word_length", good=(3.5, 7), tolerated=(2.5, 12)),
    Labeller("letter_share", good=(0.9, 1), tolerated=(0.75, 1)),
    Labeller("capital_share", good=(0, 0.15), tolerated=(0, 0.4)),
    Labeller("symbols_per_word", good=(0, 0.05), tolerated=(0, 0.25)),
    Labeller("plain_word_share", good=(0.8, 1), tolerated=(0.65, 1)),
    Labeller("letterless_share", good=(0, 0.1), tolerated=(0, 0.3)),
    Labeller("variety", good=(0.8, 1), tolerated=(0.75, 1)),
    Labeller("top_word_share", good=(0, 0.12), tolerated=(0, 0.25)),
    Labeller("echo_share", good=(0, 0.05), tolerated=(0, 0.2)),
    Labeller("repeated_pair_share", good=(0, 0.3), tolerated=(0, 0.55)),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts, and each labeller's accuracy on good and bad texts.

    Votes are assumed conditionally independent given the true label (Dawid and Skene, 1979), and
    abstentions are treated as uninformative.
    """

    good_share: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the text is good for each row of votes."""
        log_odds = (
            np.log(self.good_share / (1 - self.good_share))
            + (votes == GOOD) @ np.log(self.right_on_good / (1 - self.right_on_bad))
            + (votes == BAD) @ np.log((1 - self.right_on_good) / self.right_on_bad)
        )
        return logistic(log_odds)

    @classmethod
    def fitted(
        cls, votes: np.ndarray, counts: np.ndarray, tolerance: float = 1e-8
    ) -> "LabelModel":
        """Fit by expectation-maximisation on the distinct vote patterns and their text counts.

        Texts with at least two bad votes are initially labelled bad. A prior of ten pseudo-votes,
        nine correct on good texts and five on bad ones, smooths the estimates where data is sparse.
        """
        voted_good = votes == GOOD
        voted_bad = votes == BAD
        has_vote = votes != ABSTAIN
        p_good = (voted_bad.sum(axis=1) < 2).astype(float)
        while True:
            good_counts = counts * p_good
            bad_counts = counts * (1 - p_good)
            model = cls(
                (good_counts.sum() + 1) / (counts.sum() + 2),
                (good_counts @ voted_good + 9) / (good_counts @ has_vote + 10),
                (bad_counts @ voted_bad + 5) / (bad_counts @ has_vote + 10),
            )
            prev_p_good = p_good
            p_good = model.posterior(votes)
            if np.abs(p_good - prev_p_good).max(initial=0) < tolerance:
                return model


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def compute_votes(
    labellers: Sequence[Labeller], metrics: Mapping[str, np.ndarray]
) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labeller."""
    return np.column_stack([labeller.votes(metrics) for labeller in labellers])
