"""Document scoring with a Katz backoff model (Katz, 1987).

Counts up to five are discounted using the Good-Turing estimate. Each context's leftover probability
mass is distributed over the words not seen after it, in proportion to their lower-order
probabilities. The backoff weight normalizes the context's probabilities to sum to exactly one.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from meterline.llm.ngrams.counting import COUNT_CAP, FrequencySpectrum
from meterline.llm.ngrams.layout import SHORT_CODES
from meterline.llm.ngrams.model import BackoffModel, train_model

ORDER = 3
MIN_COUNT = 1
# Counts above this threshold are not discounted.
MAX_DISCOUNTED_COUNT = 5


def train_katz(
    docs: DataFrame,
    order: int = ORDER,
    min_count: int = MIN_COUNT,
    short_codes: int = SHORT_CODES,
) -> BackoffModel:
    """Count the n-grams in all texts and store the model for ``ngrams.scoring.score_documents``.

    By default every n-gram is stored. N-grams of order three or higher with a count below
    ``min_count`` are pruned: they still contribute to the discounts and their context's total, but
    their probability mass goes to the backoff.

    Null text is treated as empty, and duplicate rows are each counted. With no training text, every
    token is unknown and has probability 1.
    """

    def build_smoothing(spectrum: FrequencySpectrum) -> KatzSmoothing:
        return KatzSmoothing(spectrum, min_count)

    return train_model(
        docs, order, build_smoothing, continuations=False, short_codes=short_codes
    )


def good_turing_ratios(count_freqs: np.ndarray) -> np.ndarray:
    """Return the fraction of each count retained after discounting, given the counts of counts.

    Small or heavily duplicated corpora may not yield an estimate between 0 and 1. Those counts fall
    back to an absolute discount of 0.5.
    """
    counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        tail = (
            (MAX_DISCOUNTED_COUNT + 1)
            * count_freqs[MAX_DISCOUNTED_COUNT + 1]
            / count_freqs[1]
        )
        raw_ratios = (
            (counts + 1) * count_freqs[counts + 1] / (counts * count_freqs[counts])
        )
        estimates = (raw_ratios - tail) / (1 - tail)
    ratios = np.ones(COUNT_CAP + 1)
    ratios[counts] = np.where(
        (estimates > 0) & (estimates < 1), estimates, 1 - 0.5 / counts
    )
    return ratios


@dataclass(frozen=True)
class KatzSmoothing:
    """Katz smoothing. If no count is discounted, the total is raised by one to reserve mass."""

    spectrum: FrequencySpectrum
    min_count: int

    def word_probabilities(self, counts: np.ndarray) -> np.ndarray:
        count_freqs = self.spectrum.types[1]
        leftover = (
            count_freqs
            * np.arange(COUNT_CAP + 1)
            * (1 - good_turing_ratios(count_freqs))
        ).sum()
        mass = np.where(counts > 0, self._discounted(1, counts), leftover or 1)
        return mass / (self.spectrum.total[1] + (leftover == 0))

    def level(
        self,
        order: int,
        contexts: np.ndarray,
        counts: np.ndarray,
        backoff_probs: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keep_mask = counts >= (self.min_count if order > 2 else 1)
        discounted = self._discounted(order, counts) * keep_mask
        seen_mass = np.bincount(contexts, discounted)
        totals = np.bincount(contexts, counts)
        totals += seen_mass == totals
        unseen_mass = np.maximum(
            1 - np.bincount(contexts, backoff_probs * keep_mask), np.finfo(float).eps
        )
        weights = (1 - seen_mass / totals) / unseen_mass
        probs = np.where(
            keep_mask, discounted / totals[contexts], weights[contexts] * backoff_probs
        )
        return probs, keep_mask, weights

    def _discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        return counts * good_turing_ratios(self.spectrum.types[order]).take(
            counts, mode="clip"
        )
