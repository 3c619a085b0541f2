"""A perplexity-based quality filter using a language model trained on trusted text.

The model is interpolated modified Kneser-Ney (Chen and Goodman, 1998): each order has separate
discounts for counts of one, two, and three or more, and lower orders use continuation counts.
Perplexity varies by language, so thresholds are computed per language.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from meterline.llm.corpus import assign_fold, deterministic_sample
from meterline.llm.ngrams.counting import COUNT_CAP, FrequencySpectrum
from meterline.llm.ngrams.model import BackoffModel, train_model
from meterline.llm.ngrams.passes import PASSES, run_in_passes
from meterline.llm.ngrams.scoring import score_documents
from meterline.operators.joins import broadcast_if_small, lookup_join
from meterline.operators.percentiles import interpolate_percentile, rank_values
from meterline.sources.files import temporary_folder
from meterline.sources.scratch import materialize, get_scratch_root

ORDER = 3
CORPUS_QUANTILE = 0.75
TRUSTED_QUANTILE = 0.99

_CALIBRATION_FOLDS = 5


def train_kneser_ney(docs: DataFrame, order: int = ORDER) -> BackoffModel:
    """Train on all texts. Null text is treated as empty, and duplicate rows are each counted."""
    return train_model(docs, order, KneserNeySmoothing, continuations=True)


def classify_by_perplexity(
    docs: DataFrame,
    trusted_ids: DataFrame,
    order: int = ORDER,
    max_training_documents: int | None = None,
    corpus_quantile: float = CORPUS_QUANTILE,
    trusted_quantile: float = TRUSTED_QUANTILE,
) -> DataFrame:
    """Return ``lang``, ``n_tokens``, ``perplexity``, ``threshold`` and ``kept`` per ``doc_id``.

    ``trusted_ids`` lists known-good documents. One fifth is held out and the model is trained on
    the rest, capped at ``max_training_documents`` if set. ``trained_on`` flags the training set.
    Each language's threshold is the higher of two exact quantiles: one over all its documents, and
    one over its trusted documents that were not used for training. A clean corpus therefore loses
    almost nothing, and at most the fraction above ``corpus_quantile`` is rejected. Documents
    exactly at the threshold are kept.

    Null text is treated as empty, and a null language forms its own group. Rows with the same id,
    including null, are one document and take the alphabetically first language. With no trusted
    text, every perplexity is 1 and all documents are kept. Empty input gives empty output, and
    other input columns are ignored.
    """
    trusted_ids = trusted_ids.select("doc_id").dropna().distinct()
    training_ids = trusted_ids.filter(assign_fold(_CALIBRATION_FOLDS) > 0)
    if max_training_documents is not None:
        training_ids = deterministic_sample(training_ids, max_training_documents)
    training_ids = materialize(training_ids)
    model = _train_on_subset(docs, training_ids, order)

    scores = score_documents(model, docs, save_disk=True).selectExpr(
        "doc_id", "n_tokens", "pow(10, -score / n_tokens) AS perplexity"
    )
    combined = scores
    for attributes in (
        docs.select("doc_id", "lang"),
        trusted_ids.withColumn("trusted", lit(True)),
        training_ids.withColumn("trained_on", lit(True)),
    ):
        combined = combined.unionByName(attributes, allowMissingColumns=True)
    scored = materialize(
        combined.groupBy("doc_id")
        .agg(*(F.min(name).alias(name) for name in combined.columns[1:]))
        .filter("n_tokens IS NOT NULL")
        .fillna(False, ["trusted", "trained_on"])
        .withColumn("language", struct("lang"))
    )
    thresholds = _compute_thresholds(scored, corpus_quantile, trusted_quantile)
    return lookup_join(scored, thresholds, ["language"]).selectExpr(
        "doc_id",
        "lang",
        "trained_on",
        "n_tokens",
        "perplexity",
        "threshold",
        "perplexity <= threshold AS kept",
    )


def modified_discounts(count_freqs: np.ndarray) -> np.ndarray:
    """Return the discounts for counts of 0, 1, 2 and 3 or more, given the counts of counts.

    Small or heavily duplicated corpora may not yield an estimate between 0 and the count. The
    discount then falls back to half the count.
    """
    counts = np.arange(1, 4)
    with np.errstate(divide="ignore", invalid="ignore"):
        scale = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
        estimates = (
            counts
            - (counts + 1) * scale * count_freqs[counts + 1] / count_freqs[counts]
        )
    return np.append(
        0, np.where((estimates > 0) & (estimates < counts), estimates, counts / 2)
    )


@dataclass(frozen=True)
class KneserNeySmoothing:
    """Unigrams are interpolated with a uniform distribution over the vocabulary + unknown token."""

    spectrum: FrequencySpectrum

    def word_probabilities(self, counts: np.ndarray) -> np.ndarray:
        total = self.spectrum.total[1]
        if not total:
            return np.ones(len(counts))
        leftover = (
            self._discounts(1, np.arange(COUNT_CAP + 1)) * self.spectrum.types[1]
        ).sum()
        uniform_mass = leftover / (self.spectrum.vocabulary + 1)
        return (counts - self._discounts(1, counts) + uniform_mass) / total

    def level(
        self,
        order: int,
        contexts: np.ndarray,
        counts: np.ndarray,
        backoff_probs: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        discounts = self._discounts(order, counts)
        totals = np.bincount(contexts, counts)
        weights = np.bincount(contexts, discounts) / totals
        probs = (counts - discounts) / totals[contexts] + weights[
            contexts
        ] * backoff_probs
        return probs, np.ones(len(counts), bool), weights

    def _discounts(self, order: int, counts: np.ndarray) -> np.ndarray:
        return modified_discounts(self.spectrum.types[order]).take(counts, mode="clip")


def _train_on_subset(docs: DataFrame, ids: DataFrame, order: int) -> BackoffModel:
    """Train on the given ids, staging their texts on disk because training reads them repeatedly."""
    spark, ids = docs.sparkSession, broadcast_if_small(ids, ids.count())

    def select_texts(batch: DataFrame) -> DataFrame:
        return batch.join(ids, "doc_id", "left_semi").select("text")

    with temporary_folder(spark, get_scratch_root(spark)) as temp_dir:
        return train_kneser_ney(
            run_in_passes(docs, select_texts, PASSES, temp_dir), order
        )


def _compute_thresholds(
    scored: DataFrame, corpus_quantile: float, trusted_quantile: float
) -> DataFrame:
    groups = "explode(IF(trusted AND NOT trained_on, array(false, true), array(false))) AS held_out"
    keys = ["language", "held_out"]
    ranked = rank_values(
        scored.selectExpr("language", "perplexity", groups), keys, "perplexity"
    )
    quantile = when(
        col("held_out"), interpolate_percentile("perplexity", trusted_quantile)
    ).otherwise(interpolate_percentile("perplexity", corpus_quantile))
    quantiles = ranked.groupBy(*keys).agg(quantile.alias("quantile"))
    return quantiles.groupBy("language").agg(F.max("quantile").alias("threshold"))
