"""Toxicity classification with a factorization machine over the hashed terms of a whole text.

A text's terms are its lower-cased alphanumeric runs, plus the stems of the longer ones. Spark
counts terms by label over a bounded sample of labelled documents, and those whose counts differ
significantly are selected as features. Only these features of the sample are collected to the
driver for training. The model is a few hundred kilobytes, and scoring needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    lit,
    log,
    when,
    xxhash64,
)

from meterline.llm.batches import hash_strings, apply_text_udf, split_words
from meterline.llm.corpus import deterministic_sample
from meterline.llm.factorization import FactorizationMachine, fit_factorization_machine
from meterline.sources.scratch import cached

THRESHOLD = 0.3
MAX_EXAMPLES = 40_000
MAX_TERMS = 8_192
RANK = 4

_STEM_CHARS = 5
_SEPARATORS = r"[^\p{L}\p{M}\p{N}]+"
# Critical value of the G statistic at p = 0.01.
_CHI2_CRITICAL_VALUE = 6.63


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted hashes of the selected ``terms`` and the ``machine`` trained on them."""

    terms: np.ndarray
    machine: FactorizationMachine

    def scores(self, texts: pa.Array) -> pa.Array:
        row_indices, features, _ = _find_term_occurrences(texts, self.terms)
        return pa.array(self.machine.probabilities(row_indices, features, len(texts)))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    rank: int = RANK,
) -> ToxicityModel:
    """Train on the texts of at most ``max_examples`` rows of ``labels`` (doc_id, toxic).

    The model has at most ``max_terms`` terms with latent vectors of length ``rank``; rank 0 makes
    it linear. Labels that are null or match no document are ignored, and examples are deduplicated
    by terms and label. With no examples, or no toxic ones, the model classifies nothing as toxic.
    """
    valid_labels = (
        labels.select("doc_id", col("toxic").cast("boolean")).dropna().distinct()
    )
    sample = docs.select("doc_id", "text").join(
        broadcast(deterministic_sample(valid_labels, max_examples)), "doc_id"
    )
    hashed = sample.select(
        "toxic", apply_text_udf(_hash_terms, pa.list_(pa.int64())).alias("terms")
    )
    with cached(hashed.distinct()) as examples:
        terms = _select_informative_terms(examples, max_terms)

        def to_feature_indices(hashes: pa.Array) -> pa.Array:
            indices = _lookup_term_indices(terms, hashes.flatten().to_numpy())
            row_indices = pc.list_parent_indices(hashes).to_numpy()
            return _to_list_array(
                row_indices[indices >= 0],
                indices[indices >= 0].astype(np.int32),
                len(hashes),
            )

        featurized = examples.select(
            xxhash64("terms", "toxic").alias("lot"),
            col("toxic").cast("double"),
            arrow_udf(to_feature_indices, "array<int>")("terms").alias("features"),
        )
        # Enforce the limit even if many texts share a labelled id.
        table = featurized.orderBy("lot").limit(max_examples).toArrow()
    offsets = np.append(
        0, np.cumsum(pc.list_value_length(table["features"]).to_numpy())
    )
    features = pc.list_flatten(table["features"]).to_numpy()
    machine = fit_factorization_machine(
        offsets, features, table["toxic"].to_numpy(), len(terms), rank
    )
    return ToxicityModel(terms, machine)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add each text's ``score``, from 0 to 1, and ``is_toxic`` if it is at least ``threshold``.

    The score depends only on the text, which is not truncated. Null and empty texts score like a
    text with no known terms. Duplicate rows are kept and get the same score, empty input returns no
    rows, and existing columns with these two names are overwritten.
    """
    scored = docs.withColumn("score", apply_text_udf(model.scores, pa.float64()))
    return scored.withColumn("is_toxic", col("score") >= threshold)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` would flag, leaving all columns unchanged."""
    return docs.filter(apply_text_udf(model.scores, pa.float64()) < threshold)


def _select_informative_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Select the terms most associated with the label, by log-likelihood ratio test (G-test)."""
    label_counts = {True: 0, False: 0} | dict(
        examples.groupBy("toxic").count().collect()
    )
    if not all(label_counts.values()):
        return np.empty(0, np.int64)

    def log_likelihood(toxic_count: Column, clean_count: Column) -> Column:
        total = toxic_count + clean_count
        return sum(
            when(n > 0, n * log(n / total)).otherwise(0)
            for n in (toxic_count, clean_count)
        )

    toxic_count = count_if("toxic")
    clean_count = count_if(~col("toxic"))
    g_statistic = 2 * (
        log_likelihood(toxic_count, clean_count)
        + log_likelihood(
            label_counts[True] - toxic_count, label_counts[False] - clean_count
        )
        - log_likelihood(lit(label_counts[True]), lit(label_counts[False]))
    )
    top_terms = (
        examples.select("toxic", explode("terms").alias("term"))
        .groupBy("term")
        .agg(g_statistic.alias("statistic"))
        .filter(col("statistic") >= _CHI2_CRITICAL_VALUE)
        .orderBy(desc("statistic"), "term")
        .limit(max_terms)
    )
    return np.sort(np.array([row.term for row in top_terms.collect()], np.int64))


def _hash_terms(texts: pa.Array) -> pa.Array:
    row_indices, term_indices, terms = _find_term_occurrences(texts)
    return _to_list_array(row_indices, terms[term_indices], len(texts))


def _find_term_occurrences(
    texts: pa.Array, terms: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row and term indices of each distinct (text, term) pair, and the sorted ``terms``.

    If ``terms`` is None, all terms that occur in the texts are used.
    """
    words = split_words(texts)
    subwords = split_words(
        pc.replace_substring_regex(pc.utf8_lower(words.distinct), _SEPARATORS, " ")
    )
    stems = pc.utf8_slice_codeunits(
        subwords.distinct, 0, _STEM_CHARS
    ).dictionary_encode()
    hashes = [
        hash_strings(subwords.distinct),
        hash_strings(stems.dictionary)[stems.indices.to_numpy()],
    ]
    terms = _sorted_distinct(np.concatenate(hashes)) if terms is None else terms
    term_indices = _lookup_term_indices(terms, np.stack(hashes, axis=1))[
        subwords.codes
    ].ravel()
    is_known = term_indices >= 0
    terms_by_word = _to_list_array(
        np.repeat(subwords.rows, len(hashes))[is_known],
        term_indices[is_known],
        len(words.distinct),
    )
    terms_by_token = terms_by_word.take(words.codes)
    row_indices = words.rows[pc.list_parent_indices(terms_by_token).to_numpy()]
    packed_pairs = _sorted_distinct(
        row_indices << 32 | terms_by_token.flatten().to_numpy()
    )
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF, terms


def _lookup_term_indices(terms: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in ``terms``, or -1 if it is missing."""
    indices = pc.index_in(hashes.ravel(), value_set=pa.array(terms, pa.int64()))
    return indices.fill_null(-1).to_numpy().reshape(hashes.shape)


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _to_list_array(
    row_indices: np.ndarray, values: np.ndarray, num_rows: int
) -> pa.Array:
    """Group ``values``, which must be sorted by ``row_indices``, into ``num_rows`` lists."""
    offsets = np.append(0, np.cumsum(np.bincount(row_indices, minlength=num_rows)))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
