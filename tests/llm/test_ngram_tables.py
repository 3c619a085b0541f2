"""Correctness and efficiency tests for grouping, sorting and looking up rows in a shard."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from meterline.llm.ngrams import blocks
from meterline.llm.ngrams.counting import _NgramCounter
from meterline.llm.ngrams.scoring import _Lookup


def generate_trigrams(num_rows, seed=0):
    """Generate trigrams with skewed word frequencies, using long codes for the rarest words."""
    ranks = (10 ** np.random.default_rng(seed).uniform(0, 5, (3, num_rows))).astype(
        np.int64
    )
    return np.where(ranks > 50_000, ranks * 2**44 + 2**62, ranks)


def spy_on_calls(monkeypatch, target, name):
    """Patch a callable and return a list that records each call's positional arguments."""
    calls, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls


def test_shard_merge_avoids_lexsort_and_full_hash_table(monkeypatch):
    ngrams = generate_trigrams(50_000)
    batches = [blocks.deal("3-grams", np.vstack([ngrams, np.ones_like(ngrams[0])]), 0)]
    lexsort_calls = spy_on_calls(monkeypatch, np, "lexsort")
    factorize_calls = spy_on_calls(monkeypatch, pd, "factorize")
    merged = _NgramCounter(
        layout=None, lanes=None, route=None, continuations=False
    )._merged(batches, 3)
    assert sorted(zip(zip(*merged[:3]), merged[3])) == sorted(
        Counter(zip(*ngrams)).items()
    )
    assert len(lexsort_calls) == 0
    assert max(len(set(keys)) for (keys,) in factorize_calls) < merged.shape[1] / 2


def test_few_lookups_fall_back_to_hash_table(monkeypatch):
    ngrams = np.unique(generate_trigrams(50_000), axis=1)
    row_ids = np.arange(ngrams.shape[1])
    indexer_calls = spy_on_calls(monkeypatch, pd.Index, "get_indexer")
    (values,), missing = _Lookup(np.vstack([ngrams, row_ids]), 3).get(ngrams)
    assert np.array_equal(values, row_ids) and len(missing) == 0
    assert sum(len(keys) for _, keys in indexer_calls) < len(row_ids) / 5


@pytest.mark.parametrize("slots_per_row", [0, 1, 4])
@pytest.mark.parametrize("rows", [0, 1, 5000])
def test_factorize_and_lookup_handle_slot_collisions(monkeypatch, rows, slots_per_row):
    monkeypatch.setattr(blocks, "_SLOTS_PER_ROW", slots_per_row)
    table = generate_trigrams(rows)[:2]
    group_ids, distinct_rows = blocks.factorize_rows(table)
    assert np.array_equal(distinct_rows[:, group_ids], table)
    assert distinct_rows.shape[1] == len(set(zip(*table)))

    index_by_row = {row: index for index, row in enumerate(zip(*distinct_rows))}
    lookup_keys = np.hstack([table, generate_trigrams(5000, seed=1)[:2]])
    indices = blocks.RowIndex(distinct_rows).places(lookup_keys)
    assert indices.tolist() == [index_by_row.get(row, -1) for row in zip(*lookup_keys)]


@pytest.mark.parametrize("rows", [0, 1, 4096, 5000])
def test_sort_by_column_pair_preserves_rows_and_orders_short_codes(rows):
    table = generate_trigrams(rows)
    sorted_table = blocks.sort_by_column_pair(table, 1, 0)
    assert Counter(zip(*sorted_table)) == Counter(zip(*table))
    pairs = list(zip(sorted_table[1], np.minimum(sorted_table[0], 2**21)))
    assert pairs == sorted(pairs)


def test_sums_only_adjacent_rows_with_equal_keys():
    table = np.array([[1, 1, 1, 2, 1], [5, 5, 6, 6, 5], [3, 4, 5, 6, 7]])
    expected = [[1, 5, 7], [1, 6, 5], [2, 6, 6], [1, 5, 7]]
    assert blocks.summed_neighbours(table, 2).T.tolist() == expected
    assert blocks.summed_neighbours(table[:, :0], 2).shape == (3, 0)


def test_row_hashes_within_one_shard_span_key_space():
    words = np.flatnonzero(blocks.hash_to_buckets(np.arange(100_000), 64) == 0)
    assert len(np.unique(blocks.hash_rows(words[None]) >> 58)) == 64


@pytest.mark.parametrize("step", [1, 2**14, 2**32, 2**55])
def test_evenly_spaced_codes_hash_without_collisions(step):
    table = np.indices((100, 100, 100)).reshape(3, -1) * step
    assert np.diff(np.sort(blocks.hash_rows(table))).all()
