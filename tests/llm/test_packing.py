"""Tests for sequence packing: tokenizer parity, split optimality and round trips."""

import os
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterline.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_splits,
    pack_documents,
)
from meterline.llm.token_ids import Encoder, default_tokenizer_file
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.sessions import LARGE_DATA_SETTINGS, new_session

FRAGMENTS = [*" \n\t.'7é中😀  　\x1c<", "  ", "the", "'s", "Жук", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(default_tokenizer_file())


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def collect_sorted_pieces(pieces_df):
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


@settings(max_examples=600, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=5
    )
)
def test_encoding_by_distinct_words_matches_tokenizer(tokenizer, encoder, texts):
    ids, counts = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [encode_token_ids(tokenizer, text) for text in texts]
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_normalizing_tokenizer_encodes_full_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Hello  THERE. Again!"
    ids, _ = Encoder(path).encode(pa.array([text]))
    assert ids.tolist() == encode_token_ids(Tokenizer.from_file(path), text)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.sampled_from([0, 3, 25])), max_size=40)
)
def test_split_cost_matches_exhaustive_search(steps):
    positions = list(accumulate((gap for gap, _ in steps), initial=0))
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    def cost(start, end):
        return 10 - (end - start) + penalties[end]

    min_cost = {0: 0}
    for end in positions[1:]:
        min_cost[end] = min(
            min_cost[start] + cost(start, end)
            for start in min_cost
            if end - start <= 10
        )
    splits = find_optimal_splits(positions, list(penalties.values()), 10)
    assert (splits[0], splits[-1]) == (0, positions[-1])
    assert all(0 < end - start <= 10 for start, end in pairwise(splits))
    assert sum(cost(*window) for window in pairwise(splits)) == min_cost[positions[-1]]


def test_pieces_reconstruct_all_documents_in_order_with_low_padding(spark, tokenizer):
    settings = LARGE_DATA_SETTINGS | {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7"
    }
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 30_000),
        "x7" * 3000,
        *(generate_prose(n, 9 * n) for n in range(1, 150)),
    ]
    rows = [(None, "No id."), *enumerate(texts), (900, "Twice."), (900, "Twice.")]
    ids, texts = zip(*reversed(rows))
    docs = add_conflicting_columns(
        make_documents(new_session(spark, settings), texts, ids)
    )
    pieces = collect_sorted_pieces(pack_documents(docs))

    expected = [
        (doc_id, [*encode_token_ids(tokenizer, text), 0]) for doc_id, text in rows
    ]
    reconstructed = []
    sequence_lengths = defaultdict(int)
    for piece in pieces:
        if piece.start == 0:
            reconstructed.append((piece.doc_id, []))
        assert (piece.doc_id, piece.start) == (
            reconstructed[-1][0],
            len(reconstructed[-1][1]),
        )
        assert piece.doc_tokens == len(expected[len(reconstructed) - 1][1])
        assert (
            piece.offset == sequence_lengths[piece.sequence_id]
            and 4 * piece.length == len(piece.ids) > 0
        )
        reconstructed[-1][1].extend(np.frombuffer(piece.ids, "<u4").tolist())
        sequence_lengths[piece.sequence_id] += piece.length
    assert reconstructed == expected
    assert max(sequence_lengths.values()) <= 1024 and sum(
        sequence_lengths.values()
    ) > 0.95 * 1024 * len(sequence_lengths)


def test_splits_at_document_or_sentence_boundaries(spark, tokenizer):
    sentence = "The cat sat on the mat."
    docs = make_documents(spark, [sentence, " ".join([sentence] * 4), sentence])
    pieces = collect_sorted_pieces(
        pack_documents(docs, packing=PackingConfig(length=16))
    )
    assert [(piece.doc_id, piece.length, piece.offset) for piece in pieces] == [
        (0, 8, 0),
        (1, 7, 8),
        (1, 14, 0),
        (1, 8, 0),
        (2, 8, 8),
    ]
    high_penalty_pieces = collect_sorted_pieces(
        pack_documents(docs, packing=PackingConfig(length=16, split_penalty=20))
    )
    assert [(piece.doc_id, piece.length) for piece in high_penalty_pieces] == [
        (0, 8),
        (1, 14),
        (1, 15),
        (2, 8),
    ]


def test_assembles_sequences_in_custom_sort_order(spark, tokenizer):
    docs = make_documents(spark, ["b", "a", "c"], source=["y", "x", "y"])
    (sequence,) = assemble_sequences(
        pack_documents(docs, ["source"], PackingConfig(length=8, end_id=9)), 8
    ).collect()
    a, b, c = (encode_token_ids(tokenizer, letter)[0] for letter in "abc")
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [a, 9, b, 9, c, 9, 0, 0]
    assert (sequence.offsets, sequence.tokens) == ([0, 2, 4], 6)
    assert pack_documents(docs.limit(0)).count() == 0
