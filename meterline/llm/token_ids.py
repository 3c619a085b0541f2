"""Batch tokenization and sentence boundary detection on token ids."""

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_WORDS_PER_STRING = 128
_STRINGS_PER_CALL = 256
_SENTENCE_END = re.compile(r"[.!?…][\"'”’»)\]]*$")
_HARD_BREAK = re.compile(r"[\n。！？]\s*$")


def default_tokenizer_file() -> str:
    """Return the path of the default byte-level tokenizer in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class Encoder:
    """Wraps a ``tokenizers`` file that is loaded on the driver and serialized to the executors.

    A plain byte-level tokenizer never merges a word's leading space with the preceding text. A
    text's ids are therefore the concatenation of its words' ids, so only the distinct words of a
    batch are encoded, which is several times faster. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_file: str):
        self._tokenizer = tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        ids = range(tokenizer.get_vocab_size())
        decoded_tokens = tokenizer.decode_batch(
            [[token] for token in ids], skip_special_tokens=False
        )
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                re.fullmatch("[!-~]+", token.content) and not token.rstrip
                for token in added_tokens
            )
        )
        self._token_bytes = np.array(
            [len(tokenizer.id_to_token(token) or "") for token in ids]
        )
        self._is_stop = np.array(
            [bool(_SENTENCE_END.search(text)) for text in decoded_tokens]
        )
        self._is_break = np.array(
            [bool(_HARD_BREAK.search(text)) for text in decoded_tokens]
        )
        self._opens_word = np.array(
            [text[:1].isspace() or not self._by_word for text in decoded_tokens]
        )

        # A word may start with any byte except the first byte of a Unicode space or an added token.
        self._word_initial = np.arange(256) > 0x20
        self._word_initial[[0xC2, 0xE1, 0xE2, 0xE3]] = False
        self._word_initial[[token.content.encode()[0] for token in added_tokens]] = (
            False
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, without special tokens, and each text's token count."""
        if not self._by_word:
            return self._encode_each(texts)
        data, text_offsets = _strings_to_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = self._is_word_start(data[:-1], data[1:])
        is_boundary[text_offsets[text_offsets > 0] - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _strings_from_buffers(data, word_offsets).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        token_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return encoded.values.to_numpy(), np.diff(token_offsets)

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Return positions in ``ids`` after a hard break, or after a terminator before a new word."""
        is_end = self._is_break[ids]
        is_end[:-1] |= self._is_stop[ids[:-1]] & self._opens_word[ids[1:]]
        return np.flatnonzero(is_end) + 1

    def _is_word_start(
        self, current_bytes: np.ndarray, next_bytes: np.ndarray
    ) -> np.ndarray:
        return ((current_bytes == 0x20) | (current_bytes == 0x0A)) & self._word_initial[
            next_bytes
        ]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode many words per string, then split the ids by word using token byte lengths."""
        data, offsets = _strings_to_buffers(words)
        starts = offsets[:-1]
        can_concat = self._is_word_start(
            data[starts], data[np.minimum(starts + 1, offsets[1:] - 1)]
        )
        can_concat[::_WORDS_PER_STRING] = False
        ids, _ = self._encode_each(
            _strings_from_buffers(data, np.append(starts[~can_concat], len(data)))
        )
        token_end_offsets = np.cumsum(self._token_bytes[ids])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_end_offsets, offsets, "right"), ids
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        ids, counts = [np.empty(0, np.uint32)], []
        for start in range(0, len(texts), _STRINGS_PER_CALL):
            strings = texts[start : start + _STRINGS_PER_CALL].to_pylist()
            encoded = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encoded]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            counts += map(len, id_lists)
        return np.concatenate(ids), np.array(counts, np.int64)


def _strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    array = strings.cast(pa.large_string())
    _, offsets_buffer, data = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
