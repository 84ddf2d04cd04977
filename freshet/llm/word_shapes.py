"""Tokenisation and word-shape features for tagging text without relying on its vocabulary.

A token is an alphanumeric run or a single symbol. Its shape encodes the symbol, the case and approximate length
of a word, or the number of digits, plus whether the token is preceded by whitespace.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from freshet.llm.arrays import factorize, run_offsets, positions_in_run, mix64
from freshet.llm.crf import FEATURE_BITS
from freshet.llm.text import (
    blank_unicode_punctuation,
    byte_table,
    texts_to_bytes,
    bytes_to_texts,
)

# The only words used as lexical features. Each string groups cues that introduce or link the same kind of entity.
CUE_WORDS = (
    "at",
    "dot",
    "com org net edu gov io",
    "mr mrs ms dr prof herr frau mme sra",
    "name surname signed regards sincerely dear",
    "phone tel telephone mobile fax call",
    "card visa mastercard amex",
    "ssn",
    "token key secret password passwd apikey bearer",
    "version order invoice isbn commit build sha checksum",
)
_CUES = pa.array(
    [word for words in CUE_WORDS for word in words.split()], pa.large_string()
)
_CUE_CLASS = np.array(
    [*[index for index, words in enumerate(CUE_WORDS, 1) for _ in words.split()], 0],
    np.uint64,
)

_LOWER, _UPPER, _DIGIT, _SIGN = 1, 2, 4, 8
_BYTE_CLASS = np.select(
    [
        byte_table(lambda byte: byte.islower() or not byte.isascii()),
        byte_table(bytes.isupper),
        byte_table(bytes.isdigit),
        byte_table(lambda byte: byte > b" "),
    ],
    [_LOWER, _UPPER, _DIGIT, _SIGN],
).astype(np.uint8)
_MAX_TOKEN_LENGTH = 20
_LENGTH_BUCKETS = np.searchsorted(
    [2, 8, _MAX_TOKEN_LENGTH], np.arange(_MAX_TOKEN_LENGTH + 1), "right"
)

# Each feature template lists the relative offsets of the tokens whose shapes it combines.
# Cue words get a separate feature for each offset in the context window.
_SHAPE_FEATURES = (
    (-2,),
    (-1,),
    (0,),
    (1,),
    (2,),
    (-1, 0),
    (0, 1),
    (-2, -1, 0),
    (0, 1, 2),
)
_CONTEXT_OFFSETS = range(-5, 4)


class Tokens:
    """The flattened tokens of a batch of texts. ``starts`` and ``stops`` are offsets into the concatenated bytes."""

    def __init__(self, texts: pa.Array):
        self._data, sizes = texts_to_bytes(texts)
        self._offsets = run_offsets(sizes)
        data = self._data.copy()
        blank_unicode_punctuation(data)
        classes = _BYTE_CLASS.take(data)
        in_token = classes > 0
        in_word = (classes & ~np.uint8(_SIGN)) > 0
        continues_word = in_word & np.roll(in_word, 1)
        continues_word[self._offsets[:-1][sizes > 0]] = False
        self.starts = np.flatnonzero(in_token & ~continues_word)
        self.stops = np.flatnonzero(in_token & ~np.roll(continues_word, -1)) + 1
        self.lengths = np.diff(np.searchsorted(self.starts, self._offsets))

        follows_space = self.starts != np.roll(self.stops, 1)
        follows_space[run_offsets(self.lengths)[:-1][self.lengths > 0]] = True
        self._shapes = self._shapes_of(data, classes) * 2 + follows_space
        lower_tokens = pc.ascii_lower(
            bytes_to_texts(data[in_token], self.stops - self.starts)
        )
        self._cues = _CUE_CLASS.take(
            pc.index_in(lower_tokens, _CUES).fill_null(len(_CUES)).to_numpy()
        )
        self._compounds = self._compounds_of(follows_space)

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return deduplicated rows of hashed features and each token's row index. Most tokens in prose share a row."""
        # Pad each text with empty tokens so that context windows do not cross text boundaries.
        pad = len(_CONTEXT_OFFSETS)
        pos = np.arange(len(self.starts)) + np.repeat(
            pad * np.arange(1, len(self.lengths) + 1), self.lengths
        )
        shapes, cues = np.zeros(
            (2, len(pos) + pad * (len(self.lengths) + 1)), np.uint64
        )
        shapes[pos], cues[pos] = self._shapes, self._cues

        token_hashes = mix64(shapes << 8 | cues)
        context_hashes = np.zeros(len(shapes) - pad, np.uint64)
        for step in range(pad):
            context_hashes *= np.uint64(0x9E3779B97F4A7C15)
            context_hashes += token_hashes[step : step - pad]
        unique_contexts, row_indices = factorize(
            context_hashes[pos + _CONTEXT_OFFSETS.start] ^ self._compounds
        )
        representatives = np.empty(len(unique_contexts), np.int64)
        representatives[row_indices] = np.arange(len(row_indices))

        pos = pos[representatives]
        values = [
            sum(shapes[pos + off] << 16 * n for n, off in enumerate(offsets))
            for offsets in _SHAPE_FEATURES
        ]
        values += [
            np.where(cues[pos + off] > 0, cues[pos + off] << 16 | shapes[pos], 0)
            for off in _CONTEXT_OFFSETS
        ]
        values.append(
            self._compounds[representatives]
            + (shapes[pos] >> 9 == _SIGN) * np.uint64(2)
            + (shapes[pos] & 1)
        )
        hashed = mix64(
            mix64(np.column_stack(values)) + np.arange(len(values), dtype=np.uint64)
        )
        return (hashed >> (64 - FEATURE_BITS)).astype(np.int64), row_indices

    def locate(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token span's text index and its start and end code point offsets within that text."""
        text_indices = np.searchsorted(self._offsets, self.starts[first], "right") - 1
        continuation_bytes = np.flatnonzero((self._data & 0xC0) == 0x80)
        base, start, end = (
            offsets - np.searchsorted(continuation_bytes, offsets)
            for offsets in (
                self._offsets[text_indices],
                self.starts[first],
                self.stops[last],
            )
        )
        return text_indices, start - base, end - base

    def _shapes_of(self, data: np.ndarray, classes: np.ndarray) -> np.ndarray:
        class_mask = np.bitwise_or.reduceat(classes, self.starts)
        length = np.minimum(self.stops - self.starts, _MAX_TOKEN_LENGTH)
        is_capitalised = classes[self.starts] == _UPPER
        detail = np.select(
            [class_mask == _SIGN, class_mask == _DIGIT, class_mask > _DIGIT],
            [data[self.starts], length, _LENGTH_BUCKETS.take(length)],
            is_capitalised,
        )
        return (class_mask.astype(np.uint64) << 8) + detail.astype(np.uint64)

    def _compounds_of(self, follows_space: np.ndarray) -> np.ndarray:
        """Return, for each token, a hash of the pattern of the whitespace-delimited span that contains it.

        The pattern ignores lengths, case and trailing symbols, so ``10.0.0.1,`` and ``192.168.10.20`` hash the same.
        """
        starts = np.flatnonzero(follows_space)
        sizes = np.diff(starts, append=len(follows_space))
        class_mask = self._shapes >> 9
        pos = positions_in_run(sizes)
        pattern = np.where(class_mask == _SIGN, self._shapes, class_mask == _DIGIT)
        included = pos <= np.repeat(
            np.maximum.reduceat(pos * (class_mask != _SIGN), starts), sizes
        )
        return np.repeat(
            np.add.reduceat(
                mix64(pattern + (pos.view(np.uint64) << 16)) * included, starts
            ),
            sizes,
        )
