"""Batches of texts as flat arrays of bytes or of hashed words."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from freshet.llm.arrays import run_offsets, run_ids, positions_in_run, run_sums, mix64

# Intermediate arrays are tens of times larger than the input text, so limit the bytes processed per batch.
TEXT_BATCH_BYTES = 1 << 19
SPACE = ord(" ")


def to_valid_utf8(column: Column | str) -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def batched_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = TEXT_BATCH_BYTES,
) -> Callable[[Column | str], Column]:
    """Wrap ``func`` in an Arrow UDF that calls it on size-limited batches of whole, non-null texts."""

    @F.arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[rows]) for rows in slice_by_bytes(texts, batch_bytes)]
        )
        # Workers are reused across tasks, and Arrow would otherwise retain their peak memory indefinitely.
        pa.default_memory_pool().release_unused()
        return results

    return lambda column: apply_in_batches(to_valid_utf8(column))


def slice_by_bytes(
    texts: pa.Array, max_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes`` each. An oversized text gets its own slice."""
    offsets = run_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch a partition by applying ``slice_by_bytes`` to its ``text`` column across input batch boundaries."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        chunks = [
            combined[rows] for rows in slice_by_bytes(combined["text"], max_bytes)
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the byte length of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def bytes_to_texts(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a string array from concatenated bytes and lengths. Inverse of ``texts_to_bytes``."""
    buffers = [None, pa.py_buffer(run_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(lengths), buffers)


def byte_table(predicate: Callable[[bytes], bool]) -> np.ndarray:
    """Build a lookup table of ``predicate`` for all 256 byte values."""
    return np.array([bool(predicate(bytes([value]))) for value in range(256)])


def blank_unicode_punctuation(data: np.ndarray) -> None:
    """Replace Latin-1 symbols (U+0080 to U+00BF) and general punctuation (U+2000 to U+203F) with spaces in place."""
    symbols = np.flatnonzero(data == 0xC2)
    punctuation = np.flatnonzero(data == 0xE2)
    punctuation = punctuation[data[punctuation + 1] == 0x80]
    data[symbols[:, None] + np.arange(2)] = SPACE
    data[punctuation[:, None] + np.arange(3)] = SPACE


def to_normalised_bytes(
    texts: pa.Array, allowed_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase ``texts`` and return their concatenated bytes and lengths.

    Unicode punctuation and bytes excluded by the ``allowed_bytes`` lookup table are replaced with spaces.
    """
    data, lengths = texts_to_bytes(pc.utf8_lower(texts))
    data = np.where(allowed_bytes, np.arange(256), SPACE).astype(np.uint8).take(data)
    blank_unicode_punctuation(data)
    return data, lengths


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts, dictionary-encoded as ``codes`` into a 64-bit hash ``vocabulary``."""

    vocabulary: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split ``texts`` on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        terms = encoded.dictionary.cast(pa.large_binary())
        vocabulary = np.fromiter(
            map(xxhash.xxh3_64_intdigest, terms.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        codes = encoded.indices.to_numpy()
        is_word = (pc.binary_length(terms).to_numpy() > 0).take(codes)
        return cls(
            vocabulary,
            codes[is_word],
            run_sums(is_word, tokens.value_lengths().to_numpy(), np.int64),
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.vocabulary.take(self.codes)

    @cached_property
    def owners(self) -> np.ndarray:
        return run_ids(self.lengths)

    @cached_property
    def places(self) -> np.ndarray:
        return positions_in_run(self.lengths)

    def ngrams(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each word. N-grams are truncated at the start of each text."""
        text_starts = run_offsets(self.lengths)[:-1][self.lengths > 0]
        ngram_hashes = self.hashes
        for _ in range(n - 1):
            prefix_hashes = np.roll(ngram_hashes, 1)
            prefix_hashes[text_starts] = 0
            ngram_hashes = mix64(prefix_hashes) + self.hashes
        return ngram_hashes
