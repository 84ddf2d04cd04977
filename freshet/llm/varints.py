"""Varint encoding for runs of non-negative integers, at seven bits per byte. Most corpus counts fit in one byte."""

import numpy as np
import pyarrow as pa

from freshet.llm.arrays import run_offsets, positions_in_run, run_sums
from freshet.llm.text import texts_to_bytes

_CONTINUATION_BIT = 0x80
_BYTE_LENGTH_THRESHOLDS = 1 << np.arange(7, 63, 7)


def encode_varints(values: np.ndarray, run_lengths: np.ndarray) -> pa.BinaryArray:
    """Encode each run of ``values`` as one binary value."""
    byte_counts = 1 + np.searchsorted(_BYTE_LENGTH_THRESHOLDS, values, "right")
    byte_positions = positions_in_run(byte_counts)
    data = (np.repeat(values, byte_counts) >> 7 * byte_positions).astype(
        np.uint8
    ) % _CONTINUATION_BIT
    data[byte_positions > 0] |= _CONTINUATION_BIT
    offsets = run_offsets(run_sums(byte_counts, run_lengths, np.int64)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(run_lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def decode_varints(encoded_runs: pa.ChunkedArray) -> np.ndarray:
    """Decode ``encoded_runs`` into one flat array of integers."""
    data, _ = texts_to_bytes(encoded_runs.combine_chunks())
    sizes = np.diff(np.flatnonzero(data < _CONTINUATION_BIT), append=len(data))
    return run_sums(
        (data % _CONTINUATION_BIT).astype(np.int64) << 7 * positions_in_run(sizes),
        sizes,
        np.int64,
    )
