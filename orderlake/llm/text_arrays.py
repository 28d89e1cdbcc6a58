"""Flat NumPy views of the texts, words and binary values in an Arrow batch.

A ragged array is a pair ``(values, bounds)``: row ``i`` is ``values[bounds[i] : bounds[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.typing import DTypeLike

# Intermediate arrays use roughly 20 times as much memory as the input text.
_BATCH_BYTES = 4 << 20


class Words(NamedTuple):
    """Dictionary-encoded words of a batch: ``codes`` index a ``vocabulary`` of 64-bit hashes."""

    vocabulary: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so that each exceeds the byte limit by at most one text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        split_points = (
            np.flatnonzero(np.diff(sizes_to_bounds(sizes)[:-1] // _BATCH_BYTES)) + 1
        )
        for start, end in pairwise([0, *split_points, batch.num_rows]):
            yield batch.slice(start, end - start)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to cumulative offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def append_to_rows(
    values: np.ndarray, bounds: np.ndarray, terminator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``terminator`` to every row."""
    return np.insert(values, bounds[1:], terminator), bounds + np.arange(len(bounds))


def split_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace. A null text has no words."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    words = tokens.filter(is_word).cast(pa.large_binary()).dictionary_encode()
    hashes = map(
        xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)
    )
    return Words(
        np.fromiter(hashes, np.uint64, len(words.dictionary)),
        words.indices.to_numpy(),
        sizes_to_bounds(is_word)[token_lists.offsets.to_numpy()],
    )


def extend_hashes(prefix_hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Combine each prefix hash with the next item into a 64-bit hash of the extended sequence."""
    mixed = prefix_hashes * np.uint64(0x9E3779B97F4A7C15) + items
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each row into one binary value, so Spark can move it without per-element overhead."""
    offsets_buffer = pa.array(bounds * values.itemsize).cast(pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets_buffer, data_buffer]
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into ``(values, bounds)``. It must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize
