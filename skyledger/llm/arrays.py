"""NumPy helpers for the Arrow batches that tasks work on."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Arrays derived from text are many times its size, so batches are worked off in smaller slices.
SLICE_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return where each of several consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the integers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each run of integers or booleans; 0 for an empty run."""
    return np.diff(lengths_to_offsets(values)[offsets])


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices that outweigh `limit` by at most their last element."""
    portion = lengths_to_offsets(weights)[:-1] // limit
    starts = np.flatnonzero(np.diff(portion, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(weights)]))


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a column of texts into slices of about `limit` bytes. No text is cut."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of all texts and the offsets between them. A null has no bytes."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Make an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the numbers in an Arrow column of lists, and the offsets between the lists."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_matrix(lists: pa.Array) -> np.ndarray:
    """Return a non-empty Arrow column of equally long lists as the rows of a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Return the rows of a matrix as an Arrow column of lists."""
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())
