"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers, in blocks of 128.

Each block stores its minimum and each value's delta from it, bit-packed at a width that fits most
deltas. Larger deltas are patched from an exception list. All numbers are little-endian:

    header      minimum (4 bytes), bit width, exception count, bytes per exception's high bits
    low bits    one 16-byte bit plane per bit of the width, least significant bit first
    exceptions  for each, its position in the block (1 byte) and the bits above the width
"""

import math

import numpy as np

from skyledger.llm.arrays import lengths_to_offsets, ranges

BLOCK_SIZE = 128

_BIT_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high", "u1")]
)
_EXCEPTION_DTYPE = np.dtype([("position", "u1"), ("high", "<u4")])


def encode(values: np.ndarray, percentile: float = 90) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and block sizes. The last block is padded with the last value."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    minima = sorted_blocks[:, 0]
    deltas = blocks - minima[:, None]
    widths = _bit_length(
        sorted_blocks[:, max(math.ceil(BLOCK_SIZE * percentile / 100) - 1, 0)] - minima
    )

    planes = np.empty((len(blocks), widths.max(), _BIT_PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        if bit % 8 == 0:
            byte = (deltas >> bit).astype(np.uint8)
        planes[:, bit] = np.packbits(byte & 1 << bit % 8, bitorder="little").reshape(
            -1, _BIT_PLANE_BYTES
        )

    high_bits = deltas >> widths[:, None]
    block_indices, positions = np.divmod(np.flatnonzero(high_bits > 0), BLOCK_SIZE)
    exceptions = np.empty(len(block_indices), _EXCEPTION_DTYPE)
    exceptions["position"], exceptions["high"] = (
        positions,
        high_bits[block_indices, positions],
    )

    headers = np.empty(len(blocks), _HEADER_DTYPE)
    headers["minimum"], headers["width"] = minima, widths
    headers["exceptions"] = np.bincount(block_indices, minlength=len(blocks))
    headers["high"] = (_bit_length(sorted_blocks[:, -1] - minima) - widths + 7) // 8

    layout = _BlockLayout(headers)
    sizes = _HEADER_DTYPE.itemsize + layout.plane_bytes + layout.exception_bytes
    data = np.empty(sizes.sum(), np.uint8)
    offsets = lengths_to_offsets(sizes)[:-1]
    data[_header_byte_indices(offsets)] = _as_bytes(headers)
    data[layout.planes_at(offsets)] = planes[layout.used_planes].ravel()
    data[layout.exceptions_at(offsets)] = _as_bytes(exceptions)[
        layout.used_exception_bytes
    ]
    return data, sizes


def decode(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks that start at the given byte `offsets` in `data`."""
    if not len(offsets):
        return np.zeros(0, np.uint32)
    headers = data[_header_byte_indices(offsets)].view(_HEADER_DTYPE).ravel()
    layout = _BlockLayout(headers)
    planes = np.zeros((*layout.used_planes.shape, _BIT_PLANE_BYTES), np.uint8)
    planes[layout.used_planes] = data[layout.planes_at(offsets)].reshape(
        -1, _BIT_PLANE_BYTES
    )
    exceptions = np.zeros(len(layout.owners), _EXCEPTION_DTYPE)
    _as_bytes(exceptions)[layout.used_exception_bytes] = data[
        layout.exceptions_at(offsets)
    ]

    value_bytes = np.zeros((4, len(offsets) * BLOCK_SIZE), np.uint8)
    for bit in range(planes.shape[1]):
        value_bytes[bit // 8] |= np.unpackbits(planes[:, bit], bitorder="little") * (
            1 << bit % 8
        )
    deltas = np.stack(value_bytes, axis=1).view("<u4").reshape(-1, BLOCK_SIZE)
    patches = exceptions["high"] << headers["width"][layout.owners]
    deltas[layout.owners, exceptions["position"]] |= patches
    return (deltas + headers["minimum"][:, None]).ravel()


class _BlockLayout:
    """Byte layout of the bit planes and exceptions, derived from the block headers."""

    def __init__(self, headers: np.ndarray):
        widths, counts, high_bytes = (
            headers[name].astype(np.int64) for name in _HEADER_DTYPE.names[1:]
        )
        self.plane_bytes = _BIT_PLANE_BYTES * widths
        self.exception_bytes = counts * (1 + high_bytes)
        self.owners = np.repeat(np.arange(len(headers)), counts)
        self.used_planes = np.arange(widths.max()) < widths[:, None]
        self.used_exception_bytes = (
            np.arange(_EXCEPTION_DTYPE.itemsize) <= high_bytes[self.owners, None]
        )

    def planes_at(self, offsets: np.ndarray) -> np.ndarray:
        return ranges(offsets + _HEADER_DTYPE.itemsize, self.plane_bytes)

    def exceptions_at(self, offsets: np.ndarray) -> np.ndarray:
        return ranges(
            offsets + _HEADER_DTYPE.itemsize + self.plane_bytes, self.exception_bytes
        )


def _header_byte_indices(offsets: np.ndarray) -> np.ndarray:
    return offsets[:, None] + np.arange(_HEADER_DTYPE.itemsize)


def _as_bytes(records: np.ndarray) -> np.ndarray:
    return records.view(np.uint8).reshape(-1, records.itemsize)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.uint32)
