"""Vectorised hashing of words and word shingles, without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import lengths_to_offsets, ranges, to_utf8_buffers

# Lookup tables that map word bytes to 1. Non-ASCII bytes always count as part of a word.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIXER = 0xBF58476D1CE4E5B9
_SECOND_MIXER = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MIXER
    values = (values ^ (values >> 27)) * _SECOND_MIXER
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Shingles:
    """The word n-grams of a batch of texts, in text order and including duplicates."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Words:
    """The ASCII-lowercased words of a batch of texts. Text i spans offsets[i] to offsets[i + 1]."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NON_SPACE) -> "Words":
        """Split texts into words, defined as maximal runs of the bytes flagged in `word_bytes`."""
        # Padding terminates each text's last word and keeps 8-byte reads from any word in bounds.
        padding = pa.scalar(" " * 8, texts.type)
        separator = pa.scalar("", texts.type)
        lowercased = pc.ascii_lower(texts.fill_null(""))
        data, text_offsets = to_utf8_buffers(
            pc.binary_join_element_wise(lowercased, padding, separator)
        )
        in_word = np.frombuffer(data.tobytes().translate(word_bytes), bool)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[::2].copy()
        lengths = boundaries[1::2] - boundaries[::2]
        return cls(
            _hash_spans(data, starts, lengths),
            lengths,
            np.searchsorted(starts, text_offsets),
        )

    def shingles(self, width: int) -> Shingles:
        """Return all shingles of `width` words. A shorter non-empty text produces one shingle."""
        counts = np.diff(self.offsets)
        # Zero-pad between texts so a short text's shingle does not include words from the next.
        starts = self.offsets[:-1] + width * np.arange(len(counts))
        word_positions = ranges(starts, counts)
        padded_size = len(self.hashes) + width * len(counts)
        word_hashes = np.zeros(padded_size, np.uint64)
        word_lengths = np.zeros(padded_size, np.uint32)
        word_hashes[word_positions], word_lengths[word_positions] = (
            self.hashes,
            self.lengths,
        )

        hashes = word_hashes.copy()
        lengths = word_lengths.copy()
        for step in range(1, width):
            hashes *= _GOLDEN
            hashes[:-step] += word_hashes[step:]
            lengths[:-step] += word_lengths[step:]
        counts = np.maximum(counts - width + 1, counts > 0)
        shingle_starts = ranges(starts, counts)
        return Shingles(
            mix64(hashes[shingle_starts]),
            lengths[shingle_starts],
            lengths_to_offsets(counts),
        )


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Hash the raw bytes of each text, without normalisation."""
    data, text_offsets = to_utf8_buffers(texts)
    return _hash_spans(np.pad(data, (0, 8)), text_offsets[:-1], np.diff(text_offsets))


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each span of `data`, eight bytes at a time."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        remaining_bytes = remaining_bytes.view(np.uint64)
        return mix64(
            mix64(uint64_view[offsets] << (64 - 8 * np.minimum(remaining_bytes, 8)))
            + remaining_bytes * _GOLDEN
        )

    hashes = hash_chunks(starts, lengths)
    if len(long_spans := np.flatnonzero(lengths > 8)):
        tail_chunk_counts = (lengths[long_spans] - 1) // 8
        span_indices = np.repeat(long_spans, tail_chunk_counts)
        chunk_offsets = 8 * ranges(1, tail_chunk_counts)
        tail_hashes = hash_chunks(
            starts[span_indices] + chunk_offsets, lengths[span_indices] - chunk_offsets
        )
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_chunk_counts)[:-1]
        )
    return hashes


def sort_and_deduplicate_segments(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the values within each segment. Return the new values and offsets."""
    values = values.copy()
    for segment in np.split(values, offsets[1:-1]):
        segment.sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, offsets)
