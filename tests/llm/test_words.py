"""Tests for word and shingle hashing against a pure-Python reference implementation."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.words import Words, sort_and_deduplicate_segments

TEXT_FRAGMENTS = [
    " ",
    "\t",
    "\n",
    "\x0b",
    "\x00",
    "\xa0",
    "a",
    "A",
    "é",
    "É",
    "abcdefgh",
    "bcdefghi",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
)


@settings(max_examples=200, deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_hashes_are_equal_iff_shingles_are_equal(texts, width):
    expected = []
    for words in ((text or "").encode().lower().split() for text in texts):
        count = max(len(words) - width + 1, bool(words))
        expected.append([tuple(words[i : i + width]) for i in range(count)])

    shingles = Words.of(pa.array(["skipped", *texts], pa.string())[1:]).shingles(width)
    expected_flat = sum(expected, [])
    hashes = shingles.hashes.tolist()
    assert (
        len(set(zip(expected_flat, hashes, strict=True)))
        == len(set(expected_flat))
        == len(set(hashes))
    )
    assert shingles.lengths.tolist() == [
        sum(map(len, shingle)) for shingle in expected_flat
    ]
    _, offsets = sort_and_deduplicate_segments(shingles.hashes, shingles.offsets)
    assert (offsets[1:] - offsets[:-1]).tolist() == [
        len(set(doc_shingles)) for doc_shingles in expected
    ]
