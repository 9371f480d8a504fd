"""Detect licence texts and notices in documents using winnowed fingerprints and banded alignment.

Template word trigrams are winnowed into an inverted index (the default window keeps all of them),
and every document trigram is looked up in it. A few inserted words can break every trigram of a
notice, so templates are also searched by their rarest words, which finds every match with the
required coverage. Each hit implies a diagonal: the document offset at which the template would
start. The template is then aligned to the document word by word, in a band around that diagonal.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from skyledger.llm.arrays import lengths_to_offsets, slice_texts
from skyledger.llm.license_templates import standard_templates
from skyledger.llm.words import ALPHANUMERIC, Words
from skyledger.llm.workers import WorkerBroadcast

_SHINGLE_WORDS = 3
_MATCH, _MISMATCH, _GAP = 2, -1, -1
_MAX_BAND_WIDTH = 32
# Longer templates often share phrases with ordinary text, so they are aligned in segments.
_LONG_TEMPLATE_WORDS = 256
# Matches the same words as `ALPHANUMERIC`; used to recover their character offsets.
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_PREFILTER_SIZE = 1 << 20
# Word-position stride between texts, large enough that no band spans two texts.
_TEXT_SPACING = 1 << 34

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "coverage": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


class Alignment(NamedTuple):
    """A local alignment over the word range [`start`, `end`), with `matched` matching words."""

    score: int
    matched: int
    start: int
    end: int


class _CandidateSegment(NamedTuple):
    """A template segment on a diagonal, with its score upper bound (`ceiling`) and text `hits`."""

    ceiling: int
    template: int
    diagonal: int
    start: int
    end: int
    hits: list[int]


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the position of the minimum hash in each window, taking the rightmost on ties."""
    if not len(hashes):
        return np.zeros(0, np.int64)
    windows = sliding_window_view(hashes, min(window, len(hashes)))
    reversed_argmin = windows[:, ::-1].argmin(axis=1)
    return np.unique(np.arange(len(windows)) + windows.shape[1] - 1 - reversed_argmin)


def align(
    template: Sequence[int], words: Sequence[int], diagonal: int, band: int
) -> Alignment:
    """Return the best local alignment that puts template word i within `band` of diagonal + i."""
    # Fast path: an exact match has the maximum score. Ties go to the rightmost alignment.
    for start in range(diagonal + band, max(diagonal - band, 0) - 1, -1):
        if template and words[start : start + len(template)] == template:
            return Alignment(
                _MATCH * len(template), len(template), start, start + len(template)
            )
    best = empty_cell = (0, 0, 0, 0)
    prev_row = {}
    for row, template_word in enumerate(template, diagonal):
        low, high = max(row - band, 0), max(min(row + band + 1, len(words)), 0)
        # Store only cells with a positive score. Each run starts at a match or below a stored cell.
        curr_row = {}
        run_starts = {*prev_row, *(col + 1 for col in prev_row)}
        if template_word in (window := words[low:high]):
            run_starts.update(
                col for col, word in enumerate(window, low) if word == template_word
            )
        for run_start in sorted(run_starts):
            if run_start < low or run_start in curr_row:
                continue
            left = empty_cell
            for col in range(run_start, high):
                score, matched, start, end = prev_row.get(col - 1, empty_cell)
                if words[col] == template_word:
                    cell = (
                        score + _MATCH,
                        matched + 1,
                        start if matched else col,
                        col + 1,
                    )
                    best = max(best, cell)
                else:
                    cell = score + _MISMATCH, matched, start, end
                score, matched, start, end = max(left, prev_row.get(col, empty_cell))
                cell = max(cell, (score + _GAP, matched, start, end))
                if cell[0] <= 0:
                    break
                left = curr_row[col] = cell
        prev_row = curr_row
    return Alignment(*best)


@dataclass(frozen=True)
class LicenseScanner:
    """Finds occurrences of `templates`, given as (name, text) pairs, in documents.

    Matching ignores case, punctuation and line breaks. Coverage is the fraction of template words
    matched by the alignment. A match must reach either `min_coverage` or `min_words` matched words;
    the latter allows excerpts of long templates. Overlapping matches are resolved by highest
    alignment score, then highest coverage, then template order.

    Every alignment that reaches `min_coverage` is found, except that three-word templates must
    match contiguously. An excerpt is found if it has `excerpt_window` + 2 consecutive template words.

    Null and empty texts have no matches, texts are never truncated, and duplicate rows are
    preserved. Empty input produces an empty result, and other columns are ignored regardless of
    their names. Templates with fewer than three words are rejected.
    """

    templates: Sequence[tuple[str, str]] = field(default_factory=standard_templates)
    min_coverage: float = 0.85
    min_words: int = 25
    excerpt_window: int = 1

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and its `matches` in text order, each with `license` and `coverage`.

        Each match spans the zero-based character range [`start`, `end`).
        """
        index = WorkerBroadcast(docs.sparkSession, _TemplateIndex(self))

        @arrow_udf(from_arrow_type(_MATCHES_TYPE))
        def license_matches(texts: pa.Array) -> pa.Array:
            rows = (
                row
                for chunk in slice_texts(texts)
                for row in index.value.search(texts[chunk])
            )
            return pa.array(list(rows), _MATCHES_TYPE)

        return docs.select("doc_id", license_matches("text").alias("matches"))


class _TemplateIndex:
    """Tokenized templates and an inverted index from fingerprint to (template id, position)."""

    def __init__(self, scanner: LicenseScanner):
        self._names = [name for name, _ in scanner.templates]
        template_texts = pa.array([text for _, text in scanner.templates], pa.string())
        words = Words.of(template_texts, ALPHANUMERIC)
        lengths = np.diff(words.offsets)
        shingles = words.shingles(_SHINGLE_WORDS)
        if (lengths < _SHINGLE_WORDS).any():
            raise ValueError(f"a template needs {_SHINGLE_WORDS} words or more")
        self._hashes = np.split(words.hashes, words.offsets[1:])[:-1]
        self._words = [hashes.tolist() for hashes in self._hashes]
        min_covered = np.ceil(lengths * scanner.min_coverage - 1e-9).clip(1).astype(int)
        self._covering = min_covered.tolist()
        self._needed = min_covered.clip(1, scanner.min_words).tolist()
        # Keep the band narrow enough to exclude a back-to-back repeat of the template.
        self._bands = (
            np.minimum(3 + lengths // 8, lengths - 1).clip(0, _MAX_BAND_WIDTH).tolist()
        )
        self._word_sieve = np.zeros(_PREFILTER_SIZE, bool)
        self._word_sieve[words.hashes & (_PREFILTER_SIZE - 1)] = True

        self._postings = defaultdict(list)
        self._sieve = np.zeros(_PREFILTER_SIZE, bool)
        for template_id, hashes in enumerate(
            np.split(shingles.hashes, shingles.offsets[1:-1])
        ):
            for position in winnow(hashes, scanner.excerpt_window).tolist():
                self._postings[int(hashes[position])].append((template_id, position))
                self._sieve[hashes[position] & (_PREFILTER_SIZE - 1)] = True

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the licence matches for each text."""
        words = Words.of(texts, ALPHANUMERIC)
        shingles = words.shingles(_SHINGLE_WORDS)
        hits = np.flatnonzero(
            self._sieve[shingles.hashes.view(np.int64) & (_PREFILTER_SIZE - 1)]
        )
        text_ids = np.searchsorted(shingles.offsets, hits, "right") - 1
        positions = hits - shingles.offsets[text_ids]
        hashes = shingles.hashes[hits]

        candidates = defaultdict(set)
        long_hits = defaultdict(lambda: defaultdict(list))
        for text_id, text_pos, key in zip(
            text_ids.tolist(), positions.tolist(), hashes.tolist()
        ):
            for template_id, template_pos in self._postings.get(key, ()):
                if len(self._words[template_id]) > _LONG_TEMPLATE_WORDS:
                    long_hits[text_id][template_id, text_pos - template_pos].append(
                        text_pos
                    )
                else:
                    candidates[text_id].add((template_id, text_pos - template_pos))
        for text_id, template_id, diagonal in self._covering_candidates(words):
            candidates[text_id].add((template_id, diagonal))

        matches = [[] for _ in range(len(texts))]
        for text_id in {*candidates, *long_hits}:
            text_words = words.hashes[
                words.offsets[text_id] : words.offsets[text_id + 1]
            ]
            segments = sorted(self._stretches(text_words, long_hits[text_id]))
            if selected := self._best_matches(
                text_words.tolist(), candidates[text_id], segments
            ):
                spans = [
                    word.span()
                    for word in _WORD_PATTERN.finditer(texts[text_id].as_py())
                ]
                matches[text_id] = [
                    (
                        self._names[template_id],
                        coverage,
                        spans[match.start][0],
                        spans[match.end - 1][1],
                    )
                    for match, coverage, template_id in selected
                ]
        return matches

    def _covering_candidates(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield (text id, template id, diagonal) candidates that could reach `min_coverage`."""
        hits = np.flatnonzero(
            self._word_sieve[words.hashes.view(np.int64) & (_PREFILTER_SIZE - 1)]
        )
        hits = hits[np.argsort(words.hashes[hits], kind="stable")]
        text_ids = np.searchsorted(words.offsets, hits, "right") - 1
        hashes = words.hashes[hits]
        positions = text_ids * _TEXT_SPACING + hits - words.offsets[text_ids]
        for template_id, template in enumerate(self._hashes):
            starts, ends = hashes.searchsorted(template), hashes.searchsorted(
                template, "right"
            )
            max_misses = len(template) - self._covering[template_id]
            if len(template) == _SHINGLE_WORDS or (starts == ends).sum() > max_misses:
                continue
            occurrences = [positions[start:end] for start, end in zip(starts, ends)]
            for first, last in _candidate_diagonal_ranges(
                occurrences, self._bands[template_id], max_misses
            ):
                text_id = (first + _TEXT_SPACING // 2) // _TEXT_SPACING
                run = range(
                    first - text_id * _TEXT_SPACING, last - text_id * _TEXT_SPACING + 1
                )
                text_words = words.hashes[
                    words.offsets[text_id] : words.offsets[text_id + 1]
                ]
                yield from (
                    (text_id, template_id, d)
                    for d in self._worth_aligning(template_id, text_words, run)
                )

    def _worth_aligning(
        self, template_id: int, words: np.ndarray, run: range
    ) -> Sequence[int]:
        """For long templates, prune a run to its middle diagonal if no other aligns better."""
        template = self._words[template_id]
        band = self._bands[template_id]
        min_covered = self._covering[template_id]
        if min_covered == self._needed[template_id]:
            return run
        start = max(run[0] - band, 0)
        middle = run[len(run) // 2]
        window = words[start : run[-1] + len(template) + band].tolist()
        best = middle_alignment = align(template, window, middle - start, band)
        if middle_alignment.score < _MATCH * len(template):
            best = align(template, window, middle - start, band + len(run) // 2)
        is_only_match = max(best.start, len(window) - best.end) < min_covered
        return [middle] if is_only_match and middle_alignment == best else run

    def _stretches(
        self, words: np.ndarray, hits: dict[tuple, list[int]]
    ) -> Iterator[_CandidateSegment]:
        """Split diagonals at points no alignment can cross, and yield the segments with hits.

        The score upper bound adds a match for each template word present in the band and a penalty
        for each one missing. No local alignment can extend past a word where it drops to zero.
        """
        padded = np.pad(words, 2 * _MAX_BAND_WIDTH) if hits else None
        for (template_id, diagonal), positions in hits.items():
            first = max(-diagonal - _MAX_BAND_WIDTH, 0)
            template = self._hashes[template_id][
                first : len(words) + _MAX_BAND_WIDTH - diagonal
            ]
            offset = diagonal + first
            bands = sliding_window_view(
                padded[offset + _MAX_BAND_WIDTH :], 2 * _MAX_BAND_WIDTH + 1
            )
            in_band = (bands[: len(template)] == template[:, None]).any(axis=1)
            prefix_sums = lengths_to_offsets(
                np.where(in_band, _MATCH, max(_MISMATCH, _GAP))
            )
            upper_bounds = prefix_sums - np.minimum.accumulate(prefix_sums)
            splits = np.append(np.flatnonzero(upper_bounds == 0), len(upper_bounds))
            hits_by_segment = defaultdict(list)
            for pos, i in zip(
                positions, splits.searchsorted(np.subtract(positions, offset), "right")
            ):
                hits_by_segment[int(splits[i - 1]), int(splits[i])].append(pos)
            for (start, end), segment_hits in hits_by_segment.items():
                if in_band[start:end].sum() >= self._needed[template_id]:
                    max_score = int(upper_bounds[start:end].max())
                    yield _CandidateSegment(
                        max_score,
                        template_id,
                        diagonal,
                        first + start,
                        first + end,
                        segment_hits,
                    )

    def _best_matches(
        self,
        words: list[int],
        diagonals: set[tuple[int, int]],
        segments: list[_CandidateSegment],
    ) -> list[tuple]:
        """Return the best non-overlapping (alignment, coverage, template id) tuples by position.

        `segments` must be sorted by ascending `ceiling`. They are aligned lazily, skipping regions
        already covered by better matches.
        """
        covered, selected = np.zeros(len(words), bool), []
        heap = [
            self._ranked(*candidate) for candidate in self._alignments(words, diagonals)
        ]
        heapify(heap)
        while heap or segments:
            if segments and (not heap or segments[-1].ceiling >= heap[0][-1].score):
                _, template_id, diagonal, start, end, hits = segments.pop()
                if uncovered_hits := [pos for pos in hits if not covered[pos]]:
                    for match, _, _ in selected:
                        if match.end <= uncovered_hits[0]:
                            start = max(start, match.end - diagonal - _MAX_BAND_WIDTH)
                        elif match.start > uncovered_hits[-1]:
                            end = min(end, match.start - diagonal + _MAX_BAND_WIDTH)
                    segment_words = self._words[template_id][start:end]
                    alignment = align(
                        segment_words, words, diagonal + start, _MAX_BAND_WIDTH
                    )
                    if alignment.matched >= self._needed[template_id]:
                        heappush(heap, self._ranked(alignment, template_id))
                continue
            _, _, template_id, alignment = heappop(heap)
            if not covered[alignment.start : alignment.end].any():
                covered[alignment.start : alignment.end] = True
                selected.append(
                    (
                        alignment,
                        alignment.matched / len(self._words[template_id]),
                        template_id,
                    )
                )
        return sorted(selected, key=lambda x: x[0].start)

    def _ranked(self, alignment: Alignment, template_id: int) -> tuple:
        return (
            -alignment.score,
            -alignment.matched / len(self._words[template_id]),
            template_id,
            alignment,
        )

    def _alignments(
        self, words: list[int], diagonals: set[tuple[int, int]]
    ) -> Iterator[tuple]:
        for template_id, diagonal in diagonals:
            template = self._words[template_id]
            min_matched = self._needed[template_id]
            band = self._bands[template_id]
            # The number of template words in the band is an upper bound on the matched count.
            band_words = set(
                words[max(diagonal - band, 0) : diagonal + len(template) + band]
            )
            if sum(map(band_words.__contains__, template)) >= min_matched:
                alignment = align(template, words, diagonal, band)
                if alignment.matched >= min_matched:
                    yield alignment, template_id


def _candidate_diagonal_ranges(
    occurrences: Sequence[np.ndarray], band: int, max_misses: int
) -> list[tuple[int, int]]:
    """Return inclusive ranges of diagonals where at most `max_misses` template words are missing.

    `occurrences` holds the sorted positions of each template word. By the pigeonhole principle, one
    of any `max_misses` + 1 words must be in the band, so only the rarest are used as seeds.
    """
    rarest_first = sorted(enumerate(occurrences), key=lambda x: len(x[1]))
    seeds = np.concatenate(
        [positions - i for i, positions in rarest_first[: max_misses + 1]]
    )
    diagonals = np.unique(seeds[:, None] + np.arange(-band, band + 1))
    misses = np.zeros(len(diagonals), np.int64)
    for i, positions in rarest_first:
        centres = diagonals + i
        misses += positions.searchsorted(centres - band) == positions.searchsorted(
            centres + band + 1
        )
        diagonals = diagonals[misses <= max_misses]
        misses = misses[misses <= max_misses]
        if not len(diagonals):
            return []
    runs = np.split(diagonals, np.flatnonzero(np.diff(diagonals) > 1) + 1)
    return [(int(run[0]), int(run[-1])) for run in runs]
