"""Tests for license scanning: winnowing, alignment and detection of synthetic notices."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.license_templates import standard_templates
from skyledger.llm.licenses import LicenseScanner, align, winnow
from tests.llm.support import (
    documents,
    apply_random_edits,
    random_words,
    with_clashing_columns,
)
from tests.support import collect_rows

SEQUENCES = st.lists(st.integers(0, 3), max_size=12)


def scan_licenses(spark, texts, scanner=None):
    """Return a list of (license, coverage, matched text) tuples for each text."""
    docs = with_clashing_columns(documents(spark, enumerate(texts)))
    matches_by_id = dict(collect_rows((scanner or LicenseScanner()).scan(docs)))
    return [
        [
            (m["license"], round(m["coverage"], 2), text[m["start"] : m["end"]])
            for m in matches_by_id[doc_id]
        ]
        for doc_id, text in enumerate(texts)
    ]


def split_words(text):
    return re.findall("[0-9a-z]+", text.lower())


def brute_force_matches(words, templates):
    """Compute the expected `scan_licenses` matches by aligning every template at every diagonal."""
    candidates, selected = [], []
    for template_index, (name, template_text) in enumerate(templates):
        template = split_words(template_text)
        band = min(3 + len(template) // 8, len(template) - 1, 32)
        for diagonal in range(-len(template) - band, len(words) + band):
            alignment = align(template, words, diagonal, band)
            if (
                coverage := alignment.matched / len(template)
            ) >= 0.85 or alignment.matched >= 25:
                candidates.append(
                    (
                        -alignment.score,
                        -coverage,
                        template_index,
                        alignment.start,
                        alignment.end,
                        name,
                    )
                )
    for _, coverage, _, start, end, name in sorted(candidates):
        if all(end <= other[0] or other[1] <= start for other in selected):
            selected.append((start, end, name, round(-coverage, 2)))
    return [
        (name, match_coverage, " ".join(words[start:end]))
        for start, end, name, match_coverage in sorted(selected)
    ]


def test_every_window_has_a_fingerprint():
    hashes = np.random.default_rng(0).integers(20, size=500)
    positions = set(winnow(hashes, 4).tolist())
    assert positions == {
        max(range(start, start + 4), key=lambda i: (-hashes[i], i))
        for start in range(497)
    }


@settings(max_examples=200, deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_wide_band_finds_optimal_local_alignment(template, words):
    scores = np.zeros((len(template) + 1, len(words) + 1), int)
    for i, j in np.ndindex(len(template), len(words)):
        match_score = 2 if template[i] == words[j] else -1
        gap_score = max(scores[i, j + 1], scores[i + 1, j]) - 1
        scores[i + 1, j + 1] = max(0, scores[i, j] + match_score, gap_score)
    assert align(template, words, diagonal=0, band=12).score == scores.max()


def test_distinguishes_all_standard_templates(spark):
    names, template_texts = zip(*standard_templates())
    matches = scan_licenses(
        spark, [f"Größe 😀 before. {text} And after." for text in template_texts]
    )
    assert matches == [
        [(name, 1.0, text.strip("\n./"))] for name, text in zip(names, template_texts)
    ]


def test_detects_edited_repeated_and_trailing_notices(spark):
    # The license text is synthetic.
    words = random_words(1, 100)
    edited = " ".join(words[:30] + ["new", "words"] + words[30:60] + words[64:])
    excerpt = "\n".join(words[40:70]).upper()
    texts = [
        f"start {edited} end",
        excerpt,
        " ".join(words[:20]),
        "all rights\nreserved; ALL RIGHTS RESERVED",
        " ".join(random_words(2, 300_000)) + " All rights reserved",
        "all rights were reserved",
        "",
        None,
    ]
    templates = [
        ("Long", " ".join(words)),
        *((name, "All rights reserved") for name in "AB"),
    ]
    assert scan_licenses(spark, texts * 2, LicenseScanner(templates)) == 2 * [
        [("Long", 0.96, edited)],
        [("Long", 0.3, excerpt)],
        [],
        [("A", 1.0, "all rights\nreserved"), ("A", 1.0, "ALL RIGHTS RESERVED")],
        [("A", 1.0, "All rights reserved")],
        [],
        [],
        [],
    ]


def test_detects_notices_with_inserted_words(spark):
    notices = {
        "Released under the terms of the MIT License": "MIT",
        "Released under the terms of the BSD 3-Clause License": "BSD-3-Clause",
        "Released under the CC BY 4.0": "CC-BY-4.0",
        "Licensed under the CC0 1.0 Universal": "CC0-1.0",
        "Released freely under the permissive MIT License": "MIT",
    }
    assert scan_licenses(spark, list(notices)) == [
        [(name, 1.0, text)] for text, name in notices.items()
    ]


def test_scan_matches_brute_force_alignment(spark):
    # The notices are deliberately corrupted with synthetic words.
    rng, texts = random.Random(0), []
    templates = [
        template
        for template in standard_templates()
        if 3 < len(split_words(template[1])) < 45
    ][::7]
    for seed in range(300):
        words = apply_random_edits(
            split_words(rng.choice(templates)[1]), seed, seed % 3
        )
        for _ in range(rng.randrange(6)):
            words.insert(rng.randrange(len(words) + 1), rng.choice(["the", "of", "w1"]))
        texts.append(words * (2 if seed % 10 == 0 else 1))
    expected = [brute_force_matches(words, templates) for words in texts]
    assert sum(map(bool, expected)) > 200
    assert (
        scan_licenses(spark, list(map(" ".join, texts)), LicenseScanner(templates))
        == expected
    )


def test_detects_excerpt_from_any_single_matching_trigram(spark):
    # The license text is synthetic.
    words = random_words(1, 100)
    excerpts = [
        " ".join(
            [
                *words[start : start + 3],
                *(words[start + n] if n % 3 else "x" for n in range(3, 42)),
            ]
        )
        for start in range(20)
    ]
    matches = scan_licenses(
        spark, excerpts, LicenseScanner([("Long", " ".join(words))])
    )
    assert matches == [[("Long", 0.29, text)] for text in excerpts]


def test_coverage_and_spans_use_full_license_text(spark):
    opening = """Permission to use, copy, modify, and/or distribute this software for any purpose
        with or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies"""
    full_text = f"""{opening}. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
        WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
        FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
        CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
        WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
        CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE"""
    clause = """This License does not grant permission to use the trade names, trademarks, service
        marks, or product names of the Licensor, except as required for reasonable and customary use
        in describing the origin of the Work"""
    assert scan_licenses(spark, [full_text, opening, clause]) == [
        [("ISC", 1.0, full_text)],
        [("ISC", 0.3, opening)],
        [("Apache-2.0", 0.02, clause)],
    ]


def test_finds_optimal_alignment_for_edited_excerpts_of_long_license(spark):
    # The license text is synthetic.
    words = random_words(1, 400, 200)
    texts = []
    expected = []
    for n in range(30):
        excerpt = apply_random_edits(words[12 * n :][:70], n, 12)
        text = random_words(n + 2, 3 * n, 200) + excerpt + random_words(n + 50, n, 200)
        best = align(words, text, diagonal=0, band=400)
        texts.append(" ".join(text))
        span = " ".join(text[best.start : best.end])
        expected.append([("Long", round(best.matched / 400, 2), span)])
    assert (
        scan_licenses(spark, texts, LicenseScanner([("Long", " ".join(words))]))
        == expected
    )


def test_rejects_template_below_minimum_length(spark):
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(spark, [], LicenseScanner([("Short", "two words")]))
