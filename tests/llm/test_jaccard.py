"""Tests for the Jaccard join against a brute-force all-pairs comparison."""

from fractions import Fraction

import pytest

from skyledger.llm.jaccard import JaccardJoin
from skyledger.session import override_conf
from tests.llm.support import (
    documents,
    apply_random_edits,
    brute_force_components,
    random_words,
    with_clashing_columns,
)
from tests.support import NO_BROADCAST_SETTINGS, assert_rows


def brute_force_jaccard_groups(rows, width, threshold):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        count = max(len(words) - width + 1, bool(words))
        shingle_sets.append({tuple(words[i : i + width]) for i in range(count)})

    def is_similar(a, b):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        union_size = len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
        return (
            intersection_size
            and intersection_size >= Fraction(str(threshold)) * union_size
        )

    groups = brute_force_components([doc_id for doc_id, _ in rows], is_similar)
    return [
        (row[0], len(shingles), component_id, n_links)
        for row, shingles, (n_links, component_id) in zip(rows, shingle_sets, groups)
    ]


def make_near_duplicate_corpus():
    """Build near-duplicate clusters whose sizes straddle band boundaries, plus edge-case rows."""
    texts = [
        None,
        "",
        " \n\t",
        "",
        "One",
        "one",
        "ONE two",
        "one\ttwo ",
        "É",
        "é",
        "a a a a a a a",
    ]
    for size in (3, 9, 12, 35, 131, 515, 2050):
        original = random_words(size, size)
        texts += [
            " ".join(apply_random_edits(original, n, n * size // 250 + n % 2))
            for n in range(14)
        ]
    common_prefix = random_words(1, 60)
    texts += [" ".join(common_prefix + random_words(100 + n, n)) for n in range(30)]
    texts += [" ".join(random_words(n, 12, vocabulary=2)) for n in range(40)]
    rows = [((7 * n) % len(texts), text) for n, text in enumerate(texts)]
    return (
        rows
        + rows[60:63]
        + [(None, texts[80]), (None, "alone without an id"), (5, "id taken")]
    )


@pytest.mark.parametrize("width, threshold, block_size", [(4, 0.85, 512), (2, 0.2, 7)])
def test_links_and_groups_match_brute_force(spark, width, threshold, block_size):
    rows = make_near_duplicate_corpus()
    docs = with_clashing_columns(documents(spark, rows))
    result = JaccardJoin(width, threshold, block_size).groups(docs)
    assert_rows(result, brute_force_jaccard_groups(rows, width, threshold))


@pytest.mark.parametrize("count_links", [True, False])
def test_large_mixed_similarity_cluster_has_no_missing_or_duplicate_links(
    spark, count_links
):
    base = random_words(2, 230)
    rows = [(n, " ".join(apply_random_edits(base, n, n % 9))) for n in range(400)]
    rows += [
        (400 + n, " ".join(apply_random_edits(random_words(3, 60), n, n % 3)))
        for n in range(60)
    ]
    with override_conf(spark, NO_BROADCAST_SETTINGS if count_links else {}):
        result = JaccardJoin(block_size=24).groups(documents(spark, rows), count_links)
        assert_rows(
            result,
            [
                row[: 3 + count_links]
                for row in brute_force_jaccard_groups(rows, 5, 0.8)
            ],
        )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{n}" for n in range(20)]
    long_doc = random_words(3, 300_000, vocabulary=10**12)
    texts = [
        words,
        words[:17],
        words[4:],
        long_doc,
        long_doc[:-40_000],
        long_doc[:200_000] + random_words(4, 90_000),
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    result = (
        JaccardJoin(width=1, threshold=0.85)
        .groups(docs)
        .select("doc_id", "component_id")
    )
    assert_rows(result, [(0, 0), (1, 0), (2, 2), (3, 3), (4, 3), (5, 5)])


def test_deduplicate_keeps_one_row_per_group(spark):
    a, b, c = (" ".join(random_words(seed, 80)) for seed in range(3))
    retained_rows = [
        (1, a),
        (4, b),
        (None, c),
        (9, "other"),
        (5, None),
        (5, None),
        (6, ""),
    ]
    duplicate_rows = [(1, a), (9, a), (2, f"{a} more"), (None, b), (None, c)]
    result = JaccardJoin().deduplicate(
        with_clashing_columns(documents(spark, retained_rows + duplicate_rows))
    )
    expected = with_clashing_columns(documents(spark, retained_rows))
    assert result.columns == expected.columns
    assert_rows(result, expected)
