"""Tests for decontamination, checked against a brute-force n-gram search."""

from itertools import groupby

import pytest

from skyledger.llm.decontamination import Decontaminator
from skyledger.operators.skew import BROADCAST_ROWS_SETTING
from skyledger.session import override_conf
from tests.llm.support import documents, random_words, with_clashing_columns
from tests.support import HOT_KEY_SETTINGS, NO_BROADCAST_SETTINGS, assert_rows, table


def split_words(text):
    normalised_chars = (
        c if not c.isascii() else c.lower() if c.isalnum() else " " for c in text or ""
    )
    return [word for word in "".join(normalised_chars).split(" ") if word]


def brute_force_contamination(rows, items, ngram_size=13):
    ngram_index = {}
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + ngram_size]), set()).add(
                item_id
            )
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows):
        matched_positions, matched_ids = set(), set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        runs = [
            list(run)
            for _, run in groupby(
                enumerate(sorted(matched_positions)), lambda p: p[1] - p[0]
            )
        ]
        spans = [{"start": run[0][1], "end": run[-1][1] + 1} for run in runs]
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_ids - {None}
        ), spans, is_contaminated


def benchmark_table(spark, items):
    return with_clashing_columns(table(spark, "item_id long, text string", items))


# Frequent shingles and passages are broadcast; the rest exceed the broadcast row limit.
HOT_PASSAGE_SETTINGS = (
    NO_BROADCAST_SETTINGS | HOT_KEY_SETTINGS | {BROADCAST_ROWS_SETTING: "40"}
)


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_SETTINGS, HOT_PASSAGE_SETTINGS])
def test_overlap_matches_brute_force(spark, settings):
    long_passage = random_words(1, 30)
    single_ngram = random_words(2, 13)
    items = [
        (1, " ".join(long_passage)),
        (2, " ".join(single_ngram)),
        (2, " ".join(single_ngram)),
        (10, " ".join(single_ngram)),
    ]
    items += [
        (3, "Solo"),
        (4, "two, WORDS"),
        (5, "Été chaud à Paris!"),
        (None, "no id here"),
    ]
    items += [
        (6, None),
        (7, "..."),
        (8, "x " * 20),
        (9, " ".join(random_words(3, 200, vocabulary=2))),
    ]
    texts = [None, "", "?!", "solo", "two", "Two\nwords two_words"]
    texts += ["été chaud à Paris", "no id here"]
    texts += [
        "Été CHAUD à paris",
        "x " * 12,
        "x " * 40,
        " ".join(single_ngram[:12]),
        " ".join(single_ngram[1:]),
    ]
    texts += [
        ", ".join(
            random_words(4, 50) + long_passage[3:20] + ["gap"] + long_passage[10:]
        ),
        " ".join(single_ngram).upper(),
    ]
    texts += [
        " ".join(long_passage[:6] + ["odd"] + long_passage[7:19]),
        " ".join(random_words(5, 100_000) + single_ngram),
    ]
    texts += [" ".join(random_words(seed, 150, vocabulary=2)) for seed in range(10, 20)]
    rows = [*enumerate(texts), (3, "solo"), (3, "not alone: solo"), (None, "solo act")]
    with override_conf(spark, settings):
        docs_df = with_clashing_columns(documents(spark, rows))
        result_df = Decontaminator().overlap(docs_df, benchmark_table(spark, items))
        assert_rows(result_df, brute_force_contamination(rows, items))


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    passage = random_words(1, 13)
    clean_rows = [
        (1, " ".join(passage + ["pad"] * 248)),
        (2, None),
        (3, "clean"),
        (None, "clean"),
    ]
    contaminated_rows = [
        (3, " ".join(passage + ["pad"] * 247)),
        (None, " ".join(passage)),
    ] * 2
    docs_df = with_clashing_columns(documents(spark, clean_rows + contaminated_rows))
    result_df = Decontaminator().clean(
        docs_df, benchmark_table(spark, [(1, " ".join(passage))])
    )
    assert_rows(result_df, with_clashing_columns(documents(spark, clean_rows)))


def test_empty_benchmark_yields_no_contamination(spark):
    result_df = Decontaminator().overlap(
        documents(spark, [(1, "some words")]), benchmark_table(spark, [])
    )
    assert_rows(result_df, [(1, 2, 0, [], [], False)])
