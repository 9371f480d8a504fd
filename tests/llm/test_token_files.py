"""Exact round-trip tests for PFOR block encoding, tokenization and token files."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import pfor
from skyledger.llm.arrays import lengths_to_offsets
from skyledger.llm.token_files import open_token_file, read_tokens, write_tokens
from skyledger.llm.tokenizing import TextEncoder, tokenizer_file
from skyledger.session import override_conf
from tests.llm.support import documents, random_words, with_clashing_columns
from tests.support import HOT_KEY_SETTINGS, collect_rows

TEXT_FRAGMENTS = [*" \n\t\r\x00\x1c\x85\xa0\u2003\u3000.'<|é日😀7"]
TEXT_FRAGMENTS += ["  ", "it", "'s", "'l", "l", "<|endoftext|>"]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join)
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = tokenizer_file(request.param)
    return TextEncoder(path), Tokenizer.from_file(path)


@settings(max_examples=150, deadline=None, database=None)
@given(st.integers(0, 700), st.integers(0, 32), st.integers(0, 32), st.integers(0, 100))
def test_block_encoding_round_trips(count, typical_bits, outlier_bits, percentile):
    rng = np.random.default_rng(count)
    values = rng.integers(
        1 << np.where(rng.random(count) < 0.1, outlier_bits, typical_bits)
    )
    data, sizes = pfor.encode(values, percentile)
    assert (
        pfor.decode(data, lengths_to_offsets(sizes)[:-1])[:count].tolist()
        == values.tolist()
    )


def test_outliers_do_not_increase_block_bit_width():
    values = 1_000_000 + np.arange(128) % 8
    values[[5, 77]] += 2000
    header_bytes = 7
    bit_plane_bytes = 3 * 16
    exception_bytes = 2 * (1 + 1)
    assert pfor.encode(values)[1].tolist() == [
        header_bytes + bit_plane_bytes + exception_bytes
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(texts=TEXTS)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_token_files_contain_all_rows_in_order(spark, tmp_path):
    tokenizer_path, output_dir = tokenizer_file("byte_bpe_50k.json"), str(
        tmp_path / "50% of #tokens"
    )
    rows = [
        (-5, None),
        (0, ""),
        (1, "twice"),
        (1, "twice"),
        (2, " ".join(random_words(0, 400_000, 50))),
    ]
    rows += [(n, " ".join(random_words(n, n))) for n in range(3, 60)] + [
        (None, "Größe 😀")
    ]
    with override_conf(spark, HOT_KEY_SETTINGS):
        docs = with_clashing_columns(documents(spark, rows[::-1]))
        write_tokens(docs, output_dir, tokenizer_path, end_id=50256)

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    token_stream = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 50256]
        expected.append((doc_id, len(token_stream), ids))
        token_stream += ids
    assert (
        sorted(collect_rows(read_tokens(spark, output_dir)), key=lambda row: row[1])
        == expected
    )

    files = sorted(Path(output_dir).glob("*.pfor"))
    assert len(files) > 1 and sum(file.stat().st_size for file in files) < 2 * len(
        token_stream
    )
    with open_token_file(str(files[0])) as file:
        assert file.tokens(1000, 1300).tolist() == token_stream[1000:1300]
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, []), output_dir, tokenizer_path)


def test_many_duplicate_rows_are_distributed_across_files(spark, tmp_path):
    docs = spark.range(4000, numPartitions=8).selectExpr(
        "NULL AS doc_id", "'same' AS text"
    )
    with override_conf(spark, HOT_KEY_SETTINGS):
        write_tokens(docs, str(tmp_path), tokenizer_file("byte_bpe_50k.json"))
    docs_per_file = collect_rows(
        spark.read.parquet(f"{tmp_path}/manifest").select("n_documents")
    )
    assert max(docs_per_file) <= (2000,)
    starts = collect_rows(read_tokens(spark, str(tmp_path)).select("start"))
    assert sorted(starts) == [(start,) for start in range(0, 8000, 2)]


def test_rejects_truncated_file(tmp_path):
    # Simulate a truncated file with dummy bytes.
    (tmp_path / "cut.pfor").write_bytes(bytes(100))
    with pytest.raises(ValueError, match="complete"), open_token_file(
        str(tmp_path / "cut.pfor")
    ):
        pass
