"""Tokenize batches of texts with the `tokenizers` library.

A byte-level tokenizer never merges across the start of a word, so texts can be split there and each
distinct segment tokenized only once. The resulting ids are identical to those of the unsplit text.
Other tokenizer types receive whole texts.
"""

import json
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import batched, chain
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from skyledger.llm.arrays import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    to_utf8_buffers,
)
from skyledger.llm.words import hash_texts

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# An encoder clears its cache once the segments and their token ids exceed this size.
_MAX_CACHE_BYTES = 40 << 20
# The library's `Encoding` objects are large and cheapest to create in small batches.
_PIECES_PER_CALL = 256


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts as token ids without truncating, padding or adding special tokens.

    The tokenizer file is read by the process that constructs the encoder. Encoded segments are
    cached, so each worker should reuse one instance.
    """

    def __init__(self, tokenizer_path: str):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._cuts = _build_safe_split_table(json.loads(self._definition))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Null texts produce no tokens."""
        data, text_offsets = to_utf8_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._cuts is not None and len(data) > 1:
            split_flags = self._cuts[
                np.ndarray(len(data) - 1, ">u2", data, strides=(1,))
            ]
            split_flags[is_boundary[1:-1]] = 0
            is_boundary[:-2] |= (split_flags & 1).view(bool)
            is_boundary[1:-1] |= split_flags > 1
        segment_offsets = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(segment_offsets) - 1, pa.py_buffer(segment_offsets), pa.py_buffer(data)
        ).dictionary_encode()

        token_ids, token_offsets = flatten_lists(
            self._encode_pieces(segments.dictionary).take(segments.indices)
        )
        return token_ids, token_offsets[np.searchsorted(segment_offsets, text_offsets)]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _forget(self) -> None:
        """Reset the cache to just the empty segment. `_rows` maps sorted `_hashes` to cache rows."""
        self._pieces = pa.array([""], pa.large_string())
        self._ids = pa.array([[]], pa.list_(pa.uint32()))
        self._hashes, self._rows = np.zeros(1, np.uint64), np.zeros(1, np.int32)

    def _encode_pieces(self, segments: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct segments, calling the tokenizer only on cache misses."""
        if self._pieces.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        hashes = hash_texts(segments)
        order = np.argsort(hashes)
        cache_rows = np.empty(len(segments), np.int32)
        cache_rows[order] = self._rows[
            np.searchsorted(self._hashes, hashes[order], "right") - 1
        ]
        is_miss = pc.not_equal(self._pieces.take(cache_rows), segments).to_numpy(
            zero_copy_only=False
        )

        miss_indices = order[is_miss[order]]
        cache_rows[miss_indices] = len(self._pieces) + np.arange(len(miss_indices))
        insert_positions = np.searchsorted(self._hashes, hashes[miss_indices])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[miss_indices])
        self._rows = np.insert(self._rows, insert_positions, cache_rows[miss_indices])
        self._pieces = pa.concat_arrays([self._pieces, segments.take(miss_indices)])
        self._ids = pa.concat_arrays(
            [self._ids, *self._ask_library(segments.take(miss_indices))]
        )
        return self._ids.take(cache_rows)

    def _ask_library(self, segments: pa.Array) -> Iterator[pa.ListArray]:
        for batch in batched(segments.to_numpy(zero_copy_only=False), _PIECES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
            token_ids = [encoding.ids for encoding in encodings]
            flat_ids = np.fromiter(chain.from_iterable(token_ids), np.uint32)
            yield to_list_array(lengths_to_offsets(list(map(len, token_ids))), flat_ids)


def _build_safe_split_table(config: dict) -> np.ndarray | None:
    """Build a lookup of safe split points per byte pair: before (1), between (2) or both (3)."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    reserved_bytes = set("".join(token["content"] for token in added_tokens).encode())
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space", True)
        or not pre_tokenizer.get("use_regex", True)
        or config.get("normalizer")
        or config["model"].get("dropout")
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or reserved_bytes & set(b" \n")
    ):
        return None
    added_lead_bytes = {token["content"].encode()[0] for token in added_tokens}
    word_start_bytes = sorted(
        set(range(0x21, 0x100)) - set(_UNICODE_SPACE_LEAD_BYTES) - added_lead_bytes
    )
    punctuation_bytes = sorted(set(punctuation.encode()) - reserved_bytes)
    split_table = np.zeros((256, 256), np.uint8)
    split_table[ord(" "), word_start_bytes] = 1
    split_table[ord("\n"), word_start_bytes] = 3
    split_table[np.ix_(list(ascii_letters.encode()), punctuation_bytes)] = 2
    return split_table.ravel()
