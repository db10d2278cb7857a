"""Batch text encoding using a tokenizer file from the `tokenizers` library.

A byte-level tokenizer pre-tokenizes text at word boundaries and encodes each piece independently. A few pieces account
for most of the text, so this module does the splitting itself, caches the encoded pieces, and calls the library only on
cache misses. The token ids are identical to those the library produces for the whole text.
"""

import json
import os
import re
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from airtally.llm.arrays import lengths_to_offsets
from airtally.llm.workers import split_at_offsets, flatten_texts

DEFAULT_FILE = "byte_bpe_50k.json"

_MAX_CACHE_BYTES = 24 * 1024 * 1024
_PIECES_PER_CALL = 4096

_BYTES = [bytes([value]) for value in range(256)]
_IS_ALPHANUMERIC = np.array([value.isalnum() for value in _BYTES])
# Bytes that never start a whitespace character. Non-ASCII whitespace starts with C2, E1, E2 or E3 in UTF-8.
_STARTS_VISIBLE_CHAR = np.array(
    [value > b" " and value not in b"\xc2\xe1\xe2\xe3" for value in _BYTES]
)


def broadcast_tokenizer(
    spark: SparkSession, tokenizer_file: str | None = None
) -> Broadcast:
    """Broadcast the contents of a local tokenizer file, defaulting to `DEFAULT_FILE` in `$TOKENIZER_DIR`."""
    path = (
        Path(tokenizer_file)
        if tokenizer_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    return spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "Encoder":
    """Return this worker's encoder for a JSON tokenizer `definition`. Its piece cache is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


class Encoder:
    """Encodes whole texts without adding special tokens. Special tokens already in a text are mapped to their ids."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.highest_id = max(self._tokenizer.get_vocab().values())
        config = json.loads(definition)
        self._splits_at_words = _splits_at_words(config)
        self._added_tokens = "|".join(
            re.escape(token["content"]) for token in config["added_tokens"]
        )
        self._known = pa.table(
            {"piece": pa.array([], pa.binary()), "ids": pa.array([], pa.binary())}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the offsets that delimit each text."""
        data, text_offsets = flatten_texts(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_at_words:
            is_boundary[:-1] = _find_word_boundaries(data)
            for text_idx in self._with_added_tokens(texts):
                is_boundary[text_offsets[text_idx] : text_offsets[text_idx + 1]] = False
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = split_at_offsets(data, piece_offsets).dictionary_encode()
        ids, id_offsets = flatten_texts(
            self._ids_of(pieces.dictionary.cast(pa.binary())).take(pieces.indices)
        )
        return (
            ids.view("<u4"),
            id_offsets[np.searchsorted(piece_offsets, text_offsets)] // 4,
        )

    def _with_added_tokens(self, texts: pa.Array) -> list[int]:
        if not self._added_tokens:
            return []
        return pc.indices_nonzero(
            pc.match_substring_regex(texts, self._added_tokens)
        ).to_pylist()

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each of the distinct `pieces` as packed 32-bit integers, encoding cache misses."""
        positions = pc.index_in(self._known["piece"], pieces)
        hit_idx = positions.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(positions.is_valid())
        miss_idx = np.delete(np.arange(len(pieces)), hit_idx)
        misses = pieces.take(miss_idx)
        batches = [
            misses[start : start + _PIECES_PER_CALL]
            for start in range(0, len(misses), _PIECES_PER_CALL)
        ]
        encoded = pa.chunked_array(
            map(self._encode_each, batches), pa.binary()
        ).combine_chunks()
        if self._known.nbytes > _MAX_CACHE_BYTES:
            # Evict the newer half of the cache, since frequent pieces tend to be cached early.
            self._known = self._known[: len(self._known) // 2].combine_chunks()
        if len(misses):
            self._known = pa.concat_tables(
                [self._known, pa.table({"piece": misses, "ids": encoded})]
            )
        return pa.concat_arrays([*cached_ids.chunks, encoded]).take(
            np.argsort(np.concatenate([hit_idx, miss_idx]))
        )

    def _encode_each(self, pieces: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            pieces.cast(pa.string()).to_pylist(), add_special_tokens=False
        )
        encoded = [encoding.ids for encoding in encodings]
        ids = np.fromiter(chain.from_iterable(encoded), "<u4")
        return split_at_offsets(
            ids.view(np.uint8),
            4 * lengths_to_offsets(np.fromiter(map(len, encoded), np.int64)),
        ).cast(pa.binary())


def _splits_at_words(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["normalizer"]
    )
    return pre_tokenizer.get("type") == "ByteLevel" and is_supported


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe split points.

    The byte-level regex always splits before these bytes, and splits the preceding text as if the input ended there.
    """
    is_alphanumeric = _IS_ALPHANUMERIC.take(data)
    is_visible = _STARTS_VISIBLE_CHAR.take(data)
    is_ascii = data < 0x80
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = is_alphanumeric[:-1] & is_ascii[1:] & ~is_alphanumeric[1:]
    is_boundary[:-1] |= (data[:-1] == ord(" ")) & is_visible[1:]
    is_boundary[2:] |= (
        is_visible[:-2] & is_ascii[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
    )
    return is_boundary
