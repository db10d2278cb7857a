"""Array-based tokenization of a batch of texts. A word is a run of characters other than ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from airtally.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, owners, mix64
from airtally.llm.workers import split_at_offsets, flatten_texts


@dataclass(frozen=True)
class Words:
    """Word offsets and hashes for a batch of texts.

    Text `t` is `data[text_bounds[t]:text_bounds[t + 1]]` and contains the words `bounds[t]:bounds[t + 1]`.
    Word `w` is `data[starts[w]:ends[w]]` and belongs to text `owners[w]`. Its 64-bit hash is stable across batches.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_bounds = flatten_texts(texts)
        is_word_byte = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        mid_word = np.zeros(len(data) + 1, bool)
        mid_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        mid_word[text_bounds] = False
        starts = np.flatnonzero(is_word_byte & ~mid_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~mid_word[1:]) + 1
        encoded = split_at_offsets(
            data[is_word_byte], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )
        bounds = np.searchsorted(starts, text_bounds)
        return cls(
            data,
            text_bounds,
            bounds,
            starts,
            ends,
            owners(bounds),
            vocab_hashes[encoded.indices.to_numpy()],
        )

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return self.bounds[1:][self.owners] - np.arange(len(self.hashes))

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the n-gram of `width` words starting at each word, truncated at the end of its text."""
        remaining = self.remaining()
        ngram_hashes = self.hashes.copy()
        for step in range(1, width):
            ngram_hashes *= GOLDEN_GAMMA
            np.add(
                ngram_hashes[:-step],
                self.hashes[step:],
                out=ngram_hashes[:-step],
                where=remaining[:-step] > step,
            )
        return mix64(ngram_hashes)
