"""Prefix-free parsing and the suffix sorting built on it (Boucher et al., "Prefix-Free Parsing for
Building Big BWTs", 2019).

A rolling hash marks some windows of a text as triggers. A phrase runs from one trigger to the end of the next, so no
phrase suffix that contains its closing trigger is a prefix of another. Two corpus suffixes can therefore be compared by
their phrase suffixes in the dictionary of distinct phrases, with ties broken by the parse suffixes that follow them.
Each phrase is sorted once, however often it occurs.

Two design choices allow distributed execution. First, a window is a trigger if its minimum rolling hash is at either
end (Edgar's closed syncmers). This bounds the phrase length, so every string of `match` bytes contains a full trigger.
Second, suffixes are sorted by their first `match` bytes only. Equal strings then share the same first trigger, so
suffixes can be partitioned by trigger and sorted independently.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from airtally.llm.arrays import GOLDEN_GAMMA, run_start_mask, find_runs, mix64

_SCAN_BYTES = 1 << 17


@dataclass(frozen=True)
class ParseResult:
    """Parsed phrases in order. `texts` holds each phrase's text index and `triggers` its closing trigger's offset.

    Bit `b` of `suffixes` is set if a full match can start within the phrase, `b` bytes before that trigger.
    """

    texts: np.ndarray
    triggers: np.ndarray
    suffixes: np.ndarray


@dataclass(frozen=True)
class PrefixFreeParser:
    """Parses texts and sorts their suffixes to find duplicate substrings of `match` bytes."""

    match: int

    def __post_init__(self) -> None:
        if self.match < 12:
            raise ValueError("Matches must be at least 12 bytes long")

    @property
    def reach(self) -> int:
        """The maximum distance between consecutive triggers."""
        return min(31, (self.match - 4) // 2)

    @property
    def width(self) -> int:
        """The trigger length in bytes."""
        return self.match - self.reach + 1

    @property
    def context(self) -> int:
        """The maximum phrase length plus the lookahead needed for comparisons."""
        return self.reach - 1 + self.match

    def parse(self, data: np.ndarray, offsets: np.ndarray) -> ParseResult:
        """Parse the texts delimited by `offsets` in `data` into phrases, dropping those where no match can start."""
        trigger_chunks = [
            start + self._triggers(data[start : start + _SCAN_BYTES + self.width - 1])
            for start in range(0, len(data) - self.width + 1, _SCAN_BYTES)
        ]
        triggers = np.concatenate([np.empty(0, np.int64), *trigger_chunks])
        text_ids = np.searchsorted(offsets, triggers, side="right") - 1
        end_bit = np.minimum(
            np.diff(triggers, prepend=-1), triggers - offsets[text_ids] + 1
        ).clip(max=self.reach)
        start_bit = (triggers + self.match - offsets[text_ids + 1]).clip(0, end_bit)
        suffix_masks = ((1 << end_bit) - (1 << start_bit)).astype(np.uint32)
        has_suffixes = suffix_masks > 0
        return ParseResult(
            text_ids[has_suffixes], triggers[has_suffixes], suffix_masks[has_suffixes]
        )

    def contexts(
        self, data: np.ndarray, triggers: np.ndarray, suffix_masks: np.ndarray
    ) -> np.ndarray:
        """Return a row of `context` bytes per phrase, aligned on the trigger and zeroed outside its matches."""
        lookback = self.reach - 1
        rows = sliding_window_view(np.pad(data, (lookback, self.match)), self.context)[
            triggers
        ]
        start, end = self.extent(suffix_masks)
        columns = np.arange(self.context, dtype=np.int32) - lookback
        return rows * ((columns >= start[:, None]) & (columns < end[:, None]))

    def extent(self, suffix_masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of the contiguous span covered by a phrase's matches, relative to its trigger."""
        high_bit = np.frexp(suffix_masks)[1] - 1
        low_bit = np.frexp(suffix_masks & -suffix_masks)[1] - 1
        return -high_bit, self.match - low_bit

    def repeated(
        self, contexts: np.ndarray, suffix_masks: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return bitmasks of the suffixes whose first `match` bytes also occur in a document with a smaller id."""
        duplicate_masks = np.zeros_like(suffix_masks)
        for bit, phrases, run_starts, run_lengths in self._corpus_order(
            contexts, suffix_masks
        ):
            min_doc_ids = np.repeat(
                np.minimum.reduceat(doc_ids[phrases], run_starts), run_lengths
            )
            duplicate_masks[phrases[doc_ids[phrases] > min_doc_ids]] |= bit
        return duplicate_masks

    def _triggers(self, data: np.ndarray) -> np.ndarray:
        ngram_size = self.width - self.reach
        ngrams = _uint64_windows(np.pad(data, (0, 8)))[
            : len(data) - ngram_size + 1
        ] << np.uint64(64 - 8 * min(ngram_size, 8))
        hashes = (mix64(ngrams + GOLDEN_GAMMA) >> np.uint64(32)).astype(np.uint32)
        window_min, window_size = hashes, 1
        while window_size <= self.reach:
            step = min(window_size, self.reach + 1 - window_size)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            window_size = window_size + step
        return np.flatnonzero(
            (hashes[: -self.reach] == window_min) | (hashes[self.reach :] == window_min)
        )

    def _corpus_order(
        self, contexts: np.ndarray, suffix_masks: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the suffix array in groups by phrase suffix length, which is the same for equal strings.

        Each group is its bit in `suffix_masks`, the phrase indices in suffix order, and the starts and lengths of the
        runs of equal matches.
        """
        lookback = self.reach - 1
        parse_order, lcp = _sort_rows(contexts[:, lookback:])
        suffix_masks = suffix_masks[parse_order]
        dictionary, entry_ids = _deduplicate_rows(
            contexts[parse_order, : lookback + self.width]
        )
        ranks = np.empty(len(dictionary), np.int64)
        ranks[entry_ids] = np.cumsum(lcp < self.width)
        dictionary_order = np.argsort(ranks)
        for offset in range(self.reach):
            if offset:
                dictionary_order, ranks = _induce_suffix_order(
                    dictionary[:, lookback - offset], dictionary_order, ranks
                )
            bit = np.uint32(1 << offset)
            indices = np.flatnonzero(suffix_masks & bit)
            # Use a stable sort so that parse order breaks ties in dictionary rank.
            indices = indices[np.argsort(ranks[entry_ids[indices]], kind="stable")]
            if len(indices):
                continuation_ranks = np.cumsum(lcp < self.match - offset)
                yield bit, parse_order[indices], *find_runs(
                    ranks[entry_ids[indices]], continuation_ranks[indices]
                )


def compute_fingerprints(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Compute a 64-bit hash of the `length` bytes at each offset in `starts`. `length` must be at least 8."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes = mix64(hashes ^ _uint64_windows(data)[starts + offset])
    return hashes


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    """View each sliding 8-byte window of `data` as a little-endian uint64."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def _sort_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lexicographic order of byte `rows` and the longest common prefix (LCP) array of the sorted rows."""
    width = rows.shape[1]
    rows = np.ascontiguousarray(rows)
    order = np.argsort(rows.view(f"S{width}").ravel())
    rows = rows.take(order, axis=0)
    mismatches = np.ones((len(rows), width + 1), bool)
    mismatches[1:, :width] = rows[1:] != rows[:-1]
    return order, mismatches.argmax(axis=1)


def _deduplicate_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct `rows` and each input row's index into them."""
    order, lcp = _sort_rows(rows)
    is_first = lcp < rows.shape[1]
    inverse = np.empty(len(rows), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return rows[order[is_first]], inverse


def _induce_suffix_order(
    prev_bytes: np.ndarray, order: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Given the `order` and `ranks` of some suffixes, induce their order and ranks after prepending `prev_bytes`."""
    order = order[np.argsort(prev_bytes[order], kind="stable")]
    new_ranks = np.empty_like(ranks)
    new_ranks[order] = np.cumsum(run_start_mask(prev_bytes[order], ranks[order]))
    return order, new_ranks
