"""MinHash LSH forest (Bawa, Condie and Ganesan, 2005) with exact verification of candidate pairs.

In each tree, a set is labeled with eight one-byte MinHash values. The sorted labels form a prefix trie whose nodes are
contiguous runs. Two sets with Jaccard similarity `s` share a node at depth `d` with probability at least `s ** d`.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from airtally.llm.arrays import owners, run_start_mask, find_runs, mix64

DEPTH = 8

_WORDS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class LSHForest:
    """A forest of `trees` tries in which sets with similarity `threshold` collide with probability >= `recall`."""

    threshold: float = 0.8
    recall: float = 0.999_999
    trees: int = 48
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.recall_at(1) < self.recall:
            raise ValueError(
                f"{self.trees} trees can't reach recall {self.recall} at similarity {self.threshold}"
            )

    def recall_at(self, depth: int) -> float:
        """Return the minimum probability that two similar sets share a prefix of length `depth` in some tree."""
        return 1 - (1 - self.threshold**depth) ** self.trees

    @property
    def shortest_prefix(self) -> int:
        """The greatest depth that meets the target recall. Shorter prefixes never need to be searched."""
        return next(
            depth
            for depth in range(DEPTH, 0, -1)
            if self.recall_at(depth) >= self.recall
        )

    def labels(self, members: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute a row of labels, one per tree, for each non-empty set delimited by `offsets` in `members`."""
        seeds = np.arange(1, self.trees * DEPTH + 1, dtype=np.uint64) + np.uint64(
            self.seed << 32
        )
        multipliers = mix64(seeds).astype(np.uint32) | 1
        members = members.astype(np.uint32) | 1
        minhashes = np.empty((len(multipliers), len(offsets) - 1), np.uint32)
        permuted = np.empty_like(members)
        for row, multiplier in zip(minhashes, multipliers):
            np.minimum.reduceat(
                np.multiply(members, multiplier, out=permuted), offsets[:-1], out=row
            )
        return np.ascontiguousarray(
            mix64(minhashes.astype(np.uint64)).astype(np.uint8).T
        ).view(np.int64)

    def candidates(
        self, labels: np.ndarray, pair_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each pair of `labels` rows that collides in a trie once, restricted to the square matrix `pair_mask`.

        The search starts at the leaves and shortens the matched prefix in all trees together. It stops at the target
        recall, or earlier if no pairs remain.
        """
        order = np.argsort(labels.T, axis=1)
        tries = np.take_along_axis(labels.T, order, axis=1)
        node_ids = np.empty(order.shape, np.int32)
        for depth in range(DEPTH, self.shortest_prefix - 1, -1):
            prefixes = tries >> 8 * (DEPTH - depth)
            np.put_along_axis(
                node_ids,
                order,
                np.cumsum(np.diff(prefixes, prepend=prefixes[:, :1]) != 0, axis=1),
                axis=1,
            )
            collisions = np.zeros_like(pair_mask)
            for tree in node_ids:
                collisions |= tree[:, None] == tree
            yield np.nonzero(collisions & pair_mask)
            pair_mask = pair_mask & ~collisions
            if not pair_mask.any():
                return


def deduplicate_members(
    members: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate each set delimited by `offsets`, returning the sorted `members` and their set indices."""
    order = np.argsort(members, kind="stable")
    members = members[order]
    set_indices = owners(offsets)[order]
    is_first = run_start_mask(members, set_indices)
    return members[is_first], set_indices[is_first]


class BitsetMatrix:
    """A bit matrix with one row per set and one column per member that occurs in multiple sets."""

    def __init__(self, members: np.ndarray, offsets: np.ndarray):
        members, rows = deduplicate_members(members, offsets)
        self._sizes = np.bincount(rows, minlength=len(offsets) - 1)
        _, counts = find_runs(members)
        is_shared = counts > 1
        rows = rows[np.repeat(is_shared, counts)]
        columns = np.repeat(np.arange(is_shared.sum()), counts[is_shared])
        self._bits = np.zeros((len(self._sizes), is_shared.sum() // 64 + 1), np.uint64)
        np.bitwise_or.at(
            self._bits,
            (rows, columns // 64),
            np.uint64(1) << (columns % 64).astype(np.uint64),
        )

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the exact Jaccard similarity of each pair of sets."""
        intersection = np.empty(len(left), np.int64)
        batch_size = max(_WORDS_PER_BATCH // self._bits.shape[1], 1)
        for start in range(0, len(left), batch_size):
            batch = slice(start, start + batch_size)
            intersection[batch] = np.bitwise_count(
                self._bits[left[batch]] & self._bits[right[batch]]
            ).sum(axis=1)
        return intersection / (self._sizes[left] + self._sizes[right] - intersection)
