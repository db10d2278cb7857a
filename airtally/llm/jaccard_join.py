"""Self-join a corpus on the Jaccard similarity of word shingles.

1. Compute LSH forest labels for each document. Exact duplicates (same word sequence) are represented by the one with
   the smallest id, their `original`.
2. Documents are candidates if they share a trie node at the minimum depth the target recall can require. Each is
   assigned to one block of bounded size, together with its likely matches.
3. Two blocks that share a node form a tile. The tile's task traverses the tries bottom-up, verifies the candidate
   pairs, and returns one row per document: its link count and the smallest id it is connected to. Pairs are never
   emitted from the task.
4. The connected components of those rows are the near-duplicate classes.

A group that spans many blocks would need a quadratic number of tiles. Its documents are therefore first compared with
a consensus shingle set, which proves most of them mutually similar without pairwise comparison. Such a set is marked
as `connected` and is then compared only with documents outside it.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    shiftright,
    when,
    xxhash64,
)

from airtally.llm.arrays import find_runs
from airtally.llm.corpus import end_phase, select_id_and_text, deduplicate_by_doc_id
from airtally.llm.lsh_forest import DEPTH, LSHForest, BitsetMatrix, deduplicate_members
from airtally.llm.words import Words
from airtally.llm.workers import map_texts
from airtally.operators.graphs import connected_components
from airtally.operators.joins import lookup, shuffle_lookup, stack


@dataclass(frozen=True)
class JaccardJoin:
    """Links two documents if the Jaccard similarity of their shingle sets is at least `forest.threshold`.

    A shingle is `shingle_words` consecutive words, split on ASCII whitespace, lowercased and hashed to 64 bits. A
    shorter text forms a single shingle. Null texts and texts without words have no links. Every link is verified. The
    false negative rate is at most `1 - forest.recall` at the threshold, and far lower for more similar pairs.
    `block_docs` and `block_shingles` control task size and don't affect the result.

    Ids are handled as in `deduplicate_by_doc_id`, and empty input returns no rows.
    """

    forest: LSHForest = LSHForest()
    shingle_words: int = 5
    block_docs: int = 1024
    block_shingles: int = 500_000

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each document's `doc_id`, `class_id` (the smallest id in its component) and `n_links`.

        `n_links` includes exact duplicates. Duplicates and close variants of one text take linear time. Only n
        documents whose similarities are all near the threshold need n ** 2 comparisons, distributed across tiles.
        """
        canonical_map, links = self._links(
            deduplicate_by_doc_id(docs), self._close_to_consensus
        )
        link_counts = links.groupBy(col("doc_id").alias("original")).agg(
            F.sum("n_links").alias("n_links")
        )
        clustered = lookup(
            _with_class_ids(canonical_map, links), end_phase(link_counts), ["original"]
        )
        return clustered.selectExpr(
            "doc_id", "class_id", "n_copies - 1 + zeroifnull(n_links) AS n_links"
        )

    def keep_one_per_class(self, docs: DataFrame) -> DataFrame:
        """Deduplicate `docs`, keeping the document with the smallest id in each class, with all columns unchanged.

        Link counts aren't needed here, so even near-threshold documents are no longer compared once connected.
        """
        docs = deduplicate_by_doc_id(docs)
        canonical_map, links = self._links(
            docs, self._close_to_consensus, self._linked_through_first_block
        )
        duplicate_ids = end_phase(
            _with_class_ids(canonical_map, links)
            .filter("doc_id <> class_id")
            .select("doc_id")
        )
        return docs.join(
            duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
        )

    def _links(
        self,
        docs: DataFrame,
        *pruning_steps: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> tuple[DataFrame, DataFrame]:
        """Return the mapping from each document to its `original`, and the link rows for those originals.

        A link row holds a partial `n_links` count and a `leader` that the original is connected to. Each of the
        `pruning_steps` produces such rows for connected sets within the large groups.
        """
        canonical_map, nodes, members = self._index(select_id_and_text(docs))
        texts = members.select("doc_id", "text")
        members = self._into_blocks(members.drop("text"))
        resolved = []
        for step in pruning_steps:
            large_group_members = members.filter("parts > 1 AND NOT connected")
            if not large_group_members.isEmpty():
                resolved.append(end_phase(step(texts, large_group_members)))
                members = self._regroup(members, resolved[-1])
        return canonical_map, stack(
            [
                *resolved,
                self._verify(texts, members, _find_candidate_blocks(nodes, members)),
            ]
        )

    def _index(self, texts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return each document's `original`, the trie nodes shared by originals, and those originals with a `group`."""
        schema = "doc_id long, digest binary, n_shingles long, labels array<long>"
        sketches = end_phase(map_texts(texts, self._sketch, schema))
        dupes = sketches.dropna(subset="digest").groupBy("digest")
        dupes = dupes.agg(
            F.min("doc_id").alias("original"), count("*").alias("n_copies")
        ).filter("n_copies > 1")
        canonical_map = lookup(sketches, end_phase(dupes), ["digest"]).withColumns(
            {
                "original": coalesce("original", "doc_id"),
                "n_copies": coalesce("n_copies", lit(1)),
            }
        )
        canonical_map = end_phase(canonical_map.drop("digest"))
        originals = canonical_map.filter("doc_id = original AND n_shingles > 0").drop(
            "original"
        )

        shift = 8 * (DEPTH - self.forest.shortest_prefix)
        nodes = originals.select("doc_id", posexplode("labels").alias("tree", "label"))
        nodes = nodes.select(
            "doc_id", xxhash64("tree", shiftright("label", shift)).alias("node")
        )
        shared = (
            nodes.groupBy("node")
            .agg(F.min("doc_id").alias("least"), count("*").alias("size"))
            .filter("size > 1")
        )
        nodes = end_phase(
            shuffle_lookup(nodes, end_phase(shared.drop("size")), ["node"], "inner")
        )
        groups = nodes.groupBy("doc_id").agg(
            F.min("least").alias("group"), lit(False).alias("connected")
        )
        return (
            canonical_map,
            nodes,
            end_phase(originals.join(groups, "doc_id").join(texts, "doc_id")),
        )

    def _into_blocks(self, members: DataFrame) -> DataFrame:
        """Hash-partition each group into enough `parts` to keep blocks within the size limits."""
        n_parts = ceil(
            greatest(
                count("*") / self.block_docs, F.sum("n_shingles") / self.block_shingles
            )
        )
        part_counts = members.groupBy("group", "connected").agg(n_parts.alias("parts"))
        partitioned = lookup(members, part_counts, ["group", "connected"], "inner")
        partitioned = partitioned.withColumn("part", pmod(xxhash64("doc_id"), "parts"))
        return end_phase(
            partitioned.withColumn("block", xxhash64("group", "connected", "part"))
        )

    def _regroup(self, members: DataFrame, resolved: DataFrame) -> DataFrame:
        """Reassign the `resolved` documents to `connected` groups, one per leader."""
        regrouped = members.join(
            resolved.select("doc_id", "leader"), "doc_id", "left"
        ).withColumns(
            {
                "group": coalesce("leader", "group"),
                "connected": expr("connected OR leader IS NOT NULL"),
            }
        )
        return self._into_blocks(
            end_phase(regrouped.drop("leader", "parts", "part", "block"))
        )

    def _close_to_consensus(self, texts: DataFrame, members: DataFrame) -> DataFrame:
        """Find documents close enough to the consensus of their group's first block that they must form a clique."""
        docs = texts.join(
            members.select("doc_id", "group", "part", "parts", "n_copies"), "doc_id"
        )
        samples = docs.filter("part = 0").groupBy("group")
        pivots = samples.applyInArrow(
            lambda block: self._consensus(block),
            "group long, parts long, pivot array<long>",
        )
        pivots = end_phase(pivots).selectExpr(
            "group", "explode(sequence(0, parts - 1)) AS part", "pivot"
        )
        blocks = docs.groupBy("group", "part").cogroup(pivots.groupBy("group", "part"))
        schema = "doc_id long, group long, n_copies long"
        matches = end_phase(
            blocks.applyInArrow(
                lambda block, pivot: self._close_to(block, pivot), schema
            )
        )
        cliques = matches.groupBy("group").agg(
            F.min("doc_id").alias("leader"), F.sum("n_copies").alias("size")
        )
        return lookup(matches, cliques, ["group"]).selectExpr(
            "doc_id", "leader", "size - n_copies AS n_links"
        )

    def _linked_through_first_block(
        self, texts: DataFrame, members: DataFrame
    ) -> DataFrame:
        """Compare each group with its first block and return the components large enough to fill a block."""
        links = self._verify(texts, members, _pair_with_first_block(members))
        clustered = members.join(_find_components(links), "doc_id").withColumnRenamed(
            "component", "leader"
        )
        fills_block = (count("*") >= self.block_docs) | (
            F.sum("n_shingles") >= self.block_shingles
        )
        large_components = end_phase(
            clustered.groupBy("leader").agg(fills_block.alias("large")).filter("large")
        )
        return lookup(clustered, large_components, ["leader"], "left_semi").select(
            "doc_id", "leader"
        )

    def _verify(
        self, texts: DataFrame, members: DataFrame, candidate_blocks: DataFrame
    ) -> DataFrame:
        """Replicate each document to one tile per candidate block (`other`) and verify the pairs within each tile."""
        assignments = candidate_blocks.groupBy("doc_id").agg(
            collect_set("other").alias("others")
        )
        assignments = end_phase(
            members.select("doc_id", "block", "n_copies", "labels").join(
                assignments, "doc_id"
            )
        )
        replicated = (
            texts.join(assignments, "doc_id")
            .withColumn("other", explode("others"))
            .drop("others")
        )
        tiles = replicated.withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        schema = "doc_id long, leader long, n_links long"
        return end_phase(
            tiles.groupBy("low", "high").applyInArrow(
                lambda tile: self._join_tile(tile), schema
            )
        )

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of shingle hashes, including duplicates, and each text's offsets into it."""
        words = Words.of(pc.utf8_lower(texts))
        valid = (
            words.remaining()
            >= np.minimum(np.diff(words.bounds), self.shingle_words)[words.owners]
        )
        return words.window_hashes(self.shingle_words)[valid], np.searchsorted(
            np.flatnonzero(valid), words.bounds
        )

    def _sketch(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shingles, offsets = self._shingles(batch["text"])
        sizes = np.diff(offsets)
        labels = np.zeros((len(sizes), self.forest.trees), np.int64)
        labels[sizes > 0] = self.forest.labels(shingles, np.unique(offsets))
        digests = [
            xxhash.xxh3_128_digest(doc) if len(doc) else None
            for doc in np.split(shingles, offsets[1:-1])
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": pa.array(digests, pa.binary()),
                "n_shingles": sizes,
                "labels": pa.array(list(labels), pa.list_(pa.int64())),
            }
        )

    def _consensus(self, block: pa.Table) -> pa.Table:
        """Return one row whose `pivot` holds the shingles found in a majority of the documents in `block`."""
        shingles, _ = deduplicate_members(
            *self._shingles(block["text"].combine_chunks())
        )
        run_starts, doc_freqs = find_runs(shingles)
        pivot = shingles[run_starts[2 * doc_freqs > len(block)]].view(np.int64)
        return block.select(["group", "parts"])[:1].append_column(
            "pivot", pa.array([pivot], pa.list_(pa.int64()))
        )

    def _close_to(self, block: pa.Table, consensus: pa.Table) -> pa.Table:
        """Return the documents that would still meet the threshold if their difference from the pivot were doubled.

        The intersection of two sets contains at least the pivot minus what either lacks, and their union at most the
        pivot plus what either adds. Any two returned documents therefore meet the threshold. Returns no rows if the
        pivot is empty or missing.
        """
        pivot = consensus["pivot"].combine_chunks().flatten().to_numpy().view(np.uint64)
        shingles, rows = deduplicate_members(
            *self._shingles(block["text"].combine_chunks())
        )
        in_pivot = np.isin(shingles, pivot)
        n_shared, n_extra = (
            np.bincount(rows[mask], minlength=len(block))
            for mask in (in_pivot, ~in_pivot)
        )
        lower_bound = (2 * n_shared - len(pivot)) / (len(pivot) + 2 * n_extra)
        return block.select(["doc_id", "group", "n_copies"]).filter(
            lower_bound >= self.forest.threshold
        )

    def _join_tile(self, tile: pa.Table) -> pa.Table:
        """Return the tile-local `n_links` and component `leader` for each linked document in a tile."""
        tile = tile.sort_by("doc_id").combine_chunks().to_batches()[0]
        doc_ids, blocks, n_copies = (
            tile[name].to_numpy() for name in ("doc_id", "block", "n_copies")
        )
        labels = tile["labels"].flatten().to_numpy().reshape(len(tile), -1)
        shingle_sets = BitsetMatrix(*self._shingles(tile["text"]))
        pair_mask = np.triu(blocks[:, None] == tile["other"].to_numpy(), 1)
        left, right = np.concatenate(
            list(self.forest.candidates(labels, pair_mask)), axis=1
        )
        is_similar = shingle_sets.jaccard(left, right) >= self.forest.threshold
        left, right = left[is_similar], right[is_similar]
        n_links = np.bincount(left, n_copies[right], len(tile)) + np.bincount(
            right, n_copies[left], len(tile)
        )
        leaders = doc_ids[_label_components(len(tile), left, right)]
        return pa.table(
            {"doc_id": doc_ids, "leader": leaders, "n_links": n_links.astype(np.int64)}
        ).filter(n_links > 0)


def _find_candidate_blocks(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Pair each document with the blocks it shares a node with, excluding its own group if already `connected`."""
    member_nodes = nodes.join(
        members.select("doc_id", "group", "connected", "block"), "doc_id"
    )
    own_group = when(col("connected"), col("group"))
    blocks = member_nodes.groupBy("node", own_group.alias("known_group")).agg(
        collect_set("block").alias("blocks")
    )
    candidates = shuffle_lookup(member_nodes, end_phase(blocks), ["node"], "inner")
    return candidates.filter(
        coalesce(own_group != col("known_group"), lit(True))
    ).select("doc_id", explode("blocks").alias("other"))


def _pair_with_first_block(members: DataFrame) -> DataFrame:
    """Return the (`doc_id`, `other`) rows needed to compare each group's first block with all of the group's blocks."""
    pairs = members.withColumn(
        "partner", explode(expr("sequence(0L, IF(part = 0, parts - 1, 0L))"))
    )
    return pairs.select(
        "doc_id", xxhash64("group", "connected", "partner").alias("other")
    )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(
        links.selectExpr("doc_id AS a", "leader AS b")
    ).withColumnRenamed("node", "doc_id")


def _with_class_ids(docs: DataFrame, links: DataFrame) -> DataFrame:
    components = end_phase(
        _find_components(links).withColumnRenamed("doc_id", "original")
    )
    return lookup(docs, components, ["original"]).withColumn(
        "class_id", coalesce("component", "original")
    )


def _label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    parents = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        unmerged = parents[left] != parents[right]
        left = parents[left[unmerged]]
        right = parents[right[unmerged]]
    return parents
