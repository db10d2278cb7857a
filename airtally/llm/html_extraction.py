"""Extract the main text of web pages using a minimum cut.

A logistic classifier scores each block of a page with its log-odds of being content. The log-odds become the capacity
of the block's edge to the source or sink. Adjacent blocks and DOM siblings are connected by smoothness edges that
penalize giving them different labels. Solving for maximum flow then separates content from boilerplate, so a short
line in an article is kept while a full sentence among menus is dropped. Pages are processed independently, so
extraction needs no shuffle.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, pairwise
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from airtally.llm.corpus import end_phase, sanitize_text
from airtally.llm.html_blocks import (
    ARTICLE,
    MAIN,
    UNMARKED,
    Block,
    Element,
    split_blocks,
)
from airtally.llm.min_cut import find_source_side
from airtally.llm.workers import map_texts

# Default classifier weights, in `_compute_features` order: intercept, log word count, link density, ends with sentence
# punctuation, is body text, is a heading, and is inside the main container (the subtree that holds most of the page's
# text).
PRIOR_WEIGHTS = (-6.3, 1.0, -4.0, 0.5, 2.3, 3.0, 4.5)
MAX_TRAINING_PAGES = 1000
MAX_TRAINING_BLOCKS = 20_000

# All values are log-odds. Markup outweighs the text features, which decide when the markup gives no signal.
_MAX_TEXT_EVIDENCE = 3.0
_CONTENT_LOG_ODDS = {ARTICLE: 6.0, MAIN: 2.5, UNMARKED: 0.0}
_BOILERPLATE_LOG_ODDS = -12.0
_OUTSIDE_CONTENT_LOG_ODDS = -4.0
_LINK_ONLY_LOG_ODDS = -7.0
_SMOOTHNESS_WEIGHT = 1.0

# Marked content below this fraction of the page's text is treated as a teaser, so blocks outside it are not penalized.
_MIN_MARKED_SHARE = 0.15
_MAIN_CONTAINER_SHARE = 0.5

_PRIOR_STRENGTH = 0.05
_MAX_ANCESTOR_LEVELS = 3
_CAPACITY_SCALE = 100


def learn_weights(
    pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_blocks: int = MAX_TRAINING_BLOCKS,
) -> tuple[float, ...]:
    """Fit the classifier on `pages`, using markup such as `article` and `nav` as weak labels.

    Trains on at most `max_blocks` blocks from at most `max_pages` distinct pages, both sampled by hash. Returns
    `PRIOR_WEIGHTS` unless the sample contains both classes.
    """
    texts = pages.select(sanitize_text("html").alias("text")).withColumn(
        "lot", xxhash64("text")
    )
    sampled_hashes = end_phase(
        texts.select("lot").distinct().orderBy("lot").limit(max_pages)
    )
    sampled_pages = (
        texts.join(broadcast(sampled_hashes), "lot", "left_semi")
        .select("text")
        .distinct()
    )
    blocks = map_texts(
        sampled_pages,
        _extract_labeled_blocks,
        "features array<double>, content boolean",
    )
    examples = (
        blocks.orderBy(xxhash64("features", "content"), "features", "content")
        .limit(max_blocks)
        .toArrow()
    )
    labels = examples["content"].to_numpy()
    if labels.all() or not labels.any():
        return PRIOR_WEIGHTS
    return _fit_logistic_regression(np.array(examples["features"].to_pylist()), labels)


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] = PRIOR_WEIGHTS
) -> DataFrame:
    """Return `page_id`, `url` and `text` for each page, where `text` is the space-joined content blocks of `html`.

    Null, empty and boilerplate-only pages produce an empty string. Each row is processed independently and in full,
    even if its id or url is null or duplicated. Other columns are ignored, and empty input returns no rows. A block
    with the same cost under both labels is classified as boilerplate.
    """
    input_df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        sanitize_text("html").alias("text"),
    )
    return map_texts(
        input_df,
        partial(_extract_batch, tuple(weights)),
        "page_id long, url string, text string",
    )


def extract_page_text(page: str, weights: Sequence[float] = PRIOR_WEIGHTS) -> str:
    """Extract the main text of a single page."""
    blocks = split_blocks(page)
    content_indices = find_source_side(
        _compute_terminal_capacities(blocks, weights), _build_smoothness_edges(blocks)
    )
    return " ".join(blocks[index].text for index in sorted(content_indices))


def _extract_batch(
    weights: Sequence[float], batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    texts = pa.array(
        [extract_page_text(page, weights) for page in batch["text"].to_pylist()],
        pa.string(),
    )
    yield pa.record_batch(
        {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
    )


def _extract_labeled_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for page in batch["text"].to_pylist():
        blocks = split_blocks(page)
        label_by_log_odds = {
            _CONTENT_LOG_ODDS[ARTICLE]: True,
            _BOILERPLATE_LOG_ODDS: False,
        }
        examples = [
            {"features": features, "content": label_by_log_odds[log_odds]}
            for features, log_odds in zip(
                _compute_features(blocks), _compute_markup_log_odds(blocks)
            )
            if log_odds in label_by_log_odds
        ]
        if examples:
            yield pa.RecordBatch.from_pylist(examples)


def _compute_features(blocks: Sequence[Block]) -> list[tuple[float, ...]]:
    main_indices = _find_main_container_blocks(blocks)
    return [
        (
            1.0,
            math.log(block.text.count(" ") + 1),
            block.link_share,
            float(block.text.endswith((".", "!", "?", "。"))),
            float(block.element.tag in ("p", "pre", "blockquote", "li", "dd", "td")),
            float(
                block.element.tag in ("h1", "h2", "h3", "h4", "h5", "h6", "dt", "th")
            ),
            float(index in main_indices),
        )
        for index, block in enumerate(blocks)
    ]


def _find_main_container_blocks(blocks: Sequence[Block]) -> range:
    """Return the block indices of the innermost element containing multiple blocks and most of the non-link text."""
    offsets = [
        0,
        *accumulate(
            0 if block.element.boilerplate else _non_link_length(block)
            for block in blocks
        ),
    ]
    element = (
        blocks[bisect_left(offsets, offsets[-1] / 2, 1) - 1].element if blocks else None
    )
    while element:
        span = range(len(blocks))[element.first_block : element.stop_block]
        if (
            len(span) > 1
            and offsets[span.stop] - offsets[span.start]
            > _MAIN_CONTAINER_SHARE * offsets[-1]
        ):
            return span
        element = element.parent
    return range(len(blocks))


def _compute_markup_log_odds(blocks: Sequence[Block]) -> list[float]:
    """Return each block's log-odds of being content, based on markup alone."""
    # Ancestors of the article title are page wrappers (e.g. a form around the whole page), so their boilerplate
    # markers only set the baseline.
    titles = [
        block.element
        for block in blocks
        if block.element.tag == "h1" and block.element.content == ARTICLE
    ]
    baseline_depth = min((title.boilerplate for title in titles), default=0)
    lengths = dict.fromkeys(_CONTENT_LOG_ODDS, 0.0)
    for block in blocks:
        if block.element.boilerplate <= baseline_depth:
            lengths[block.element.content] += _non_link_length(block)
    cutoff = next(
        (
            level
            for level in lengths
            if lengths[level] > _MIN_MARKED_SHARE * sum(lengths.values())
        ),
        UNMARKED,
    )

    def get_log_odds(element: Element) -> float:
        if element.boilerplate > baseline_depth:
            return _BOILERPLATE_LOG_ODDS
        return (
            _CONTENT_LOG_ODDS[element.content]
            if element.content >= cutoff
            else _OUTSIDE_CONTENT_LOG_ODDS
        )

    return [get_log_odds(block.element) for block in blocks]


def _non_link_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression with L2 regularization towards the prior weights.

    A fixed upper bound on the Hessian guarantees that every step reduces the loss.
    """
    prior = weights = np.array(PRIOR_WEIGHTS)
    hessian_bound = features.T @ features / (
        4 * len(labels)
    ) + _PRIOR_STRENGTH * np.eye(len(prior))
    step = np.ones_like(prior)
    while np.abs(step).max() > 1e-8:
        errors = 1 / (1 + np.exp(-features @ weights)) - labels
        step = np.linalg.solve(
            hessian_bound,
            features.T @ errors / len(labels) + _PRIOR_STRENGTH * (weights - prior),
        )
        weights = weights - step
    return tuple(weights.round(4).tolist())


def _compute_terminal_capacities(
    blocks: Sequence[Block], weights: Sequence[float]
) -> list[int]:
    """Return each block's log-odds of being content, scaled to a signed integer capacity."""
    capacities = []
    for block, features, markup_score in zip(
        blocks, _compute_features(blocks), _compute_markup_log_odds(blocks)
    ):
        text_score = max(
            -_MAX_TEXT_EVIDENCE,
            min(sum(map(mul, weights, features)), _MAX_TEXT_EVIDENCE),
        )
        link_only = block.link_share > 0.9 and block.element.tag != "h1"
        capacities.append(
            round(
                _CAPACITY_SCALE
                * (markup_score + (_LINK_ONLY_LOG_ODDS if link_only else text_score))
            )
        )
    return capacities


def _build_smoothness_edges(blocks: Sequence[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield edges between adjacent blocks, weighted by inverse tree distance, and between non-adjacent siblings."""
    max_capacity = round(_CAPACITY_SCALE * _SMOOTHNESS_WEIGHT)
    for index, (block, next_block) in enumerate(pairwise(blocks)):
        yield index, index + 1, max_capacity // _tree_distance(
            block.element, next_block.element
        )
    last_index_by_parent: dict[Element | None, int] = {}
    for index, block in enumerate(blocks):
        sibling_index = last_index_by_parent.get(block.element.parent, index)
        if sibling_index < index - 1:
            yield sibling_index, index, max_capacity
        last_index_by_parent[block.element.parent] = index


def _tree_distance(left: Element, right: Element) -> int:
    """Return the number of levels up to a common ancestor: 1 for siblings, capped at `_MAX_ANCESTOR_LEVELS + 1`."""
    visited = {left, right}
    for levels in range(1, _MAX_ANCESTOR_LEVELS + 1):
        left = left.parent or left
        right = right.parent or right
        if left is right or left in visited or right in visited:
            return levels
        visited |= {left, right}
    return _MAX_ANCESTOR_LEVELS + 1
