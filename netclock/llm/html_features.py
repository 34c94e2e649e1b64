"""Shallow text features for boilerplate detection: the word count and link density of a block and its neighbours
(Kohlschütter, Fankhauser and Nejdl, 2010), and the type of its enclosing element."""

from __future__ import annotations

from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import accumulate

import numpy as np

from netclock.llm.html_blocks import CONTAINER_TAGS, HEADING_TAGS, ParsedPage

FEATURE_NAMES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    # Non-link word counts of the block's sibling group and of its same-tag siblings, relative to the page maximum.
    "sibling_words",
    "peer_words",
    # 1 to 6 for headings, 7 for any other text.
    "heading_level",
    "is_bare",
    "in_article",
    "after_article",
)


def extract_block_features(page: ParsedPage) -> np.ndarray:
    """Return a matrix with one row per block and columns in ``FEATURE_NAMES`` order. Missing neighbours count as 0."""
    stats = np.array(
        [(0, 0), *[(block.words, block.link_density) for block in page.blocks], (0, 0)],
        float,
    )
    contexts = [block.place for block in page.blocks]
    is_candidate = ~np.array(page.is_furniture, bool)
    non_link_words = (stats[1:-1, 0] * (1 - stats[1:-1, 1]) * is_candidate).tolist()
    peer_keys = [(group, ctx.tag) for group, ctx in zip(page.groups, contexts)]
    article_seen = accumulate(
        (ctx.in_article and not ctx.in_furniture for ctx in contexts), max
    )
    element_features = [
        (
            (
                HEADING_TAGS.index(ctx.tag) + 1
                if ctx.tag in HEADING_TAGS
                else len(HEADING_TAGS) + 1
            ),
            ctx.tag in CONTAINER_TAGS,
            ctx.in_article or (ctx.in_main and not seen),
            seen and not ctx.in_article,
        )
        for ctx, seen in zip(contexts, article_seen)
    ]
    text_features = [
        stats[1:-1],
        stats[:-2],
        stats[2:],
        _group_word_ratios(page.groups, non_link_words),
        _group_word_ratios(peer_keys, non_link_words),
    ]
    return np.column_stack(
        [*text_features, np.array(element_features, float).reshape(-1, 4)]
    )


def _group_word_ratios(
    group_keys: Sequence[Hashable], word_counts: Sequence[float]
) -> np.ndarray:
    """For each block, return its group's total word count as a fraction of the largest group total."""
    totals = Counter()
    for key, count in zip(group_keys, word_counts):
        totals[key] += count
    return np.array([totals[key] for key in group_keys], float) / max(
        [1, *totals.values()]
    )
