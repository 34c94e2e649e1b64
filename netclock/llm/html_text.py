"""Main text extraction for web pages, using a decision tree to classify text blocks as content or boilerplate.

Blocks inside menu, header, footer, sidebar and form elements are always boilerplate, but they still contribute to the
neighbour features of the blocks that the tree classifies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netclock.llm.batches import (
    sizes_to_offsets,
    distribute_package,
    with_arrow_columns,
)
from netclock.llm.expressions import column, text_of
from netclock.llm.html_blocks import parse_page
from netclock.llm.html_features import FEATURE_NAMES, extract_block_features

_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class SplitNode:
    """An internal node of a decision tree. Leaves are plain booleans that indicate whether a block is content."""

    feature: str
    threshold: float
    at_most: DecisionTree
    above: DecisionTree


DecisionTree = SplitNode | bool


def label_blocks(
    pages: DataFrame, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """Build training rows from pages with known main text: each candidate block's ``features`` and an ``is_content``
    label, which is true if the block matches a line of that text. Pages with null text are skipped.
    """
    distribute_package(pages.sparkSession)

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for html, text in zip(batch["html"].to_pylist(), batch["text"].to_pylist()):
                (blocks, features), content_lines = _extract_candidate_blocks(
                    html
                ), set(text.split("\n"))
                if labels := [block in content_lines for block in blocks]:
                    yield pa.record_batch(
                        {"features": features.tolist(), "is_content": labels}
                    )

    labelled_pages = pages.filter(column(text_col).isNotNull())
    input_df = labelled_pages.select(
        text_of(html_col).alias("html"), text_of(text_col).alias("text")
    )
    return input_df.mapInArrow(
        label_batches, "features array<double>, is_content boolean"
    )


def train_block_tree(
    blocks: DataFrame, max_depth: int = 12, min_gain: int = 2, max_blocks: int = 100_000
) -> DecisionTree:
    """Train a decision tree by information gain on up to ``max_blocks`` rows from ``label_blocks``, sampled by hash.

    A subtree is pruned unless it removes at least ``min_gain`` misclassifications per split. Ties between splits go
    to the feature listed first in ``FEATURE_NAMES``. A leaf with evenly divided labels predicts content, so a tree
    trained on empty input keeps every block.
    """
    table = (
        blocks.orderBy(F.xxhash64("features", "is_content")).limit(max_blocks).toArrow()
    )
    features = np.array(table["features"].to_pylist(), float).reshape(
        -1, len(FEATURE_NAMES)
    )
    return _grow_tree(features, table["is_content"].to_numpy(), max_depth, min_gain)[0]


def extract_main_text(
    pages: DataFrame, tree: DecisionTree, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column containing the blocks classified as content, one per line, in document order.

    Pages that are null, empty or have no content get an empty string. Each page is parsed independently and in full,
    however long, malformed or deeply nested, and pages are not deduplicated. Empty input produces empty output. An
    existing ``text`` column is replaced.
    """

    def extract_batch(htmls: pa.Array) -> dict:
        blocks, features = zip(*map(_extract_candidate_blocks, htmls.to_pylist()))
        predictions = np.split(
            classify_blocks(tree, np.concatenate(features)),
            sizes_to_offsets(list(map(len, blocks)))[1:-1],
        )
        return {
            "text": [
                "\n".join(compress(page_blocks, is_content))
                for page_blocks, is_content in zip(blocks, predictions)
            ]
        }

    output_schema = pa.schema([("text", pa.string())])
    return with_arrow_columns(
        pages, extract_batch, output_schema, text_of(html_col), slice_bytes=_SLICE_BYTES
    )


def classify_blocks(tree: DecisionTree, features: np.ndarray) -> np.ndarray:
    """Predict whether each row of a feature matrix from ``extract_block_features`` is content."""
    if not isinstance(tree, SplitNode):
        return np.full(len(features), tree)
    is_above = features[:, FEATURE_NAMES.index(tree.feature)] > tree.threshold
    predictions = np.empty(len(features), bool)
    predictions[is_above] = classify_blocks(tree.above, features[is_above])
    predictions[~is_above] = classify_blocks(tree.at_most, features[~is_above])
    return predictions


def _extract_candidate_blocks(html: str) -> tuple[list[str], np.ndarray]:
    """Return the text and features of a page's blocks, excluding those inside boilerplate elements."""
    page = parse_page(html)
    is_candidate = ~np.array(page.is_furniture, bool)
    return [
        block.text for block in compress(page.blocks, is_candidate)
    ], extract_block_features(page)[is_candidate]


def _grow_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_gain: int
) -> tuple[DecisionTree, int]:
    """Return a pruned tree and its cost: the number of misclassified blocks plus ``min_gain`` per split."""
    majority_label = bool(2 * labels.sum() >= len(labels))
    num_errors = int((labels != majority_label).sum())
    if not max_depth or num_errors < max(1, min_gain):
        return majority_label, num_errors
    splits = [_find_best_split(values, labels) for values in features.T]
    best_feature = min(range(len(splits)), key=lambda i: splits[i][0])
    entropy, threshold = splits[best_feature]
    if entropy == np.inf:
        return majority_label, num_errors
    is_above = features[:, best_feature] > threshold
    subtrees, costs = zip(
        *[
            _grow_tree(features[mask], labels[mask], max_depth - 1, min_gain)
            for mask in (~is_above, is_above)
        ]
    )
    cost = sum(costs) + min_gain
    return (
        (SplitNode(FEATURE_NAMES[best_feature], threshold, *subtrees), cost)
        if cost <= num_errors
        else (majority_label, num_errors)
    )


def _find_best_split(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the lowest entropy achievable by splitting on ``values``, and the threshold that achieves it."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return np.inf, 0.0
    total_below = np.cumsum(np.bincount(inverse))[:-1]
    content_below = np.cumsum(np.bincount(inverse, labels))[:-1]
    total_above = len(labels) - total_below
    content_above = labels.sum() - content_below
    entropy = _bits(content_below, total_below) + _bits(content_above, total_above)
    best_idx = entropy.argmin()
    return round(float(entropy[best_idx]), 9), float(
        unique_values[best_idx : best_idx + 2].mean()
    )


def _bits(num_content: np.ndarray, num_blocks: np.ndarray) -> np.ndarray:
    """Return the binary entropy of the content labels in bits, weighted by the number of blocks."""
    return sum(
        count * np.log2(num_blocks / np.maximum(count, 1))
        for count in (num_content, num_blocks - num_content)
    )
