"""Top-k document retrieval within one shard, using best-first search over intervals of document ids.

A sparse table returns the maximum impact in any range of a posting list in constant time (Bender and Farach-Colton,
2000). The sum of these maxima over the query's lists is an upper bound on the score of any document in an interval.
The interval with the highest bound is split at its maximum-impact document, which is scored, and new bounds are
computed for the two subintervals. The search ends when no remaining interval can improve the current top k.
"""

from __future__ import annotations

import numpy as np

DOC_BITS = 16

_DOC_MASK = (1 << DOC_BITS) - 1
# Impact ties are broken by the document id times this odd multiplier, so a run of duplicates is split near its middle.
_HASH_MULTIPLIER = 40_503
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << DOC_BITS)
# Minimum number of top intervals to split per step, so that each step is a few vectorized operations.
_SPLITS_PER_STEP = 32


class SparseTable:
    """Answers range maximum queries over ranges of up to ``longest`` values. Level n stores, for each index, the
    offset of the maximum among the 2 ** n values starting there."""

    def __init__(self, values: np.ndarray, longest: int):
        self._values = maxima = values
        self._ahead = np.zeros((max(1, longest.bit_length()), len(values)), np.uint16)
        for level in range(1, len(self._ahead)):
            half = 1 << (level - 1)
            prev_offsets = self._ahead[level - 1, : len(maxima)]
            left, right = maxima[:-half], maxima[half:]
            self._ahead[level, : len(left)] = np.where(
                right > left, prev_offsets[half:] + half, prev_offsets[:-half]
            )
            maxima = np.maximum(left, right)

    def maxima(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the maximum of each range, using two power-of-two spans that cover it. Ranges must be non-empty."""
        levels = np.frexp(stops - starts)[1] - 1
        left, right = (
            self._values[idx + self._ahead[levels, idx]]
            for idx in (starts, stops - (1 << levels))
        )
        return np.maximum(left, right)


class PostingLists:
    """Concatenated posting lists of ascending ``doc_ids`` and their ``impacts``, delimited by ``offsets``."""

    def __init__(self, doc_ids: np.ndarray, impacts: np.ndarray, offsets: np.ndarray):
        doc_ids = doc_ids.astype(np.int64)
        sizes = np.diff(offsets)
        self._impacts = impacts
        self._bounds = offsets
        self._doc_count = int(doc_ids.max(initial=0)) + 1
        # Pack the list id and document id into one ascending key, and append a sentinel that never matches.
        self._keys = np.append(
            np.repeat(np.arange(len(sizes)) << DOC_BITS, sizes) | doc_ids,
            len(sizes) << DOC_BITS,
        )
        self._table = SparseTable(
            impacts << DOC_BITS | (doc_ids * _HASH_MULTIPLIER & _DOC_MASK),
            int(sizes.max(initial=0)),
        )
        self.documents_scored = 0

    def best(self, list_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``k`` documents with the highest positive impact sums over the given lists, and their scores.

        Ties are broken by the smaller document id.
        """
        # An interval is keyed by its first document id and stored as one (interval id, start, stop) range per list.
        upper_bounds, max_impact_keys, scores = np.zeros(
            (3, self._doc_count + 1), np.int64
        )
        ranges = np.stack(
            [
                np.zeros_like(list_ids),
                self._bounds[list_ids],
                self._bounds[list_ids + 1],
            ]
        )
        frontier = ranges[:, :0]
        top_docs = list_ids[:0]
        threshold_score = 0
        threshold_doc = 0
        while True:
            interval_ids, starts, stops = ranges = ranges.compress(
                ranges[1] < ranges[2], axis=1
            )
            maxima = self._table.maxima(starts, stops)
            np.add.at(upper_bounds, interval_ids, maxima >> DOC_BITS)
            np.maximum.at(max_impact_keys, interval_ids, maxima)

            frontier = np.hstack([frontier, ranges])
            frontier = frontier.compress(
                upper_bounds[frontier[0]] + (frontier[0] < threshold_doc)
                > threshold_score,
                axis=1,
            )
            if not frontier.size:
                return top_docs, scores[top_docs]
            should_split = _top_k_mask(
                upper_bounds[frontier[0]], _SPLITS_PER_STEP * len(list_ids)
            )
            (interval_ids, starts, stops), frontier = frontier.compress(
                should_split, axis=1
            ), frontier.compress(~should_split, axis=1)
            pivot_docs = (
                max_impact_keys[interval_ids] & _DOC_MASK
            ) * _HASH_MULTIPLIER_INVERSE & _DOC_MASK
            upper_bounds[interval_ids] = max_impact_keys[interval_ids] = 0

            search_keys = self._keys[starts] & ~_DOC_MASK | pivot_docs
            positions = np.searchsorted(self._keys, search_keys)
            is_match = self._keys[positions] == search_keys
            np.add.at(scores, pivot_docs[is_match], self._impacts[positions[is_match]])
            ranges = np.hstack(
                [
                    [interval_ids, starts, positions],
                    [pivot_docs + 1, positions + is_match, stops],
                ]
            )

            candidates = np.union1d(top_docs, pivot_docs[is_match])
            self.documents_scored += len(candidates) - len(top_docs)
            top_docs = candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
            if len(top_docs) == k:
                threshold_score = scores[top_docs[-1]]
                threshold_doc = top_docs[-1]


def _top_k_mask(values: np.ndarray, k: int) -> np.ndarray:
    """Return a boolean mask of the ``k`` largest values, including ties."""
    kth = max(0, len(values) - k)
    return values >= np.partition(values, kth)[kth]
