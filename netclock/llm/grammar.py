"""Re-Pair compression of a token ID sequence into a straight-line grammar (Larsson and Moffat, 2000)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from netclock.llm.batches import sizes_to_offsets

# Odd multiplier that breaks ties between equally frequent pairs pseudo-randomly. If ties were broken by first
# occurrence, a long repeated passage would shrink by only one pair per pass.
_HASH_MULTIPLIER = 2_654_435_761


@dataclass(frozen=True)
class Grammar:
    """A straight-line grammar in which ``symbols`` below ``first_rule`` are terminals (token IDs). Nonterminal
    ``first_rule + n`` produces the symbol pair ``rules[n]`` and fully expands to ``lengths[n]`` token IDs.
    """

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def expand(
        self, symbols: np.ndarray, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Expand ``symbols`` and return the token IDs from ``start`` to ``stop`` (exclusive).

        The stored lengths give each symbol's output offset, so only rules that overlap the range are expanded.
        """
        offsets = sizes_to_offsets(self._lengths_of(symbols))
        stop = offsets[-1] if stop is None else min(stop, offsets[-1])
        is_partial = start > 0 or stop < offsets[-1]
        ids = np.empty(max(0, stop - start), "<u4")
        positions = offsets[:-1] - start
        while len(symbols) and len(ids):
            if is_partial:
                in_range = (positions < len(ids)) & (
                    positions + self._lengths_of(symbols) > 0
                )
                symbols = symbols[in_range]
                positions = positions[in_range]
            is_rule = symbols >= self.first_rule
            terminals = np.flatnonzero(~is_rule)
            nonterminals = np.flatnonzero(is_rule)
            ids[positions[terminals]] = symbols[terminals]
            (left, right), positions = (
                self.rules.take(symbols[nonterminals] - self.first_rule, axis=0).T,
                positions[nonterminals],
            )
            symbols = np.concatenate([left, right])
            positions = np.concatenate([positions, positions + self._lengths_of(left)])
        return ids

    def _lengths_of(self, symbols: np.ndarray) -> np.ndarray:
        lengths = np.ones(len(symbols), np.int64)
        nonterminals = np.flatnonzero(symbols >= self.first_rule)
        lengths[nonterminals] = self.lengths[symbols[nonterminals] - self.first_rule]
        return lengths


def compress(
    documents: list[np.ndarray], min_uses: int = 4
) -> tuple[Grammar, np.ndarray]:
    """Compress non-empty documents, returning the grammar and the offsets that delimit each document's symbols.

    Adjacent pairs are replaced with new symbols until no new rule would be used at least ``min_uses`` times. Rather
    than replacing one pair at a time, each pass replaces every pair that is more frequent than the two overlapping
    it, which takes only a few vectorized operations. Rules never cross document boundaries.
    """
    symbols = np.concatenate(documents, dtype=np.uint32)
    offsets = sizes_to_offsets([len(ids) for ids in documents])
    first_rule = int(symbols.max()) + 1
    rules = [np.empty((0, 2), np.uint32)]
    lengths = np.ones(first_rule, np.uint32)
    # Replacing pairs leaves gaps, so positions form a doubly linked list; -1 marks a document boundary.
    prev_pos = np.arange(-1, len(symbols))
    next_pos = np.arange(1, len(symbols) + 2)
    prev_pos[offsets] = next_pos[offsets - 1] = -1
    is_deleted = np.zeros(len(symbols), bool)
    positions = np.flatnonzero(next_pos >= 0)
    while True:
        pair_keys = (
            symbols[positions].astype(np.uint64) * len(lengths)
            + symbols[next_pos[positions]]
        )
        pair_ids, pairs = pd.factorize(pair_keys, size_hint=len(pair_keys) // 4)
        counts = np.bincount(pair_ids)
        frequent = np.flatnonzero((counts >= min_uses)[pair_ids])
        positions = positions[frequent]
        pair_ids = pair_ids[frequent]
        ranks = counts << 32 | np.arange(len(counts)) * _HASH_MULTIPLIER & 0xFFFFFFFF
        selected = _select_non_overlapping_pairs(
            next_pos[positions[:-1]] == positions[1:], ranks[pair_ids]
        )
        is_new_rule = np.bincount(pair_ids[selected], minlength=len(counts)) >= min_uses
        selected = selected[is_new_rule[pair_ids[selected]]]
        if not len(selected):
            remaining = np.flatnonzero(~is_deleted)
            grammar = Grammar(
                first_rule,
                np.concatenate(rules),
                lengths[first_rule:],
                symbols[remaining],
            )
            return grammar, np.searchsorted(remaining, offsets)

        left_pos = positions[selected]
        symbols[left_pos] = (len(lengths) - 1 + np.cumsum(is_new_rule))[
            pair_ids[selected]
        ]
        rules.append(
            np.stack(np.divmod(pairs[is_new_rule], len(lengths)), axis=1).astype(
                np.uint32
            )
        )
        lengths = np.concatenate(
            [lengths, lengths[rules[-1]].sum(axis=1, dtype=np.uint32)]
        )

        right_pos = next_pos[left_pos]
        is_deleted[right_pos], next_pos[left_pos] = True, next_pos[right_pos]
        prev_pos[next_pos[left_pos]], next_pos[right_pos] = left_pos, -1
        # An infrequent pair can never become frequent, so only recount frequent pairs and those with a new symbol.
        is_candidate = np.zeros(len(next_pos), bool)
        is_candidate[positions] = is_candidate[prev_pos[left_pos]] = True
        positions = np.flatnonzero(is_candidate)
        positions = positions.compress(next_pos[positions] >= 0)


def _select_non_overlapping_pairs(
    overlaps_next: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the indices of pairs that outrank those they overlap, taking every other pair in a run of one symbol."""
    rank_diffs = np.diff(ranks)
    is_selected = np.ones(len(ranks), bool)
    is_selected[1:] &= ~(overlaps_next & (rank_diffs < 0))
    is_selected[:-1] &= ~(overlaps_next & (rank_diffs > 0))
    repeats = np.flatnonzero(overlaps_next & (rank_diffs == 0)) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-1) > 1, repeats, 0)
    )
    is_selected[repeats[(repeats - run_starts) % 2 == 0]] = False
    return np.flatnonzero(is_selected)
