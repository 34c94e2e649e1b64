"""An Aho-Corasick automaton (Aho and Corasick, 1975) over word IDs, stored in flat arrays at 16 bytes per state."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from netclock.llm.batches import sizes_to_offsets

STATE_BYTES = 16
UNKNOWN_WORD = -1

_WORDS_PER_LANE = 128


class WordAutomaton:
    """Multi-pattern matcher for the patterns ``word_ids[start : start + length]``, which must be non-empty.

    State 0 is the root. The other states are numbered by incoming edge, sorted by parent and then by word ID, so a
    single sorted array represents the whole trie. ``final_states`` holds the accepting state of each pattern.
    """

    def __init__(self, word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._alphabet = np.int64(word_ids.max(initial=0) + 1)
        states = np.zeros(len(starts), np.int32)
        levels = [np.array([-1])]
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > depth)
            edge_keys = (
                states[active] * self._alphabet + word_ids[starts[active] + depth]
            )
            edges, edge_indices = np.unique(edge_keys, return_inverse=True)
            states[active] = sum(map(len, levels)) + edge_indices
            levels.append(edges)
        self.final_states = states
        self._level_bounds = sizes_to_offsets(list(map(len, levels)))
        self._edges = np.concatenate([*levels, [np.iinfo(np.int64).max]])

        # Root transitions use a direct lookup table. The last slot is reserved for unknown words.
        self._from_root = np.zeros(self._alphabet + 1, np.int32)
        for first_words in levels[1:2]:
            self._from_root[first_words] = 1 + np.arange(len(first_words))
        # Each state's failure link (longest proper suffix) and output link (longest suffix that is a pattern).
        self._fallbacks, self._outputs = np.zeros((2, self._level_bounds[-1]), np.int32)
        self._outputs[states] = states
        for level in (slice(*bounds) for bounds in pairwise(self._level_bounds[2:])):
            parents, last_words = np.divmod(self._edges[level], self._alphabet)
            self._fallbacks[level] = self._step(self._fallbacks[parents], last_words)
            self._outputs[level] = np.maximum(
                self._outputs[level], self._outputs[self._fallbacks[level]]
            )

    def find(self, word_ids: np.ndarray) -> np.ndarray:
        """Return a 3 x N array with one column per pattern match: its start, end and final state."""
        states = self._outputs[self._states_after(word_ids)]
        ends = np.arange(1, len(word_ids) + 1)
        matches = [np.zeros((3, 0), np.int64)]
        while states.any():
            states, ends = states[states > 0], ends[states > 0]
            lengths = np.searchsorted(self._level_bounds, states, "right") - 1
            matches.append(np.stack([ends - lengths, ends, states]))
            states = self._outputs[self._fallbacks[states]]
        return np.hstack(matches)

    def _states_after(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the state after each word. A state depends on at most as many words as the longest pattern has, so
        the input is split into lanes that overlap by that length and are advanced together in vectorized steps.
        """
        overlap = len(self._level_bounds) - 2
        padded = np.pad(
            word_ids, (overlap, _WORDS_PER_LANE), constant_values=UNKNOWN_WORD
        )
        lanes = np.lib.stride_tricks.sliding_window_view(
            padded, overlap + _WORDS_PER_LANE
        )[::_WORDS_PER_LANE]
        states = [np.zeros(len(lanes), np.int32)]
        for next_words in lanes.T.copy():
            states.append(self._step(states[-1], next_words))
        return np.stack(states[overlap + 1 :], axis=1).ravel()[: len(word_ids)]

    def _step(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        next_states = self._from_root[word_ids]
        pending = np.flatnonzero((states > 0) & (word_ids != UNKNOWN_WORD))
        states = states[pending]
        while len(pending):
            edge_keys = states * self._alphabet + word_ids[pending]
            edge_indices = np.searchsorted(self._edges, edge_keys)
            has_edge = self._edges[edge_indices] == edge_keys
            states = self._fallbacks[states]
            next_states[pending[has_edge]] = edge_indices[has_edge]
            needs_fallback = ~has_edge & (states > 0)
            pending = pending[needs_fallback]
            states = states[needs_fallback]
        return next_states
