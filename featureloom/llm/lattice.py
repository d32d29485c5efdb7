"""Optimal subword segmentation using Viterbi decoding driven by an Aho-Corasick automaton.

The automaton scans the text once. At each position its output links enumerate the vocabulary pieces
ending there, and each one is a candidate for that position's best score.

In a unigram model, the transition score is the piece's log probability. BPE scores are merge
priorities, and summing them would produce token ids that models trained with the tokenizer have not
seen. However, a sequence of pieces is the BPE encoding if and only if every adjacent pair, encoded
in isolation, yields those same two pieces. A BPE transition therefore scores 0 for a valid pair and
negative infinity otherwise, and the only remaining path is the standard BPE output.
"""

import math
from collections.abc import Mapping, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

NO_PIECE = -1

_CODE_POINTS = 0x110000
_CACHED_STEPS, _STEP_SLOTS = 1 << 16, 1_000_003
# SentencePiece's penalty for an out-of-vocabulary character, subtracted from the lowest piece score.
_UNKNOWN_PENALTY = 10.0


class Automaton:
    """An Aho-Corasick automaton. Each state represents a prefix of a piece; 0 is the root.

    `longest` maps a state to the index of the longest piece ending there. `shorter` holds the output
    links, which map a piece to the longest piece that is a proper suffix of it.
    """

    def __init__(self, pieces: Sequence[str]) -> None:
        piece_indices = {piece: idx for idx, piece in enumerate(pieces)}
        prefixes = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        states = {
            prefix: state for state, prefix in enumerate(sorted(prefixes, key=len))
        }
        self._moves = {}
        self._fallbacks = [0]
        longest = [NO_PIECE]
        for prefix, state in list(states.items())[1:]:
            parent = states[prefix[:-1]]
            code_point = ord(prefix[-1])
            self._fallbacks.append(
                self.after(self._fallbacks[parent], code_point) if parent else 0
            )
            self._moves[parent * _CODE_POINTS + code_point] = state
            longest.append(piece_indices.get(prefix, longest[self._fallbacks[state]]))
        self.longest, self._fallback_array = np.array(longest), np.array(
            self._fallbacks
        )
        self.shorter = self.longest[
            self._fallback_array[[states[piece] for piece in pieces]]
        ]
        # Each non-root state has exactly one incoming transition, stored in state order.
        self._move_index = pd.Index(list(self._moves))

    def after(self, state: int, code_point: int) -> int:
        """Return the next state after consuming one code point."""
        while state and state * _CODE_POINTS + code_point not in self._moves:
            state = self._fallbacks[state]
        return self._moves.get(state * _CODE_POINTS + code_point, 0)

    def after_each(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Vectorized version of `after`."""
        next_states = (
            self._move_index.get_indexer(states * _CODE_POINTS + code_points) + 1
        )
        unmatched = np.flatnonzero((next_states == 0) & (states > 0))
        if len(unmatched):
            next_states[unmatched] = self.after_each(
                self._fallback_array[states[unmatched]], code_points[unmatched]
            )
        return next_states


class Lattice:
    """Segments texts by `scores`: merge priorities if `by_merges`, otherwise log probabilities.

    Ties are broken in favor of the longer final piece. Path scores never exceed 0, so the search at
    a position stops early once a path scores 0.
    """

    def __init__(self, scores: Mapping[str, float], by_merges: bool) -> None:
        self._scores, self._by_merges = scores, by_merges
        self._automaton = Automaton(list(scores))
        self._pieces = [*scores, ""]
        self._lengths = np.array([len(piece) for piece in scores])
        self._score_array = np.array(list(scores.values()))
        self._unknown_score = (
            0.0 if by_merges else min(scores.values()) - _UNKNOWN_PENALTY
        )
        self._step = lru_cache(_CACHED_STEPS)(self._score_step)
        self._slot_pairs = np.full(_STEP_SLOTS, -1)
        self._slot_steps = np.zeros(_STEP_SLOTS)

    def segment(self, text: str) -> list[str]:
        """Segment a text of any length optimally. Each unknown character becomes its own piece."""
        automaton = self._automaton
        state = 0
        best_scores = [0.0]
        backpointers = [NO_PIECE]
        for char in text:
            state = automaton.after(state, ord(char))
            piece = automaton.longest.item(state)
            best_score = -math.inf
            best_piece = NO_PIECE
            while piece != NO_PIECE and best_score < 0:
                start = -len(self._pieces[piece])
                if (
                    score := best_scores[start] + self._step(backpointers[start], piece)
                ) > best_score:
                    best_score, best_piece = score, piece
                piece = automaton.shorter.item(piece)
            best_scores.append(
                best_scores[-1] + self._unknown_score
                if best_piece == NO_PIECE
                else best_score
            )
            backpointers.append(best_piece)
        pieces, end = [], len(text)
        while end:
            pieces.append(self._pieces[backpointers[end]] or text[end - 1])
            end -= len(pieces[-1])
        return pieces[::-1]

    def segment_words(self, words: Sequence[str]) -> pa.ListArray:
        """Segment many short words in one vectorized pass, returning piece indices into `scores`.

        A word that the vocabulary cannot cover gets an empty list. Adjacent words share the nodes of
        their common prefix, so sorted input is much cheaper to process.
        """
        lengths = np.fromiter(map(len, words), int, len(words))
        max_len = lengths.max(initial=1)
        code_points = (
            np.array(words, f"U{max_len}").view(np.int32).reshape(-1, max_len).T
        )
        nodes = np.zeros((max_len + 1, len(words)), np.int32)
        is_new_prefix = lengths < 0
        rows_by_depth = []
        for end in range(1, max_len + 1):
            chars = np.where(lengths >= end, code_points[end - 1], -1)
            is_new_prefix |= np.diff(chars, prepend=-1) != 0
            is_new_node = is_new_prefix & (lengths >= end)
            nodes[end] = sum(map(len, rows_by_depth)) + np.cumsum(is_new_node)
            rows_by_depth.append(np.flatnonzero(is_new_node))

        n_nodes = 1 + sum(map(len, rows_by_depth))
        states = np.zeros(n_nodes, int)
        best_scores = np.full(n_nodes, -np.inf)
        backpointers = np.full(n_nodes, NO_PIECE)
        best_scores[0] = 0
        for end, rows in enumerate(rows_by_depth, 1):
            end_nodes = nodes[end, rows]
            prev_states = states[nodes[end - 1, rows]]
            states[end_nodes] = self._automaton.after_each(
                prev_states, code_points[end - 1, rows]
            )
            pieces = self._automaton.longest[states[end_nodes]]
            while (
                is_active := (pieces != NO_PIECE) & (best_scores[end_nodes] < 0)
            ).any():
                rows = rows[is_active]
                end_nodes = end_nodes[is_active]
                pieces = pieces[is_active]
                start_nodes = nodes[end - self._lengths[pieces], rows]
                scores = best_scores[start_nodes] + self._steps(
                    backpointers[start_nodes], pieces
                )
                is_better = scores > best_scores[end_nodes]
                (
                    best_scores[end_nodes[is_better]],
                    backpointers[end_nodes[is_better]],
                ) = (scores[is_better], pieces[is_better])
                pieces = self._automaton.shorter[pieces]
        is_covered = np.isfinite(best_scores)[nodes] | (
            np.arange(max_len + 1)[:, None] > lengths
        )
        return self._paths(nodes, backpointers, lengths * is_covered.all(axis=0))

    def _paths(
        self, nodes: np.ndarray, backpointers: np.ndarray, ends: np.ndarray
    ) -> pa.ListArray:
        """Backtrack from the end of each word to recover its best path."""
        path_pieces = np.full(nodes.T.shape, NO_PIECE, np.int32)
        rows = np.flatnonzero(ends)
        while len(rows):
            path_pieces[rows, ends[rows]] = pieces = backpointers[
                nodes[ends[rows], rows]
            ]
            ends[rows] -= self._lengths[pieces]
            rows = rows[ends[rows] > 0]
        is_piece = path_pieces != NO_PIECE
        offsets = np.append(0, is_piece.sum(axis=1).cumsum())
        return pa.ListArray.from_arrays(offsets, path_pieces[is_piece])

    def _steps(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Vectorized version of `_step`, backed by a fixed-size direct-mapped cache."""
        if not self._by_merges:
            return self._score_array[pieces]
        pair_keys = (prev_pieces + 1) * len(self._pieces) + pieces
        slots = pair_keys % _STEP_SLOTS
        scores = self._slot_steps[slots]
        misses = np.flatnonzero(self._slot_pairs[slots] != pair_keys)
        scores[misses] = list(
            map(self._step, prev_pieces[misses].tolist(), pieces[misses].tolist())
        )
        self._slot_pairs[slots[misses]], self._slot_steps[slots[misses]] = (
            pair_keys[misses],
            scores[misses],
        )
        return scores

    def _score_step(self, prev_piece: int, piece: int) -> float:
        """Return the transition score from `prev_piece` to `piece`.

        For BPE, this is 0 if merging their characters (highest priority first, leftmost on ties)
        reproduces both pieces, and negative infinity otherwise.
        """
        if not self._by_merges:
            return self._score_array.item(piece)
        expected = list(filter(None, [self._pieces[prev_piece], self._pieces[piece]]))
        symbols = list("".join(expected))
        while len(symbols) > 1:
            priorities = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            if (max_priority := max(priorities)) == -math.inf:
                break
            idx = priorities.index(max_priority)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
        return 0.0 if symbols == expected else -math.inf
