"""Compile a SentencePiece BPE model into a deterministic transducer that counts tokens.

A sequence of pieces is the BPE tokenization of its text if and only if every adjacent pair is the
BPE tokenization of its own text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
A nondeterministic automaton can therefore guess each piece and validate it against the previous
one. Subset construction determinizes it lazily, since texts reach only a small fraction of the
possible states.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"
START_STATE = 0
# Symbol 0 marks the end of a text. Symbols 1 to 4 represent characters that never merge and emit
# that many tokens: a single piece, or one per byte. Every other character has its own symbol.
END_SYMBOL = 0
_FIRST_MERGING_SYMBOL = 5

_COUNT_BITS = 8
_LAST_CHARACTER = chr(0x10FFFF)


class Hypothesis(NamedTuple):
    """A partially matched piece: its prefix and the number of preceding tokens not yet emitted.

    ``allowed`` is a bitmask over the pieces with that prefix, in lexicographic order.
    """

    text: str
    allowed: int
    pending: int


class State(NamedTuple):
    """The active hypotheses, plus the last piece and token count to emit if the text ends here."""

    guesses: tuple[Hypothesis, ...] = ()
    last_piece: str = ""
    pending: int = 0


class MergeRules:
    """The vocabulary and piece adjacency rules of a BPE model with byte fallback."""

    def __init__(self, model_proto: bytes):
        scores = _get_piece_scores(SentencePieceProcessor(model_proto=model_proto))
        merges = {
            piece: _find_last_merge(piece, scores) for piece in scores if len(piece) > 1
        }
        self._merges = {
            piece: (*pair, scores[piece]) for piece, pair in merges.items() if pair
        }
        self.alphabet = sorted(set("".join(self._merges)))
        if not scores.keys() >= set(self.alphabet):
            raise ValueError("Every character of a merged piece must be a piece itself")
        self.pieces = sorted([*self.alphabet, *self._merges])
        self.symbol_of = self._number_characters(
            [piece for piece in scores if len(piece) == 1]
        )
        self._number_by_left_part()

    def _number_characters(self, vocab_chars: list[str]) -> np.ndarray:
        utf8_sizes = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], np.arange(0x110000), "right"
        )
        symbol_table = utf8_sizes.astype(np.uint16)
        symbol_table[[*map(ord, vocab_chars)]] = 1
        for symbol, character in enumerate(self.alphabet, _FIRST_MERGING_SYMBOL):
            symbol_table[ord(character)] = symbol
        symbol_table[ord(" ")] = symbol_table[ord(SPACE_MARK)]
        return symbol_table

    def _number_by_left_part(self) -> None:
        """Index the pieces so that each merge excludes a contiguous range of successors.

        A merge of ``left`` and ``right`` excludes the pieces that still start with an unmerged
        ``right`` when the merge is applied. A depth-first traversal from each piece to its
        extensions, latest merge first, gives exactly these pieces consecutive indices.
        """
        extensions = defaultdict(list)
        for piece, (left, _, score) in self._merges.items():
            extensions[left].append((score, piece))
        subtree_start, subtree_end = {}, {}

        def visit(piece: str) -> None:
            subtree_start[piece] = len(subtree_start)
            extensions[piece].sort()
            for _, child in extensions[piece]:
                visit(child)
            subtree_end[piece] = len(subtree_start)

        for character in self.alphabet:
            visit(character)
        excluded_ranges = defaultdict(list)
        for left, right, score in self._merges.values():
            earlier_merges = extensions[right][
                bisect_left(extensions[right], (score, _LAST_CHARACTER)) :
            ]
            stop = (
                subtree_start[earlier_merges[0][1]]
                if earlier_merges
                else subtree_end[right]
            )
            excluded_ranges[left].append((score, subtree_start[right], stop))
        self._ruled_out = {
            left: np.array(rows).T for left, rows in excluded_ranges.items()
        }
        self._numbers = np.array([subtree_start[piece] for piece in self.pieces])

    def followers(self, piece: str) -> int:
        """Return a bitmask of the `pieces` that can follow ``piece`` with no merge between them."""
        size = len(self.pieces) + 1
        range_deltas = np.zeros(size, np.int64)
        parent_score = -np.inf
        while piece:
            if piece in self._ruled_out:
                excluded_ranges = self._ruled_out[piece]
                starts, stops = excluded_ranges[
                    1:, excluded_ranges[0] > parent_score
                ].astype(np.int64)
                range_deltas += np.bincount(starts, minlength=size) - np.bincount(
                    stops, minlength=size
                )
            _, piece, parent_score = self._merges.get(piece, ("", "", 0.0))
        allowed = (np.cumsum(range_deltas) == 0)[self._numbers]
        return int.from_bytes(np.packbits(allowed, bitorder="little"), "little")


def _get_piece_scores(model: SentencePieceProcessor) -> dict[str, float]:
    piece_ids = range(model.get_piece_size())
    probe = " ﬁ  A\t"
    if model.normalize(probe) != f" {probe}".replace(" ", SPACE_MARK):
        raise ValueError(
            "The model must put a space in front and otherwise leave text as it is"
        )
    if not any(map(model.is_byte, piece_ids)):
        raise ValueError("The model must fall back to bytes")
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_ids = (
        piece_id
        for piece_id in piece_ids
        if not any(check(piece_id) for check in special_checks)
    )
    return {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in normal_ids
    }


def _find_last_merge(piece: str, scores: dict[str, float]) -> tuple[str, str] | None:
    """Return the last pair that BPE merges to form the piece, or None if it is unreachable."""
    parts, previous_score = list(piece), np.inf
    while True:
        pair_scores = [
            scores.get(left + right, -np.inf) for left, right in pairwise(parts)
        ]
        best_score = max(pair_scores)
        if best_score == -np.inf:
            return None
        if best_score > previous_score:
            raise ValueError(f"The piece {piece!r} is ranked before a part of itself")
        if len(parts) == 2:
            return parts[0], parts[1]
        index = pair_scores.index(best_score)
        previous_score = best_score
        parts[index : index + 2] = [parts[index] + parts[index + 1]]


class CountingTransducer:
    """A token-counting transducer with a lazily compiled transition table, indexed by state ID."""

    def __init__(self, rules: MergeRules):
        self.rules = rules
        self._states = [State()]
        self._numbers = {State(): START_STATE}
        self._followers: dict[str, int] = {}
        self._width = _FIRST_MERGING_SYMBOL + len(rules.alphabet)
        # Each cell packs the next state and the emitted token count, or is -1 until compiled.
        self._table = np.full(self._width, -1, np.int32)

    def __len__(self) -> int:
        return len(self._states)

    def restarted(self, state_id: int) -> tuple[CountingTransducer, int]:
        """Return a new transducer with an empty table, and the given state's ID in it."""
        transducer = CountingTransducer(self.rules)
        return transducer, transducer._number(self._states[state_id])

    def run(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of symbols from its start state. Return final states and token counts."""
        counts = np.zeros(len(states), np.int32)
        for column in np.ascontiguousarray(symbols.T):
            cells = states * self._width + column
            transitions = self._table.take(cells)
            if transitions.min(initial=0) < 0:
                for cell in np.unique(cells[transitions < 0]).tolist():
                    self._compile(cell)
                transitions = self._table.take(cells)
            states = transitions >> _COUNT_BITS
            counts += transitions & (1 << _COUNT_BITS) - 1
        return states, counts

    def _compile(self, cell: int) -> None:
        state_id, symbol = divmod(cell, self._width)
        state = self._states[state_id]
        if symbol < _FIRST_MERGING_SYMBOL:
            next_state = State()
            emitted = state.pending + symbol
        else:
            character = self.rules.alphabet[symbol - _FIRST_MERGING_SYMBOL]
            next_state, emitted = self._advance(state, character)
        transition = self._number(next_state) << _COUNT_BITS | emitted
        self._table[cell] = transition

    def _number(self, state: State) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            if len(self._table) <= state_id * self._width:
                new_cells = np.full((state_id // 4 + 1) * self._width, -1, np.int32)
                self._table = np.concatenate([self._table, new_cells])
        return state_id

    def _advance(self, state: State, character: str) -> tuple[State, int]:
        """Extend all hypotheses and emit their shared token count. Exactly one ends here."""
        pieces = self.rules.pieces
        if state.last_piece not in self._followers:
            self._followers[state.last_piece] = self.rules.followers(state.last_piece)
        new_hypothesis = Hypothesis(
            "", self._followers[state.last_piece], state.pending
        )
        active = []
        for prefix, allowed, pending in (*state.guesses, new_hypothesis):
            text = prefix + character
            start = bisect_left(pieces, text)
            count = bisect_left(pieces, text + _LAST_CHARACTER, start) - start
            allowed = (allowed >> start - bisect_left(pieces, prefix)) & (
                1 << count
            ) - 1
            if allowed & 1 and pieces[start] == text:
                last_piece, total = text, pending + 1
                allowed -= 1
            if allowed:
                active.append(Hypothesis(text, allowed, pending))
        emitted = min([total, *(hypothesis.pending for hypothesis in active)])
        hypotheses = tuple(
            Hypothesis(text, allowed, n - emitted) for text, allowed, n in active
        )
        return State(hypotheses, last_piece, total - emitted), emitted
