"""Suffix automata and batched greedy parsing of texts into longest-match phrases."""

from dataclasses import dataclass

import numpy as np

from clickmart.llm.arrays import Ragged

_LANE_BYTES = 256


@dataclass(frozen=True)
class SuffixAutomaton:
    """Accepts the substrings of a reference. Rows of `edges` are (source state, byte, target state)."""

    edges: np.ndarray
    reference_bytes: int

    @staticmethod
    def of(reference: bytes) -> "SuffixAutomaton":
        """Build the automaton online (Blumer et al., 1985). State 0 is the initial state."""
        transitions = [{}]
        suffix_links = [-1]
        max_lengths = [0]
        last = 0
        for byte in reference:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            max_lengths.append(max_lengths[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte], state = last, suffix_links[state]
            if state < 0:
                continue
            suffix_links[last] = target = transitions[state][byte]
            if max_lengths[target] > max_lengths[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[target]))
                suffix_links.append(suffix_links[target])
                max_lengths.append(max_lengths[state] + 1)
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and transitions[state][byte] == target:
                    transitions[state][byte], state = clone, suffix_links[state]
        edges = [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
        return SuffixAutomaton(np.array(edges, np.int32).reshape(-1, 3), len(reference))

    def count_phrases(self, texts: Ragged) -> np.ndarray:
        """Count the phrases in the greedy left-to-right parse of each text.

        A byte missing from the reference is its own phrase. Each text must end with such a byte,
        which acts as a separator and is not counted.
        """
        byte_to_symbol, table, width = self._table()
        states = _run_automaton(table, byte_to_symbol[texts.values])
        return (
            np.diff(
                np.searchsorted(np.flatnonzero(states < width * width), texts.offsets)
            )
            - 1
        )

    def _table(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Build a dense, flattened transition table with states encoded as row offsets.

        Row `s` is the state for a new phrase starting with symbol `s`. Mismatches transition there.
        """
        sources, labels, targets = self.edges.T
        is_used = np.bincount(labels, minlength=256) > 0
        byte_to_symbol = (np.cumsum(is_used) * is_used).astype(np.uint8)
        width = int(is_used.sum()) + 1
        row_count = width + targets.max(initial=0) + 1
        table = np.tile(np.arange(width, dtype=np.int32) * width, (row_count, 1))
        table[width + sources, byte_to_symbol[labels]] = (width + targets) * width
        table[byte_to_symbol[labels[sources == 0]]] = table[
            width + targets[sources == 0]
        ]
        return byte_to_symbol, table.ravel(), width


def _run_automaton(table: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return the automaton state after each symbol.

    The input is split into lanes that run speculatively in lockstep from the initial state. The
    start of each lane is then recomputed from its actual entry state until the two parses converge,
    usually within a few phrases. The rare parse that does not converge, as in periodic text, falls
    back to a scalar loop.
    """
    count = len(symbols)
    padded = np.pad(symbols, (0, -count % _LANE_BYTES))
    lanes = padded.reshape(-1, _LANE_BYTES).T.astype(np.int32, "C")
    state = 0
    for step in lanes:
        state = step[:] = table.take(state + step)
    states = lanes.T.ravel()[:count]

    positions = np.arange(_LANE_BYTES, count, _LANE_BYTES)
    for _ in range(_LANE_BYTES):
        recomputed = table[states[positions - 1] + symbols[positions]]
        differs = recomputed != states[positions]
        states[positions] = recomputed
        positions = positions[differs & (positions + 1 < count)] + 1
    table_view = memoryview(table)
    symbol_view = memoryview(symbols)
    state_view = memoryview(states)
    for pos in positions.tolist():
        while pos < count and state_view[pos] != (
            state := table_view[state_view[pos - 1] + symbol_view[pos]]
        ):
            state_view[pos] = state
            pos += 1
    return states
