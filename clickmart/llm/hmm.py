"""The forward and backward algorithms for a hidden Markov model (Rabiner, 1989).

Both are vectorized over a batch of sequences sorted by descending length, and rescale at each time
step to prevent underflow.
"""

from dataclasses import dataclass

import numpy as np

from clickmart.llm.arrays import Ragged, lengths_to_offsets, ranges

# Total pseudocount for smoothing each state's emissions, distributed by corpus symbol frequency.
_PRIOR_SYMBOLS = 1000.0
_PRIOR_TRANSITIONS = 0.1


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Start, transition and emission probabilities, each indexed by state on the first axis."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @staticmethod
    def random(
        num_states: int, symbol_probs: np.ndarray, seed: int
    ) -> "HiddenMarkovModel":
        """Initialize a model with varied self-transitions and noisy `symbol_probs` as emissions."""
        rng = np.random.default_rng(seed)
        self_transitions = num_states * np.diag(np.geomspace(1, 10, num_states))
        transitions = rng.uniform(size=(num_states, num_states)) + self_transitions
        emissions = symbol_probs * rng.lognormal(size=(num_states, len(symbol_probs)))
        return HiddenMarkovModel(
            *map(_normalize, (np.ones(num_states), transitions, emissions))
        )

    @staticmethod
    def from_counts(
        counts: np.ndarray, symbol_probs: np.ndarray
    ) -> "HiddenMarkovModel":
        """Run the M-step on counts in the layout returned by `expected_counts`."""
        start, transitions, emissions = np.split(counts, [1, 1 + len(counts)], axis=1)
        return HiddenMarkovModel(
            _normalize(start[:, 0] + _PRIOR_TRANSITIONS),
            _normalize(transitions + _PRIOR_TRANSITIONS),
            _normalize(emissions + _PRIOR_SYMBOLS * symbol_probs),
        )

    def log10_likelihoods(self, sequences: Ragged) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        order, active_counts = _sort_by_length_desc(sequences)
        offsets = sequences.offsets[order]
        log_likelihoods = np.zeros(len(sequences))
        emissions_by_symbol = np.ascontiguousarray(self.emissions.T)
        # The extra column of ones lets one matrix product apply the transitions and sum the states.
        augmented_transitions = np.column_stack(
            [self.transitions, np.ones(len(self.start))]
        )
        predicted = np.tile(self.start, (len(sequences), 1))
        for step, num_active in enumerate(active_counts.tolist()):
            symbols = sequences.values[offsets[:num_active] + step]
            joint = (
                predicted[:num_active] * emissions_by_symbol[symbols]
            ) @ augmented_transitions
            predicted = joint[:, :-1] / joint[:, -1:]
            log_likelihoods[:num_active] += np.log10(joint[:, -1])
        return log_likelihoods[np.argsort(order)]

    def expected_counts(self, sequences: Ragged) -> np.ndarray:
        """Run the E-step, returning one row per state: start, transition, then emission counts."""
        order, active_counts = _sort_by_length_desc(sequences)
        bounds = lengths_to_offsets(active_counts).tolist()
        steps = np.repeat(np.arange(len(active_counts)), active_counts)
        symbols = sequences.values[
            sequences.offsets[order[ranges(0, active_counts)]] + steps
        ].astype(int)
        transitions = self.transitions.astype(np.float32)
        emission_probs = self.emissions.astype(np.float32).take(symbols, axis=1)

        forward = np.empty_like(emission_probs)
        predicted = self.start.astype(np.float32)[:, None]
        for start, end in zip(bounds, bounds[1:]):
            joint = predicted[:, : end - start] * emission_probs[:, start:end]
            scale = 1 / joint.sum(axis=0)
            emission_probs[:, start:end] *= scale
            joint *= scale
            forward[:, start:end], predicted = joint, transitions.T @ joint

        backward = np.ones_like(emission_probs)
        transition_weights = np.zeros(transitions.shape)
        for prev_start, start, end in zip(bounds[-3::-1], bounds[-2::-1], bounds[::-1]):
            prev_step = slice(prev_start, prev_start + end - start)
            weighted_backward = emission_probs[:, start:end] * backward[:, start:end]
            backward[:, prev_step] = transitions @ weighted_backward
            transition_weights += forward[:, prev_step] @ weighted_backward.T

        forward *= backward
        emission_counts = [
            np.bincount(symbols, posterior, self.emissions.shape[1])
            for posterior in forward
        ]
        start_counts = forward[:, : len(sequences)].sum(axis=1)
        return np.column_stack(
            [
                start_counts,
                transition_weights * self.transitions,
                np.array(emission_counts),
            ]
        )


def _sort_by_length_desc(sequences: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return sequence indices by descending length, and the number of active sequences per step."""
    lengths = sequences.lengths
    return (
        np.argsort(-lengths, kind="stable"),
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1],
    )


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
