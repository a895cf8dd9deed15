"""Plan sequence packing by solving and rounding the configuration linear program (LP).

A configuration is a multiset of chunk lengths that fits in one sequence. The LP minimizes the
number of sequences while meeting the demand for each length (Gilmore and Gomory, 1961). Its size
depends only on the sequence length, not on the number of chunks.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from dataclasses import dataclass

import numpy as np

Configuration = tuple[int, ...]

# A configuration with this much profit over a sequence's cost grows by a factor of e per update.
_PROFIT_SCALE = 0.01
_UPDATES_PER_PRICING = 3
_SCALINGS_PER_UPDATE = 20
_MAX_LOG_FACTOR = 3
# Combined, new configurations initially cover at most this fraction of any length's demand.
_ENTRY_SHARE = 0.1
_PENALTY_PER_CHUNK = 0.02
# Thresholds for rounding fractional counts up. Each is tried and the best result is kept.
_ROUNDING_THRESHOLDS = (1.0, 0.5, 0.1)


@dataclass(frozen=True)
class PackingPlan:
    """Sequence counts per configuration, and a lower bound on the total for any packing."""

    counts: dict[Configuration, int]
    lower_bound: int

    @property
    def sequences(self) -> int:
        """The total number of sequences in the plan."""
        return sum(self.counts.values())


def plan_sequences(
    histogram: dict[int, int], capacity: int, pricing_rounds: int = 12
) -> PackingPlan:
    """Build a plan with exactly one slot per chunk. `histogram` maps chunk length to count."""
    demand = np.zeros(capacity + 1, np.int64)
    demand[list(histogram)] = list(histogram.values())
    if not demand.any():
        return PackingPlan({}, 0)
    weights, lower_bound = solve_relaxation(demand, pricing_rounds)
    solutions = (
        _round_solution(weights, demand, threshold)
        for threshold in _ROUNDING_THRESHOLDS
    )
    return PackingPlan(
        dict(min(solutions, key=Counter.total)), math.ceil(lower_bound * (1 - 1e-9))
    )


def solve_relaxation(
    demand: np.ndarray, pricing_rounds: int
) -> tuple[dict[Configuration, float], float]:
    """Return fractional configuration counts and a lower bound, using multiplicative weights.

    Each length has a dual price, initialized to its fraction of the capacity. A knapsack step finds
    the highest-value configuration for each length at those prices. These are added to a pool that
    is seeded with a best-fit packing, so it can always meet the demand.
    """
    capacity = len(demand) - 1
    lengths = np.flatnonzero(demand).tolist()
    prices = np.arange(capacity + 1) / capacity * (demand > 0)
    weights = dict(pack_best_fit(Counter(), demand.tolist()))
    lower_bound = 0.0
    for _ in range(pricing_rounds):
        best_value, best_configs = solve_knapsack(prices.clip(0))
        lower_bound = max(lower_bound, float(demand @ prices.clip(0)) / best_value)
        # A per-chunk penalty adds candidates that do not all depend on the same short length.
        _, penalized_configs = solve_knapsack((prices - _PENALTY_PER_CHUNK).clip(0))
        candidates = [
            tuple(sorted((length, *configs[capacity - length]), reverse=True))
            for configs in (best_configs, penalized_configs)
            for length in lengths
        ]
        weights, prices = _update_weights(
            dict.fromkeys(candidates, 0.0) | weights, prices, demand
        )
    return weights, lower_bound


def _update_weights(
    weights: dict[Configuration, float], prices: np.ndarray, demand: np.ndarray
) -> tuple[dict[Configuration, float], np.ndarray]:
    """Multiply each count by the exponential of its profit, then rescale to match the demand.

    Rescaling also updates the prices: the price of an under-covered length increases.
    """
    entries = [
        (i, *item)
        for i, config in enumerate(weights)
        for item in Counter(config).items()
    ]
    config_ids, lengths, multiplicities = np.array(entries).T
    offsets = np.searchsorted(config_ids, np.arange(len(weights)))
    target_demand = demand.clip(1)
    chunk_counts = np.add.reduceat(multiplicities, offsets)[config_ids]

    def sum_by_length(values: np.ndarray) -> np.ndarray:
        return np.bincount(lengths, values, len(demand))

    def compute_factors(values: np.ndarray, cost: float = 0.0) -> np.ndarray:
        exponents = np.add.reduceat(multiplicities * values[lengths], offsets) - cost
        return np.exp(exponents.clip(-_MAX_LOG_FACTOR, _MAX_LOG_FACTOR))

    counts = np.array(list(weights.values()), float)
    initial_limits = (
        _ENTRY_SHARE
        * target_demand
        / sum_by_length(multiplicities * (counts == 0)[config_ids]).clip(1)
    )
    counts = np.where(
        counts == 0, np.minimum.reduceat(initial_limits[lengths], offsets), counts
    )
    for _ in range(_UPDATES_PER_PRICING):
        counts *= compute_factors(prices / _PROFIT_SCALE, cost=1 / _PROFIT_SCALE)
        for _ in range(_SCALINGS_PER_UPDATE):
            usage = multiplicities * counts[config_ids]
            coverage = sum_by_length(usage) + (demand == 0)
            # Damp the step, since all lengths in a configuration are updated simultaneously.
            steps = np.log(target_demand / coverage) / (
                sum_by_length(usage * chunk_counts) / coverage
            ).clip(1)
            counts *= compute_factors(steps)
            prices = prices + _PROFIT_SCALE * steps
    return dict(zip(weights, counts.tolist())), prices


def solve_knapsack(prices: np.ndarray) -> tuple[float, list[Configuration]]:
    """Return the maximum knapsack value and the best configuration for each capacity.

    `prices[length]` is the value of a chunk. The knapsack is unbounded, so lengths may repeat.
    """
    values, configs = np.zeros(len(prices)), [()]
    for capacity in range(1, len(prices)):
        candidate_values = values[:capacity] + prices[capacity:0:-1]
        remaining = int(candidate_values.argmax())
        values[capacity] = candidate_values[remaining]
        configs.append(
            configs[remaining]
            + ((capacity - remaining,) if prices[capacity - remaining] > 0 else ())
        )
    return float(values[-1]), configs


def _round_solution(
    weights: dict[Configuration, float], demand: np.ndarray, threshold: float
) -> Counter:
    """Round counts, largest first and capped by remaining demand, then pack the rest by best fit."""
    remaining, counts = demand.tolist(), Counter()
    selected = [config for config, weight in weights.items() if weight >= threshold]
    for config in sorted(selected, key=weights.get, reverse=True):
        multiplicities = Counter(config)
        available = min(
            remaining[length] // multiplicity
            for length, multiplicity in multiplicities.items()
        )
        if count := min(int(weights[config] + 1 - threshold), available):
            counts[config] = count
            for length, multiplicity in multiplicities.items():
                remaining[length] -= count * multiplicity
    return pack_best_fit(counts, remaining)


def pack_best_fit(counts: Counter, demand: list[int]) -> Counter:
    """Add `demand[length]` chunks of each length to a packing using best-fit decreasing.

    Identical sequences are filled as a group, so the cost does not grow with the number of chunks.
    """
    capacity = len(demand) - 1
    groups = sorted(
        (capacity - sum(lengths), lengths, count) for lengths, count in counts.items()
    )
    for length in range(capacity, 0, -1):
        remaining = demand[length]
        while remaining:
            index = bisect_left(groups, (length,))
            free_space, lengths, count = (
                groups.pop(index) if index < len(groups) else (capacity, (), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            filled = min(count, remaining // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    lengths + (length,) * per_sequence,
                    filled,
                ),
            )
            if lengths and count > filled:
                insort(groups, (free_space, lengths, count - filled))
            remaining -= filled * per_sequence
    packed = Counter()
    for _, lengths, count in groups:
        packed[tuple(sorted(lengths, reverse=True))] += count
    return packed
