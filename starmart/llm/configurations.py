"""Bin packing on a length histogram, so the cost scales with bin capacity rather than row count.

A configuration is the multiset of item lengths in one bin. The configuration linear program (LP;
Gilmore and Gomory, 1961) minimises the fractional number of bins covering each length's demand.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np

# The (length, item count) pairs in one bin, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]

PRICING_STEPS = 16
UPDATES_PER_STEP, FINAL_UPDATES = 80, 600
MOMENTUM = 0.5
CONFIGURATIONS_PER_LENGTH = 6
# Inverse temperature: a configuration's usage falls by a factor of e per 1/sharpness drop in value.
FIRST_SHARPNESS, LAST_SHARPNESS = 300, 3000


def plan_bins(demand: np.ndarray) -> Counter[Configuration]:
    """Return bin counts per configuration that pack exactly ``demand[length]`` items per length.

    The bin capacity is ``len(demand) - 1``. The LP solution is rounded with several strategies,
    from aggressive to conservative, and the plan with the fewest bins is returned.
    """
    solution = solve_lp_relaxation(demand)
    strategies = [(1, 0.1), (1, 0.5), (1, 1), (0.95, 1), (0.8, 1)]
    return min(
        (_round_solution(solution, demand, *strategy) for strategy in strategies),
        key=Counter.total,
    )


def _round_solution(
    solution: dict[Configuration, float],
    demand: np.ndarray,
    scale: float,
    round_up_threshold: float,
) -> Counter[Configuration]:
    """Scale and floor the solution, round up large fractions as demand allows, best-fit the rest."""
    remaining, plan = demand.tolist(), Counter()
    floored = [
        (configuration, int(scale * num_bins))
        for configuration, num_bins in solution.items()
    ]
    by_fraction = sorted(
        solution, key=lambda configuration: -(solution[configuration] % 1)
    )
    round_ups = [
        (key, 1) for key in by_fraction if solution[key] % 1 >= round_up_threshold
    ]
    for configuration, requested_bins in floored + round_ups:
        num_bins = min(
            requested_bins,
            *(remaining[length] // count for length, count in configuration),
        )
        plan[configuration] += num_bins
        for length, count in configuration:
            remaining[length] -= num_bins * count
    return plan + best_fit_decreasing(remaining)


def solve_lp_relaxation(demand: np.ndarray) -> dict[Configuration, float]:
    """Solve the LP relaxation approximately with multiplicative weights and column generation.

    Each length has weight ``exp(sharpness * price)``, and a configuration's usage is proportional
    to the product of its items' weights. An update multiplies each weight by a power of its
    demand-to-coverage ratio. Between rounds of updates, a pricing knapsack adds the highest-value
    configurations and the least used are pruned. The initial plan is kept to ensure feasibility.
    """
    if not demand.any():
        return {}
    capacity = len(demand) - 1
    prices = np.arange(capacity + 1) / capacity
    initial_plan = best_fit_decreasing(demand.tolist())
    active_pool = []
    for sharpness in np.geomspace(FIRST_SHARPNESS, LAST_SHARPNESS, PRICING_STEPS):
        pool = sorted(
            {
                *initial_plan,
                *active_pool,
                *solve_pricing_knapsack(np.where(demand > 0, prices, -np.inf)),
            }
        )
        prices, bin_counts = _update_prices(pool, demand, prices, sharpness)
        top_indices = np.argsort(-bin_counts, kind="stable")[
            : CONFIGURATIONS_PER_LENGTH * capacity
        ]
        active_pool = [pool[index] for index in top_indices]
    pool = sorted({*initial_plan, *active_pool})
    _, bin_counts = _update_prices(pool, demand, prices, LAST_SHARPNESS, FINAL_UPDATES)
    return dict(zip(pool, bin_counts.tolist()))


def _update_prices(
    pool: list[Configuration],
    demand: np.ndarray,
    prices: np.ndarray,
    sharpness: float,
    num_updates: int = UPDATES_PER_STEP,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a round of updates and return the prices and each configuration's fractional bin count."""
    pool_indices = np.repeat(
        np.arange(len(pool)), [len(configuration) for configuration in pool]
    )
    lengths, counts = np.array(
        [pair for configuration in pool for pair in configuration]
    ).T
    items_per_bin = np.bincount(pool_indices, counts)[pool_indices]
    max_bins = np.full(len(pool), np.inf)
    np.minimum.at(max_bins, pool_indices, demand[lengths] / counts)

    velocity = np.zeros_like(prices)
    for _ in range(num_updates):
        profit = np.bincount(pool_indices, counts * prices[lengths]) - 1
        bin_counts = max_bins * np.exp(np.clip(sharpness * profit, -300, 300))
        packed_items = counts * bin_counts[pool_indices]
        coverage = np.bincount(lengths, packed_items, len(demand))
        # All items in a bin affect its usage at once, so divide the step by the mean items per bin.
        weighted_coverage = np.bincount(
            lengths, packed_items * items_per_bin, len(demand)
        )
        covered = np.flatnonzero(coverage)
        step = (
            np.log(demand[covered] / coverage[covered])
            * coverage[covered]
            / weighted_coverage[covered]
        )
        velocity *= MOMENTUM
        velocity[covered] += step / sharpness
        velocity = np.maximum(velocity, -prices)
        prices = prices + velocity
    return prices, bin_counts


def solve_pricing_knapsack(prices: np.ndarray) -> set[Configuration]:
    """Return the highest-value configurations containing each length that has a finite price.

    The knapsack is solved for all capacities at once. Besides the best configuration overall, the
    result has the best with at most one, two and three more items, to conserve scarce short items.
    """
    capacity = len(prices) - 1
    # A zero-length, zero-value item is the sentinel that terminates a bin.
    prices = np.concatenate(([0.0], prices[1:]))
    choices, best_values = [], np.zeros(capacity + 1)
    for _ in range(3):
        padded = np.concatenate((best_values[::-1], np.full(capacity, -np.inf)))
        candidates = (
            np.lib.stride_tricks.sliding_window_view(padded, capacity + 1)[::-1]
            + prices
        )
        choice = candidates.argmax(axis=1)
        best_values = candidates[np.arange(capacity + 1), choice]
        choices.insert(0, choice.tolist())

    unbounded_choice = [0] * (capacity + 1)
    best_values = np.zeros(capacity + 1)
    for free_space in range(1, capacity + 1):
        candidates = prices[: free_space + 1] + best_values[free_space::-1]
        unbounded_choice[free_space] = int(candidates.argmax())
        best_values[free_space] = candidates[unbounded_choice[free_space]]

    def backtrack(first_length: int, tables: Iterable[list[int]]) -> Configuration:
        counts = {first_length: 1}
        free_space = capacity - first_length
        for table in tables:
            if not (length := table[free_space]):
                break
            counts[length] = counts.get(length, 0) + 1
            free_space -= length
        return tuple(sorted(counts.items(), reverse=True))

    table_sequences = [choices[2:], choices[1:], choices, [unbounded_choice] * capacity]
    priced_lengths = np.flatnonzero(np.isfinite(prices))[1:].tolist()
    return {
        backtrack(length, tables)
        for length in priced_lengths
        for tables in table_sequences
    }


def best_fit_decreasing(demand: list[int]) -> Counter[Configuration]:
    """Pack items, longest first, into the fullest bin that fits, batching identical bins."""
    capacity = len(demand) - 1
    groups_by_space: dict[int, list[tuple[Configuration, int]]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_bins(free_space: int, configuration: Configuration, num_bins: int) -> None:
        if num_bins:
            groups_by_space[free_space].append((configuration, num_bins))
            insort(free_spaces, free_space)

    add_bins(capacity, (), sum(demand))
    for length in range(capacity, 0, -1):
        remaining = demand[length]
        while remaining:
            free_space = free_spaces.pop(bisect_left(free_spaces, length))
            configuration, num_bins = groups_by_space[free_space].pop()
            items_per_bin = min(free_space // length, remaining)
            filled_bins = min(num_bins, remaining // items_per_bin)
            add_bins(free_space, configuration, num_bins - filled_bins)
            add_bins(
                free_space - items_per_bin * length,
                (*configuration, (length, items_per_bin)),
                filled_bins,
            )
            remaining -= items_per_bin * filled_bins

    plan = Counter()
    for configuration, num_bins in (
        group for groups in groups_by_space.values() for group in groups if group[0]
    ):
        plan[configuration] += num_bins
    return plan
