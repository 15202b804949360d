"""BagMinHash signatures for bags with integer weights, based on Ertl (2018).

Each unit of an element's weight is a level with a Poisson process of rate 1, whose points are
assigned to random signature components. Each component holds its earliest arrival time over the
levels that the bag covers. The probability that two bags match in a component is therefore exactly
their weighted Jaccard similarity: the sum of minimum weights divided by the sum of maximum weights.

To avoid iterating over every level, a range of levels is treated as one process with their summed
rate, and is split in half only while its first arrival is within the time horizon. A bag therefore
costs about one step per element plus m log m steps for m components, regardless of the weights.
"""

import math
from typing import NamedTuple

import numpy as np

from linemill.llm import arrays

# Use fixed-point times so that their sums do not depend on the other bags in a batch.
_TIME_BITS = 36
_INFINITE_TIME = np.iinfo(np.int64).max

# The initial time horizon leaves a component unset in a fraction of about exp(-margin) of the bags.
_MARGIN = 2.5


class _Processes(NamedTuple):
    """Poisson processes over element levels `[low, low + width)`, with their first arrival times."""

    element: np.ndarray
    low: np.ndarray
    width: np.ndarray
    time: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*(field[indices] for field in self))


def signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Compute a signature of `size` components for each bag, one per row.

    `offsets` splits the distinct 64-bit `elements` and their positive `weights` into bags, which
    must be non-empty. Points are sampled up to a time horizon. Bags with an unset component are
    retried with double the horizon, so the result is the same as with an unbounded horizon.
    """
    result = np.full((len(offsets) - 1, size), _INFINITE_TIME)
    expected_times = (
        size * (math.log(size) + _MARGIN) / arrays.row_sums(weights, offsets)
    )
    horizons = np.ceil(expected_times * 2.0**_TIME_BITS).astype(np.int64)
    pending = np.arange(len(result))
    while len(pending):
        lengths = np.diff(offsets)[pending]
        indices = arrays.ranges(offsets[pending], lengths)
        bag_ids = np.repeat(pending, lengths)
        seeds = arrays.mix64(elements[indices])
        levels = _split_to_single_levels(seeds, weights[indices], horizons[bag_ids])
        _draw_points(
            result,
            bag_ids[levels.element],
            _derive_stream_seeds(seeds, levels),
            levels.time,
            horizons,
        )
        pending = pending[result[pending].max(axis=1) > horizons[pending]]
        horizons *= 2
    return result


def _split_to_single_levels(
    seeds: np.ndarray, weights: np.ndarray, horizons: np.ndarray
) -> _Processes:
    """Split ranges into single covered levels whose first arrival is within the horizon.

    The initial ranges are 0-1, 1-2, 2-4, 4-8 and so on. When a range is split, one half, chosen
    uniformly at random, inherits its first arrival. The other starts a new process from that time.
    """

    def start_processes(
        element: np.ndarray, low: np.ndarray, width: np.ndarray, start_time
    ) -> _Processes:
        processes = _Processes(element, low, width, start_time)
        return processes._replace(
            time=start_time
            + _exponential_wait_times(
                arrays.mix64(_derive_stream_seeds(seeds, processes))
            )
            // width
        )

    n_ranges = np.frexp(weights - 1)[1] + 1
    low = 1 << arrays.ranges(0, n_ranges) >> 1
    active = start_processes(arrays.row_numbers(n_ranges), low, np.maximum(low, 1), 0)
    leaves = []
    while len(active.time):
        in_bounds = (active.time <= horizons[active.element]) & (
            active.low < weights[active.element]
        )
        leaves.append(active.where(in_bounds & (active.width == 1)))
        element, low, width, time = parents = active.where(
            in_bounds & (active.width > 1)
        )
        half = width // 2
        shift = half * (arrays.mix64(~_derive_stream_seeds(seeds, parents)) >> 63).view(
            np.int64
        )
        inherited = _Processes(element, low + shift, half, time)
        active = _joined(
            [inherited, start_processes(element, low + half - shift, half, time)]
        )
    return _joined(leaves)


def _draw_points(
    result: np.ndarray,
    bag_ids: np.ndarray,
    rng_states: np.ndarray,
    times: np.ndarray,
    horizons: np.ndarray,
) -> None:
    """Sample each level's points up to the horizon and update the minima in `result` in place."""
    size = result.shape[1]
    while len(bag_ids):
        n_points = ((horizons[bag_ids] - times) >> _TIME_BITS) + 1
        level_ids = arrays.row_numbers(n_points)
        offsets = arrays.lengths_to_offsets(n_points)
        counters = np.arange(1, offsets[-1] + 1, dtype=np.uint64) * arrays.GOLDEN_GAMMA
        base_states = rng_states - offsets[:-1].view(np.uint64) * arrays.GOLDEN_GAMMA
        bits = arrays.mix64(base_states[level_ids] + counters)
        elapsed = arrays.lengths_to_offsets(_exponential_wait_times(bits))
        times = times - elapsed[offsets[:-1]]
        flat_indices = (bag_ids * size)[level_ids] + (
            (bits.view(np.int64) & 0xFFFF) * size >> 16
        )
        np.minimum.at(result.reshape(-1), flat_indices, times[level_ids] + elapsed[:-1])

        times += elapsed[offsets[1:]]
        active = np.flatnonzero(times <= horizons[bag_ids])
        rng_states = (rng_states + n_points.view(np.uint64) * arrays.GOLDEN_GAMMA)[
            active
        ]
        bag_ids, times = bag_ids[active], times[active]


def _derive_stream_seeds(seeds: np.ndarray, processes: _Processes) -> np.ndarray:
    """Derive each process's seed from its element and level range, independently of the weight."""
    return seeds[processes.element] + (2 * processes.low + processes.width).view(
        np.uint64
    )


def _exponential_wait_times(bits: np.ndarray) -> np.ndarray:
    """Sample exponential waiting times with mean 1 from the upper 48 of 64 random bits."""
    uniform = ((bits >> 16).view(np.int64) + 1) * 2.0**-48
    return (np.log(uniform) * -(2.0**_TIME_BITS)).astype(np.int64)


def _joined(parts: list[_Processes]) -> _Processes:
    return _Processes(*map(np.concatenate, zip(*parts)))
