"""BagMinHash signatures, whose per-slot collision probability equals the weighted Jaccard similarity.

See Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets" (KDD 2018). Weights are
integers. Each unit of an element's weight is a Poisson process of rate 1, seeded by the element, whose
points are assigned to random slots. Each slot stores its earliest point. Two bags match in a slot if
and only if the earliest point of their union comes from a shared unit.

Units are never enumerated. Each weight range (0, 1], (1, 2], (2, 4], (4, 8], ... is a single merged
process, which is bisected only when it has a point early enough to affect the signature.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    MIX_MULTIPLIER_1,
    MIX_MULTIPLIER_2,
    mix64,
    lengths_to_parent_indices,
    concat_ranges,
)

EMPTY_SLOT = np.iinfo(np.uint64).max
# Points are sampled up to a time horizon at which all slots are filled with probability 1 - exp(-MARGIN).
MARGIN = 3
# When few processes remain, each samples several points per step, for about this many in total.
POINTS_PER_STEP = 2**13


def compute_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, n_slots: int
) -> np.ndarray:
    """Compute a signature of `n_slots` 32-bit values for each bag.

    Bag i contains the distinct hashes `elements[offsets[i] : offsets[i + 1]]`, with positive integer
    `weights`. Each signature depends only on its own bag. Empty bags have equal signatures.
    """
    n_bags = len(offsets) - 1
    bag_ids = lengths_to_parent_indices(np.diff(offsets))
    total_weights = np.bincount(bag_ids, weights, n_bags)
    horizons = n_slots * (math.log(n_slots) + MARGIN) / np.maximum(total_weights, 1)
    # Pack each point's time into the high 32 bits and its ID into the low 32, so the minimum is the earliest.
    min_points = np.full(n_bags * n_slots, EMPTY_SLOT)
    while len(bag_ids):
        for point_bag_ids, random_bits, times in _generate_unit_points(
            *_split_into_unit_weights(bag_ids, elements, weights, horizons), horizons
        ):
            point_ids = random_bits & np.uint64(2**32 - 1)
            slots = (point_ids * np.uint64(n_slots) >> 32).astype(np.int64)
            packed_points = (
                times.astype(np.float32).view(np.uint32).astype(np.uint64) << 32
                | point_ids
            )
            np.minimum.at(min_points, point_bag_ids * n_slots + slots, packed_points)
        needs_retry = (min_points.reshape(n_bags, n_slots) == EMPTY_SLOT).any(axis=1)[
            bag_ids
        ]
        bag_ids = bag_ids[needs_retry]
        elements = elements[needs_retry]
        weights = weights[needs_retry]
        horizons *= 2
    return min_points.astype(np.uint32).reshape(n_bags, n_slots)


def _split_into_unit_weights(
    bag_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray, horizons: np.ndarray
) -> list[np.ndarray]:
    """Return the bag ID, seed and first arrival time of each weight unit with a point before the horizon."""
    n_ranges = np.frexp(weights - 1)[1] + 1
    element_idx, levels = lengths_to_parent_indices(n_ranges), concat_ranges(
        0, n_ranges
    )
    low = 1 << levels >> 1
    width = np.maximum(low, 1)
    seeds = mix64(elements[element_idx] + levels.astype(np.uint64) * GOLDEN_GAMMA)
    times = _sample_exponential(seeds) / width

    units = []
    while len(element_idx):
        active_idx = np.flatnonzero(
            (times < horizons[bag_ids[element_idx]]) & (low < weights[element_idx])
        )
        unit_idx, split_idx = (
            active_idx[width[active_idx] == 1],
            active_idx[width[active_idx] > 1],
        )
        units.append((bag_ids[element_idx[unit_idx]], seeds[unit_idx], times[unit_idx]))

        # Assign the point to either half with equal probability. The other half restarts from that time.
        element_idx, low, width, seeds, times = (
            column[split_idx] for column in (element_idx, low, width >> 1, seeds, times)
        )
        in_upper_half = (seeds & 1).astype(np.int64)
        sibling_seeds = mix64(seeds ^ MIX_MULTIPLIER_2)
        low = np.concatenate(
            [low + width * in_upper_half, low + width * (1 - in_upper_half)]
        )
        times = np.concatenate(
            [times, times + _sample_exponential(sibling_seeds) / width]
        )
        seeds = np.concatenate([mix64(seeds ^ MIX_MULTIPLIER_1), sibling_seeds])
        element_idx, width = np.tile(element_idx, 2), np.tile(width, 2)
    return [np.concatenate(column) for column in zip(*units)]


def _generate_unit_points(
    bag_ids: np.ndarray, seeds: np.ndarray, times: np.ndarray, horizons: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the bag IDs, random bits and arrival times of all the units' points before the horizon."""
    yield bag_ids, seeds, times
    while len(bag_ids):
        steps = np.arange(1, POINTS_PER_STEP // len(bag_ids) + 2, dtype=np.uint64)
        next_seeds = seeds + GOLDEN_GAMMA * steps[:, None]
        random_bits = mix64(next_seeds)
        next_times = _sample_exponential(random_bits)
        next_times[0] += times
        if len(steps) > 1:
            np.cumsum(next_times, axis=0, out=next_times)
        before_horizon = next_times < horizons[bag_ids]
        point_idx = np.flatnonzero(before_horizon)
        yield bag_ids[point_idx % len(bag_ids)], random_bits.ravel()[
            point_idx
        ], next_times.ravel()[point_idx]
        active_idx = np.flatnonzero(before_horizon[-1])
        bag_ids = bag_ids[active_idx]
        seeds = next_seeds[-1, active_idx]
        times = next_times[-1, active_idx]


def _sample_exponential(random_bits: np.ndarray) -> np.ndarray:
    """Sample exponential waiting times with mean 1 from the high 32 bits of random 64-bit integers."""
    return -np.log(((random_bits >> 32).astype(np.int64) + 0.5) * 2.0**-32)
