"""Balanced sampling with the cube method (Deville and Tillé, 2004), using two balancing variables.

The inclusion probabilities are a point in the unit hypercube, and a sample is a vertex. The
*flight phase* is a random walk from that point towards a vertex that preserves both expected
totals. The *landing phase* rounds the few probabilities that are still fractional.
"""

import numpy as np

# Maximum number of undecided units after the flight phase. Enumerating their roundings is cheap and
# matches the totals much more closely than continuing the flight phase until only two remain.
LANDING_UNITS = 12

_TOLERANCE = 1e-9


def is_undecided(probabilities: np.ndarray) -> np.ndarray:
    """Return a mask of the units whose inclusion probability is strictly between 0 and 1."""
    return (probabilities > 0) & (probabilities < 1)


def run_flight_phase(
    probabilities: np.ndarray,
    sizes: np.ndarray,
    counts: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Decide all but at most ``LANDING_UNITS`` units, preserving expected size and count totals.

    For three units, the cross product of their sizes and counts spans the null space of the two
    constraints. Their probabilities move along it until one reaches 0 or 1, with the sign drawn so
    that each unit's expectation is preserved. Updates are vectorized over disjoint triples.
    """
    probabilities = probabilities.copy()
    while len(undecided := np.flatnonzero(is_undecided(probabilities))) > LANDING_UNITS:
        num_triples = min(len(undecided) // 3, len(undecided) - LANDING_UNITS)
        triples = undecided[: 3 * num_triples].reshape(-1, 3)
        direction = np.cross(sizes[triples], counts[triples])
        # When sizes are proportional to counts, preserving one total also preserves the other.
        is_parallel = ~direction.any(axis=1)
        direction[is_parallel] = np.cross(counts[triples[is_parallel]], [0, 0, 1])

        current = probabilities[triples]
        forward = _max_step_size(current, direction)
        backward = _max_step_size(current, -direction)
        step = np.where(
            rng.random(num_triples) * (forward + backward) < backward,
            forward,
            -backward,
        )
        updated = current + step[:, None] * direction
        is_decided = np.abs(updated - updated.round()) < _TOLERANCE
        probabilities[triples] = np.where(is_decided, updated.round(), updated)
    return probabilities


def land(
    probabilities: np.ndarray, sizes: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Round undecided units to minimize total size error, keeping total count within one unit."""
    probabilities, undecided = probabilities.copy(), np.flatnonzero(
        is_undecided(probabilities)
    )
    if len(undecided):
        vertices = (
            np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided)) & 1
        )
        deltas = vertices - probabilities[undecided]
        is_unbalanced = (
            np.abs(deltas @ counts[undecided]) > counts[undecided].max() + _TOLERANCE
        )
        size_errors = np.abs(deltas @ sizes[undecided]).round(6)
        best_index = np.lexsort(
            (np.abs(deltas).sum(axis=1), size_errors, is_unbalanced)
        )[0]
        probabilities[undecided] = vertices[best_index]
    return probabilities


def _max_step_size(points: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return the largest step along ``direction`` that keeps each point inside the unit cube."""
    distance = np.where(direction > 0, 1 - points, points)
    unbounded = np.full(points.shape, np.inf)
    return np.divide(
        distance, np.abs(direction), out=unbounded, where=direction != 0
    ).min(axis=1)
