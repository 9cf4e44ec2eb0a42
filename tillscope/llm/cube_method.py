"""Balanced sampling of the units within one task, using the cube method (Deville and Tillé, 2004).

The inclusion probabilities form a point in a hypercube whose vertices are the possible samples. Each flight step moves
randomly forward or backward along a direction that preserves the expected word and document counts, until a probability
reaches 0 or 1. The two moves are weighted to preserve every unit's expected value. With two constraints, a direction
exists while at least three units are undecided, so the landing phase rounds at most two.
"""

from itertools import product

import numpy as np

# Probabilities within this tolerance of 0 or 1 are rounded to that value.
DECIDED_TOLERANCE = 1e-9
# A unit is fixed by the constraints if projection retains less than this fraction of a perturbation to it.
PINNED_TOLERANCE = 1e-6


def find_undecided_units(probs: np.ndarray) -> np.ndarray:
    """Return the indices of units whose inclusion probability is strictly between 0 and 1."""
    return np.flatnonzero((probs > 0) & (probs < 1))


def _take_flight_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row of undecided probabilities along or against its direction until it reaches a face of the cube."""
    with np.errstate(divide="ignore"):
        forward = (np.where(directions > 0, 1 - probs, probs) / abs(directions)).min(
            axis=1
        )
        backward = (np.where(directions > 0, probs, 1 - probs) / abs(directions)).min(
            axis=1
        )
    steps = np.where(
        rng.random(len(probs)) * (forward + backward) < backward, forward, -backward
    )
    updated = probs + steps[:, None] * directions
    return np.where(
        abs(updated - np.rint(updated)) < DECIDED_TOLERANCE, np.rint(updated), updated
    )


def run_flight_in_triples(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator, until: int
) -> None:
    """Run the flight phase in place on batches of disjoint triples, leaving at most `max(until, 2)` units undecided."""
    while (surplus := len(units := find_undecided_units(probs)) - max(until, 2)) > 0:
        triples = units[: 3 * min(len(units) // 3, surplus)].reshape(-1, 3)
        # The cross product of a triple's sizes with (1, 1, 1) is orthogonal to both constraints.
        directions = np.cross(sizes[triples], np.ones(3))
        directions[~directions.any(axis=1)] = (1, -1, 0)
        probs[triples] = _take_flight_step(probs[triples], directions, rng)


def run_flight_largest_first(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> None:
    """Run the flight phase in place, largest unit first, until at most two units are undecided.

    Each step perturbs the largest undecided unit and adjusts all the others to compensate. Within a triple, a very long
    document's probability can barely change, so it would be left for the landing phase to round.
    """
    while len(units := find_undecided_units(probs)) > 2:
        variances = probs[units] * (1 - probs[units])
        centred = sizes[units] - np.average(sizes[units], weights=variances)
        slopes = (
            centred / (variances @ centred**2)
            if np.ptp(sizes[units])
            else np.zeros(len(units))
        )
        projection_diagonal = 1 - variances * (1 / variances.sum() + slopes * centred)
        pivot = np.argmax(
            np.where(projection_diagonal > PINNED_TOLERANCE, sizes[units], -1)
        )
        # Project the perturbation onto the null space. Nearly decided units receive the smallest adjustments.
        direction = -variances * (1 / variances.sum() + slopes * centred[pivot])
        direction[pivot] += 1
        probs[units] = _take_flight_step(probs[None, units], direction[None], rng)[0]


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> None:
    """Round the remaining undecided units in place, minimising word count error and then document count error."""
    units = find_undecided_units(probs)

    def compute_errors(vertex: tuple[int, ...]) -> tuple[float, float]:
        delta = np.array(vertex) - probs[units]
        return round(abs(delta @ sizes[units]), 6), abs(delta.sum())

    probs[units] = min(product((0, 1), repeat=len(units)), key=compute_errors)
