"""The cube method of balanced sampling (Deville and Tillé, Biometrika 2004), balancing unit count and total size."""

import random

_TOLERANCE = 1e-9


def run_flight_phase(
    probs: list[float], sizes: list[int], rng: random.Random
) -> list[float]:
    """Round all but at most two inclusion probabilities to 0 or 1, preserving both totals and every expected value.

    Each step moves three units along the null space of the two constraints until one reaches 0 or 1: the two largest,
    and a small one to offset them. Large units are thus decided early, and those left for the landing phase tend to be
    small.
    """
    probs = list(probs)
    undecided = sorted(
        (unit for unit, prob in enumerate(probs) if 0 < prob < 1), key=sizes.__getitem__
    )
    while (count := len(undecided)) > 2:
        indices = count - 1, count - 2, count // 5
        active_units = [undecided[i] for i in indices]
        a, b, c = (sizes[unit] for unit in active_units)
        direction = (1, -1, 0) if a == b == c else (b - c, c - a, a - b)
        _random_walk_step(
            probs,
            [(unit, delta) for unit, delta in zip(active_units, direction) if delta],
            rng,
        )
        for i in indices:
            if probs[undecided[i]] in (0, 1):
                del undecided[i]
    return probs


def run_landing_phase(probs: list[float], rng: random.Random) -> list[float]:
    """Sample the (at most two) undecided units with their inclusion probabilities, minimizing joint inclusion.

    This minimizes the error in both totals: the count is off by less than one, and the total size by less than the size
    of the larger unit.
    """
    rounded, draw = list(probs), rng.random()
    for unit, variate in zip(
        (unit for unit, prob in enumerate(probs) if 0 < prob < 1), (draw, 1 - draw)
    ):
        rounded[unit] = float(variate < probs[unit])
    return rounded


def _random_walk_step(
    probs: list[float], direction: list[tuple[int, int]], rng: random.Random
) -> None:
    max_forward = min(((delta > 0) - probs[unit]) / delta for unit, delta in direction)
    max_backward = min((probs[unit] - (delta < 0)) / delta for unit, delta in direction)
    step = (
        max_forward
        if rng.random() * (max_forward + max_backward) < max_backward
        else -max_backward
    )
    for unit, delta in direction:
        new_prob = probs[unit] + step * delta
        probs[unit] = (
            new_prob
            if _TOLERANCE < new_prob < 1 - _TOLERANCE
            else float(round(new_prob))
        )
