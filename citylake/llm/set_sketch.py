"""SetSketch, based on Ertl, 'SetSketch: Filling the Gap between MinHash and HyperLogLog' (2021).

Each element draws one exponentially distributed value per register. A register stores the minimum over the set,
quantized on a logarithmic scale. The sketch of a union is the element-wise maximum of the sketches, and the fraction
of equal registers in two sketches approximates the Jaccard similarity of their sets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from citylake.llm.arrays import GOLDEN_GAMMA, mix64

REGISTER_DTYPE = np.dtype("<u2")
_BISECTION_STEPS = 10


@dataclass(frozen=True)
class SetSketch:
    """Builds and compares sketches with ``size`` registers, quantization ``base`` and exponential ``rate``."""

    size: int = 128
    base: float = 1.001
    rate: float = 20.0

    def of_sets(self, hashes: np.ndarray, set_sizes: np.ndarray) -> np.ndarray:
        """Compute one row of registers per set from the concatenated 64-bit element hashes. Empty sets yield zeros.

        Each element generates its draws in ascending order, as a Poisson process whose points are assigned to random
        registers. It stops once they exceed its set's largest register minimum, so most elements of a large set need
        only a few draws.
        """
        minima = np.full((len(set_sizes), self.size), np.inf)
        set_ids = np.repeat(np.arange(len(set_sizes)), set_sizes)
        times = np.zeros(len(hashes))
        n_draws = 0
        while len(hashes):
            steps = np.arange(n_draws + 1, n_draws + n_draws // 2 + 2, dtype=np.uint64)
            bits = mix64(hashes + steps[:, None] * GOLDEN_GAMMA)
            uniform = ((bits >> np.uint64(24)).view(np.int64) + 0.5) / 2**40
            registers = ((bits.view(np.int64) & (2**24 - 1)) * self.size) >> 24
            points = times - np.cumsum(np.log(uniform), axis=0) / (
                self.rate * self.size
            )
            np.minimum.at(
                minima.reshape(-1),
                (set_ids * self.size + registers).ravel(),
                points.ravel(),
            )
            active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
            hashes = hashes[active]
            set_ids = set_ids[active]
            times = points[-1][active]
            n_draws = n_draws + len(steps)
        return np.clip(
            np.floor(1 - np.log(minima) / math.log(self.base)),
            0,
            np.iinfo(REGISTER_DTYPE).max,
        ).astype(REGISTER_DTYPE)

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the sketch of the union of two sets."""
        return np.maximum(left, right)

    def similarity(
        self,
        left: np.ndarray,
        right: np.ndarray,
        sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> np.ndarray:
        """Return the maximum likelihood estimate of the Jaccard similarity of each pair of sets.

        ``left`` is either one sketch per row of ``right`` or a single sketch. All sets must be non-empty.

        The likelihood models the counts of larger, smaller and equal registers, given both set sizes. The
        log-likelihood is concave, so its maximum is found by bisection on the derivative.
        """
        n_larger = np.count_nonzero(left > right, axis=1)
        n_smaller = np.count_nonzero(left < right, axis=1)
        n_unequal = np.stack([n_larger, n_smaller])
        n_equal = self.size - n_larger - n_smaller
        left_fraction = sizes / (sizes + right_sizes)
        fractions = np.stack([left_fraction, 1 - left_fraction])
        estimate = step = (fractions / fractions[::-1]).min(axis=0) / 2
        for _ in range(_BISECTION_STEPS):
            log_arg = 1 - (fractions - fractions[::-1] * estimate) * (1 - 1 / self.base)
            probs = -np.log(log_arg) / math.log(self.base)
            slope = (
                fractions[::-1]
                / log_arg
                * (n_equal / (1 - probs.sum(axis=0)) - n_unequal / probs)
            ).sum(axis=0)
            step = step / 2
            estimate = estimate + np.copysign(step, slope)
        return estimate

    def lowest_estimate(self, similarity: float) -> float:
        """Return a probabilistic lower bound on estimates: ``similarity`` minus six standard errors and two registers."""
        return (
            similarity
            - 6 * math.sqrt(similarity * (1 - similarity) / self.size)
            - 2 / self.size
        )

    def band_width(self, similarity: float, max_miss_rate: float) -> int:
        """Return the most registers per LSH band that keep the false negative rate within ``max_miss_rate``."""
        widths = range(1, self.size + 1)
        valid_widths = [
            width
            for width in widths
            if (1 - similarity**width) ** (self.size // width) <= max_miss_rate
        ]
        if not valid_widths:
            raise ValueError(
                f"{self.size} registers are too few to find sets of similarity {similarity}"
            )
        return max(valid_widths)
