"""Maximal scoring segments of a sequence and their statistical significance."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


def maximal_segments(
    positive_scores: Iterable[tuple[int, float]], drift: float
) -> list[tuple[int, int, float]]:
    """Return the first position, last position and score of each maximal segment (Ruzzo and Tompa, 1999).

    ``positive_scores`` holds (position, score) pairs sorted by position; all other positions score
    ``-drift``. Each stack entry stores the cumulative scores before and after its segment, and a pointer
    to the nearest earlier segment that starts from a lower total, which keeps the scan linear.
    """
    stack: list[tuple[int, int, float, float, int]] = []
    total, prev_pos = 0.0, -1
    for pos, score in positive_scores:
        first, start_total = pos, total - drift * (pos - prev_pos - 1)
        total = start_total + score
        prev_pos = pos
        lower_idx = len(stack) - 1
        while True:
            while lower_idx >= 0 and stack[lower_idx][2] >= start_total:
                lower_idx = stack[lower_idx][4]
            if lower_idx < 0 or stack[lower_idx][3] >= total:
                break
            merge_idx = lower_idx
            first, _, start_total, _, lower_idx = stack[merge_idx]
            del stack[merge_idx:]
        stack.append((first, pos, start_total, total, lower_idx))
    return [
        (first, last, end_total - start_total)
        for first, last, start_total, end_total, _ in stack
    ]


@dataclass(frozen=True)
class SegmentNullDistribution:
    """Extreme-value null distribution of segment scores (Karlin and Altschul, 1990).

    Chance segments occur at ``rate`` per token, and their excess over ``floor`` is exponentially
    distributed with mean ``scale``. The maximum score of a text therefore follows a Gumbel distribution.
    """

    rate: float
    floor: float
    scale: float

    @classmethod
    def fit(
        cls, scores: np.ndarray, n_tokens: int, floor: float
    ) -> SegmentNullDistribution:
        """Fit the distribution to the segment scores found in ``n_tokens`` of clean text.

        One pseudo-segment acts as a prior, with scale 1, the theoretical value for exact log-odds.
        """
        n_segments = len(scores) + 1
        return cls(
            n_segments / (n_tokens + 1),
            floor,
            (np.sum(scores - floor) + 1) / n_segments,
        )

    def surprise(self, scores: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
        """Return the surprisal (negative log p-value) of each score for a clean text of ``n_tokens``."""
        log_expected = np.log(self.rate * n_tokens) - (scores - self.floor) / self.scale
        clipped = np.maximum(log_expected, -30)
        return clipped - log_expected - np.log(-np.expm1(-np.exp(clipped)))
