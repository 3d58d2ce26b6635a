"""Monotone calibration of raw classifier scores."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Calibration:
    """Maps a raw score to a probability by interpolation between fitted points."""

    scores: np.ndarray
    chances: np.ndarray

    def __call__(self, raw: np.ndarray) -> np.ndarray:
        return np.interp(raw, self.scores, self.chances)


def fit_calibration(
    raw: np.ndarray, label: np.ndarray, weight: np.ndarray | None = None, groups: int = 50
) -> Calibration:
    """Isotonic regression of ``label`` on ``raw`` over ``groups`` equal-count groups.

    Each group's rate has one pseudo-row of the overall rate added, so that it
    never reaches 0 or 1. Without rows every score maps to 0.5.
    """
    raw, label = np.asarray(raw, float), np.asarray(label, float)
    if not len(raw):
        return Calibration(np.zeros(1), np.full(1, 0.5))
    weight = np.ones(len(raw)) if weight is None else np.asarray(weight, float)
    order = np.argsort(raw, kind="stable")
    raw, label, weight = raw[order], label[order], weight[order]
    prior = float((label * weight).sum() / weight.sum())
    # Equal scores stay in one group.
    cuts = np.unique(np.searchsorted(raw, raw[np.linspace(0, len(raw) - 1, groups + 1).astype(int)[1:-1]]))
    starts = np.unique(np.concatenate([[0], cuts]))
    mass = np.add.reduceat(weight, starts)
    at = np.add.reduceat(raw * weight, starts) / mass
    rate = (np.add.reduceat(label * weight, starts) + prior) / (mass + 1)

    merged: list[list[float]] = []
    for m, r, a in zip(mass, rate, at):
        merged.append([m, r, a, a])
        while len(merged) > 1 and merged[-2][1] >= merged[-1][1]:
            m2, r2, _, high = merged.pop()
            m1, r1, low, _ = merged.pop()
            merged.append([m1 + m2, (m1 * r1 + m2 * r2) / (m1 + m2), low, high])
    points = [(a, r) for _, r, low, high in merged for a in ((low, high) if high > low else (low,))]
    scores, chances = map(np.array, zip(*points))
    return Calibration(scores, chances)
