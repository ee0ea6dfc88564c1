"""Turning scores into verdicts with labelled rows."""

from __future__ import annotations

import numpy as np


def best_cut(scores: np.ndarray, good: np.ndarray, care: float) -> float:
    """The score from which a document is rejected: where the share of bad
    rows caught, less ``care`` times the share of good rows lost, is highest."""
    order = np.argsort(-scores, kind="stable")
    caught = np.cumsum(~good[order]) / max(1, (~good).sum())
    lost = np.cumsum(good[order]) / max(1, good.sum())
    last = np.append(np.diff(scores[order]) != 0, True)
    gain = np.where(last, caught - care * lost, -np.inf)
    best = int(np.argmax(gain))
    if gain[best] <= 0:
        return np.inf
    below = scores[order][min(best + 1, len(order) - 1)]
    return float((scores[order][best] + below) / 2)
