"""Brute-force reference implementations of metrics, for small inputs."""

from collections.abc import Sequence

import numpy as np


def pairwise_auc(scores: Sequence[float], labels: Sequence[int]) -> float | None:
    """Return the fraction of (positive, negative) pairs ranked correctly, counting ties as half."""
    scores = np.asarray(scores, float)
    labels = np.asarray(labels)
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0][None, :]
    if not positives.size or not negatives.size:
        return None
    return float((positives > negatives).mean() + (positives == negatives).mean() / 2)
