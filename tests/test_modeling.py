"""Cross-validation machinery with a small tree budget: laws between folds, curves and predictions."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from riskroll.plans import  search
from riskroll.sources.tables import read_table


def test_guided_search_beats_random_draws():
    def quality(point):  # a smooth hill in three dimensions
        return float(np.exp(-4 * ((point - np.array([0.3, 0.7, 0.5])) ** 2).sum()))

    rng, wins = np.random.default_rng(1), 0
    for _ in range(10):
        tried = rng.random((8, 3))
        results = np.array([quality(p) for p in tried])
        for _ in range(12):
            pool = rng.random((300, 3))
            best = pool[search.expected_improvement(tried, results, pool).argmax()]
            tried, results = np.vstack([tried, best]), np.append(results, quality(best))
        wins += results.max() > max(quality(p) for p in rng.random((20, 3)))
    assert wins >= 9
