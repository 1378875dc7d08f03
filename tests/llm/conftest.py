"""Helpers of the corpus tests: the session of the other tests and small invented texts."""

from __future__ import annotations

import random

import pytest


@pytest.fixture
def prose():
    """A function that invents ``n`` words from a seed; the words are made up for the tests."""

    def make(seed: int, n: int, vocabulary: int = 5000) -> list[str]:
        rng = random.Random(seed)
        return [f"w{int(rng.paretovariate(0.6)) % vocabulary}x{rng.randrange(9)}" for _ in range(n)]

    return make
