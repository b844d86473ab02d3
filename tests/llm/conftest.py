"""Small frames of made-up rows for the corpus operators."""

from __future__ import annotations

import random

import pytest

WORDS = "river stone garden window morning letter music market silver winter bridge forest candle harbour meadow".split()


@pytest.fixture
def prose():
    """A function that invents plain sentences."""
    chance = random.Random(3)
    return lambda count: " ".join(chance.choice(WORDS) + chance.choice(["", "s", "ed", "ly"]) for _ in range(count))
