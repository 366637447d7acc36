"""Invented text for the tests of the text operators."""

from __future__ import annotations

import random


def prose(seed: int, words: int, vocabulary: int = 5000) -> str:
    """Invented text with few repeated word sequences."""
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))
