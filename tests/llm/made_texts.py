"""Texts made up for the tests, and words as the library defines them."""

from __future__ import annotations

import re

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    if lower:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    return WORD.findall(text)


def prose(rng: np.random.Generator, count: int, vocabulary: int = 3000) -> str:
    return " ".join(f"w{i}" for i in rng.integers(0, vocabulary, count))


def changed(rng: np.random.Generator, text: str, places: int) -> str:
    """``text`` with a few words replaced by new ones."""
    found = text.split(" ")
    for i in rng.choice(len(found), places, replace=False):
        found[i] = f"new{rng.integers(1 << 30)}"
    return " ".join(found)
