"""Documents made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ["river", "stone", "cloud", "amber", "field", "quiet", "north", "lamp", "paper", "glass", "été", "straße", "niño", "tide"]


def prose(seed: int, n: int) -> list[str]:
    """n random words; two seeds share hardly any run of five."""
    draw = random.Random(seed)
    return [draw.choice(WORDS) + str(draw.randint(0, 99)) for _ in range(n)]


def rows(texts: list, start: int = 0) -> list[tuple]:
    return [(start + i, text, "en" if i % 3 else "de", f"s{i % 4}", len(text or "")) for i, text in enumerate(texts)]
