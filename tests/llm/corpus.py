"""Small corpora and plain-Python versions that the operator tests compare with. All texts are made up."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sentence(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def edited(rng: random.Random, text: str, edits: int) -> str:
    """``text`` with some words replaced."""
    w = text.split(" ")
    for _ in range(edits):
        w[rng.randrange(len(w))] = f"e{rng.randrange(10_000)}"
    return " ".join(w)


ODD_TEXTS = [None, "", "  \t ", "one", "One", "two words", "Ünïcode ſtraße K", "a b c d", "a b c d e", "x " * 300,
             "tab\tand\x0bvertical\nlines here now", "no break space stays one word", "\u0000 nul"]
