"""Words of a text for phrase search: runs of digits, letters and non-ASCII characters."""

from __future__ import annotations

import numpy as np

SPACE = 0x20

# One output byte per UTF-8 input byte: A-Z become a-z, digits, a-z and bytes of
# non-ASCII characters stay, everything else separates words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else SPACE
              for b in range(256))


def split_words(text: str | None) -> list[bytes]:
    """The lower-cased words of ``text``, in order; none for a null text."""
    return text.encode().translate(_FOLD).split() if text else []


def phrase_key(words: list[bytes]) -> str:
    """Words joined for search: one character per byte, a space around every word."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def word_ends(key: str) -> np.ndarray:
    """Offsets of the spaces of a phrase key; word i ends before entry i + 1."""
    return np.flatnonzero(np.frombuffer(key.encode("latin-1"), np.uint8) == SPACE)


def character_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of every word in the characters of the original text."""
    raw = text.encode()
    inside = np.frombuffer(raw.translate(_FOLD), np.uint8) != SPACE
    edges = np.diff(np.concatenate(([0], inside.view(np.int8), [0])))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    before = np.concatenate(([0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)))
    return before[starts], before[ends]
