"""Words of many texts at once, as numpy arrays.

A word is a longest run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return. Texts are hashed in slices, so memory depends on the slice size
and the longest text, not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

SPACES = b" \t\n\x0b\x0c\r"
IS_SPACE = np.isin(np.arange(256), np.frombuffer(SPACES, np.uint8))
# UTF-8 bytes that begin a character.
BEGINS_CHAR = (np.arange(256) & 0xC0) != 0x80
# Bytes of text taken together.
SLICE_BYTES = 1 << 20

_random = np.random.default_rng(20_250_101)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_CODES[IS_SPACE] = 0
_PLACES = _random.integers(0, 2**63, 1 << 12, dtype=np.uint64) | np.uint64(1)


class Words(NamedTuple):
    """``hashes`` and ``text`` (index into the slice) of each word, in order; ``data`` is the
    texts' bytes with a space after each, ``begins`` where each text starts in it."""

    hashes: np.ndarray
    text: np.ndarray
    data: np.ndarray
    begins: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: list[str | None], most: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive runs of ``texts`` as UTF-8 of about ``most`` bytes, each with the index of
    its first text. Null texts are empty."""
    first, held, size = 0, [], 0
    for text in texts:
        raw = (text or "").encode("utf-8")
        if held and size + len(raw) > most:
            yield first, held
            first, held, size = first + len(held), [], 0
        held.append(raw)
        size += len(raw) + 1
    if held:
        yield first, held


def hash_words(raw: list[bytes], lower: bool = False, head: int | None = None) -> Words:
    """Hash every word of ``raw``, or only its first ``head`` bytes; ``lower`` first lower-cases
    A to Z."""
    joined = b" ".join(raw) + b" "
    data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
    begins = np.concatenate(([0], np.cumsum([len(r) + 1 for r in raw])[:-1])).astype(np.int64)
    space = IS_SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    hashes = np.empty(len(starts), np.uint64)
    # Long slices are hashed in parts that begin at a word.
    cut = 0
    while cut < len(starts):
        upto = max(cut + 1, int(np.searchsorted(starts, starts[cut] + 2 * SLICE_BYTES)))
        low = starts[cut]
        high = starts[upto] if upto < len(starts) else len(data)
        own = starts[cut:upto] - low
        place = np.arange(high - low) - np.repeat(own, np.diff(np.append(own, high - low)))
        # Beyond the table of places, the turn a place belongs to takes part as well.
        code = _BYTE_CODES[data[low:high]] * (_PLACES[place & 0xFFF] + (place >> 12).astype(np.uint64) * np.uint64(2))
        if head:
            code[place >= head] = 0
        hashes[cut:upto] = np.add.reduceat(code, own)
        cut = upto
    return Words(mix(hashes), np.searchsorted(begins, starts, side="right") - 1, data, begins)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` consecutive words of one text, and the index of its first
    word."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    code = np.zeros(n, np.uint64)
    for k in range(size):
        code = code * np.uint64(0x9E3779B97F4A7C15) + words.hashes[k : k + n]
        code ^= code >> np.uint64(29)
    at = np.flatnonzero(words.text[:n] == words.text[size - 1 :])
    return mix(code[at]), at


def per_text(flags: np.ndarray, words: Words) -> np.ndarray:
    """Number of set bytes of ``words.data`` in each text."""
    return np.add.reduceat(flags, words.begins, dtype=np.int64)
