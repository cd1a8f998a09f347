"""Terms of texts: longest runs of letters, digits and characters beyond ASCII, with A to Z in
lower case."""

from __future__ import annotations

import re
from collections.abc import Iterator

_LETTERS = {*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)}
_SPACED = bytes(c if c in _LETTERS else 32 for c in bytes(range(256)).lower())
_TERM = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
# Bytes of text whose terms are held at once.
SLICE = 1 << 20


def spaced(text: str) -> bytes:
    """``text`` in UTF-8 with its terms in lower case and a space for every other character."""
    return text.encode("utf-8").translate(_SPACED)


def term_slices(text: str) -> Iterator[list[bytes]]:
    """All terms of ``text`` in order, some at a time."""
    raw = spaced(text)
    begin = 0
    while begin < len(raw):
        end = raw.find(b" ", begin + SLICE)
        end = len(raw) if end < 0 else end
        yield raw[begin:end].split()
        begin = end


def term_ends(text: str) -> Iterator[int]:
    """Where each term of ``text`` ends, in characters."""
    return (match.end() for match in _TERM.finditer(text))
