"""Texts as flat arrays of code points, for NumPy work on many texts at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BLOCK_CHARS = 1 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_blocks(texts: Sequence[str | None], margin: int, chars: int = BLOCK_CHARS) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Consecutive texts joined to blocks of about ``chars`` characters.

    Yields which texts a block holds, its code points, and where each text starts, with the
    end of the last one added.  ``margin`` spaces stand before each text and after the last.  A text
    longer than a block has a block to itself.
    """
    at, gap = 0, " " * margin
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size < chars):
            size += len(texts[end] or "") + margin
            end += 1
        part = [gap + (t or "") for t in texts[at:end]]
        codes = np.frombuffer("".join([*part, gap]).encode("utf-32-le", "surrogatepass"), "<u4")
        yield slice(at, end), codes, np.cumsum([0, *map(len, part)])
        at = end


def gram_hashes(codes: np.ndarray, longest: int) -> list[np.ndarray]:
    """Item n holds, per position, a hash of the n characters ending there."""
    codes = codes.astype(np.uint64) + np.uint64(1)
    hashes = [np.zeros(len(codes), np.uint64)]
    for _ in range(longest):
        longer = codes.copy()
        longer[1:] += hashes[-1][:-1] * MULTIPLIER
        hashes.append(longer)
    return hashes
