"""Document fingerprints from the phrases of a Lempel-Ziv parse.

A compressor of the Lempel-Ziv family cuts a text into phrases, each one character
longer than a phrase it has seen before.  Texts that would compress well together share
many phrases.  A fingerprint keeps the smallest hashes of a text's phrase set, from which the
overlap of two sets is estimated without the texts.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.llm.characters import MULTIPLIER, text_blocks
from shoplens.llm.repeated_parts import bound

HASHES = 64
# Phrases after which a very long text goes on with an empty dictionary, which bounds the memory of its parse.
DICTIONARY_PHRASES = 1 << 18
BASE = 0xD6E8FEB86659FD93


def phrase_ends(text: Iterable[str], dictionary_phrases: int = DICTIONARY_PHRASES) -> list[int]:
    """Positions of the last characters of the phrases of ``text``; an unfinished phrase at the end is a known one."""
    ends = []
    root = node = {}
    full = dictionary_phrases
    for i, character in enumerate(text):
        if character in node:
            node = node[character]
        else:
            node[character] = {}
            ends.append(i)
            if len(ends) == full:
                root, full = {}, full + dictionary_phrases
            node = root
    return ends


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """31-bit hashes of the character runs from ``starts`` up to, not including, ``ends``."""
    powers = np.full(len(codes) + 1, BASE, np.uint64)
    inverses = np.full(len(codes) + 1, pow(BASE, -1, 1 << 64), np.uint64)
    powers[0] = inverses[0] = 1
    running = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * np.cumprod(powers)[:-1], out=running[1:])
    mixed = (running[ends] - running[starts]) * np.cumprod(inverses)[starts] * MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return (mixed * MULTIPLIER) >> np.uint64(33)


def fingerprints(texts: list[str | None], hashes: int = HASHES) -> pa.ListArray:
    """The ``hashes`` smallest phrase hashes of every text, ascending."""
    values, sizes = [], []
    for part, codes, starts in text_blocks(texts, 0):
        parsed = [np.array(phrase_ends(text or ""), np.int64) + 1 for text in texts[part]]
        text_of = np.repeat(np.arange(len(parsed)), [len(p) for p in parsed])
        ends = np.concatenate(parsed) + starts[text_of]
        # A phrase starts where the one before ended, or where its text starts.
        opens = np.maximum(np.concatenate(([0], ends[:-1])), starts[text_of]) if len(ends) else ends
        keys = np.unique((text_of.astype(np.uint64) << np.uint64(32)) | span_hashes(codes, opens, ends))
        own = (keys >> np.uint64(32)).astype(np.int64)
        first = np.searchsorted(own, np.arange(len(parsed) + 1))
        kept = np.arange(len(keys)) - first[own] < hashes
        values.append((keys[kept] & np.uint64(0xFFFFFFFF)).astype(np.int32))
        sizes.append(np.minimum(np.diff(first), hashes))
    ends = np.cumsum(np.concatenate([[0], *sizes])).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(values) if values else np.zeros(0, np.int32))


def phrase_fingerprint(text: Column | str, hashes: int = HASHES) -> Column:
    """Fingerprint of each text: up to ``hashes`` positive integers, ascending.

    The whole text counts.  Equal texts have equal fingerprints; null and empty texts have an empty one.
    """

    @F.arrow_udf("array<int>")
    def parsed(batch: pa.Array) -> pa.Array:
        return fingerprints(batch.to_pylist(), hashes)

    return parsed(text)


def likeness(a: Column | str, b: Column | str, hashes: int = HASHES) -> Column:
    """Estimated share of the phrases of two texts that both have, from 0 to 1; 1 if neither has any.

    Both fingerprints must keep ``hashes`` numbers.  The estimate is exact while the texts together have no more phrases.
    """
    def share(union: Column) -> Column:
        shared = F.filter(F.array_intersect(a, b), lambda h: h <= F.element_at(union, -1))
        return F.when(F.size(union) == 0, 1.0).otherwise(F.size(shared) / F.size(union))

    return bound(F.slice(F.sort_array(F.array_union(a, b)), 1, hashes), share)
