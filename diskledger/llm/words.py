"""Hashes of words and of runs of words, computed for many texts at a time.

A word is a run of characters other than ASCII white space, taken as written.
All hashes depend on the words alone, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

_BASE = np.uint64(0x100000001B3)  # odd, so that it has an inverse modulo 2**64
_BASE_INVERSE = np.uint64(pow(0x100000001B3, -1, 2**64))
_ODD = np.array([pow(0x9E3779B97F4A7C15, 2 * i + 1, 2**64) for i in range(64)], np.uint64)
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])

AS_WRITTEN = np.arange(256, dtype=np.uint8)
#: ASCII letters in lower case; ASCII signs separate words.
LETTERS_ONLY = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in (ord(chr(b).lower()) if b < 128 else b for b in range(256))], np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that any of them can be used alone."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(over="ignore"):
        return tuple(np.concatenate(([np.uint64(1)], np.full(n - 1, b, np.uint64))).cumprod() for b in (_BASE, _BASE_INVERSE))


def slices(texts: list[str], chars: int = 1 << 20) -> Iterator[tuple[int, list[str]]]:
    """(first index, texts) of runs of about ``chars`` characters, which bounds what is held at a time."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text) + 1
        if held >= chars or i - first == 65_535:
            yield first, texts[first : i + 1]
            first, held = i + 1, 0
    if first < len(texts):
        yield first, texts[first:]


def word_hashes(texts: list[str], spelling: np.ndarray = AS_WRITTEN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of every word of ``texts`` in order, the index of its text, and its first byte in that text.

    ``spelling`` says for each byte which one counts in its place.
    """
    raw = [t.encode("utf-8", "replace") for t in texts]
    data = spelling[np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)]
    space = _SPACE[data]
    begins = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    if not len(begins):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), begins
    size = 1 << int(len(data) - 1).bit_length()
    power, inverse = _powers(max(size, 2))
    with np.errstate(over="ignore"):
        terms = (data.astype(np.uint64) + np.uint64(1)) * power[: len(data)]
        terms[space] = 0
        hashes = mix(np.add.reduceat(terms, begins) * inverse[begins])
    starts = np.cumsum([0, *(len(r) + 1 for r in raw)])
    owner = np.searchsorted(starts, begins, side="right") - 1
    return hashes, owner, begins - starts[owner]


def run_hashes(words: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside a text, and the index of each run's first word.

    A text of fewer than ``n`` words has one run, of all its words.
    """
    count = len(words)
    total, whole = np.zeros(count, np.uint64), np.zeros(count, bool)
    with np.errstate(over="ignore"):
        for j in range(n):
            m = count - j
            same = text[j:] == text[:m] if m > 0 else np.zeros(0, bool)
            total[: max(m, 0)] += np.where(same, words[j:] * _ODD[j], np.uint64(0))
            whole = np.zeros(count, bool)
            whole[: max(m, 0)] = same
        first = np.ones(count, bool)
        first[1:] = text[1:] != text[:-1]
        at = np.flatnonzero(whole | first)
        return mix(total[at]), at


def shingles(texts: list[str], n: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text index, hash, count) of every different run of ``n`` words in each text, ordered by text.

    The hashes have 48 bits; index and hash are sorted as one number, which
    takes up to 65,536 texts, as :func:`slices` deals them.
    """
    words, text, _ = word_hashes(texts)
    runs, at = run_hashes(words, text, n)
    keys = np.sort((text[at].astype(np.uint64) << np.uint64(48)) | (runs >> np.uint64(16)))
    begins = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(begins, len(keys)))
    keys = keys[begins]
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1), counts
