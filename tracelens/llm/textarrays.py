"""Texts as arrays of code points, hashed without a loop over characters.

Helpers for operators that read every character of a corpus inside a task. Letters, marks and
numbers are lower-cased; everything else counts as a gap.
"""

from __future__ import annotations

import functools
import unicodedata

import numpy as np

LAST_LETTER = 0x33480  # no letters or numbers are assigned above
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@functools.cache
def _folding() -> np.ndarray:
    """Lower-cased code of each letter, mark and number; 0 for any other code point."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for code in range(LAST_LETTER):
        if unicodedata.category(chr(code))[0] in "LMN":
            table[code] = ord(chr(code).lower()[0])
    return table


@functools.cache
def _kinds() -> np.ndarray:
    """Kind of each code point: 0 space or control, 1 lower-case or caseless letter or mark,
    2 upper-case letter, 3 number, 4 punctuation, 5 symbol."""
    of = {"L": 1, "M": 1, "N": 3, "P": 4, "S": 5}
    table = np.zeros(0x110000, dtype=np.uint8)
    for code in range(0x20000):
        category = unicodedata.category(chr(code))
        table[code] = 2 if category == "Lu" else of.get(category[0], 0)
    return table


def code_points(texts: list[str]) -> np.ndarray:
    """Code points of all texts, each followed by a line feed."""
    return np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), dtype="<u4")


def kinds_of(codes: np.ndarray) -> np.ndarray:
    return _kinds()[codes]


def folded(texts: list[str], gap: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Folded codes of all texts, each followed by `gap` zeros, and where each text starts."""
    blank = "\n" * gap
    joined = blank.join([*texts, ""]).encode("utf-32-le", "surrogatepass")
    starts = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + gap for t in texts], out=starts[1:])
    return _folding()[np.frombuffer(joined, dtype="<u4")], starts


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=4)
def _powers(size: int, base: np.uint64) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each codes[start:end], from one running sum over all codes.

    The sum weighs position i with BASE**i modulo 2**64; multiplying a difference of sums with the
    inverse power makes equal spans equal wherever they stand.
    """
    size = 1 << int(len(codes) + 1).bit_length()
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * _powers(size, BASE)[: len(codes)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers(size, INVERSE)[starts])


def groups_of(texts: list[str], most: int = 1 << 20) -> list[slice]:
    """Consecutive runs of texts with about `most` characters each, a longer text alone."""
    out, start, held = [], 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > most:
            out.append(slice(start, i))
            start, held = i, 0
        held += len(text)
    return [*out, slice(start, len(texts))] if texts else []


def word_shingles(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words, and the bounds of each text's part of them.

    Words are runs of letters, marks and numbers. A text with fewer words has one shingle of all
    its words, one without words has none.
    """
    codes, starts = folded(texts)
    edges = np.diff(np.concatenate(([False], codes > 0, [False])).view(np.int8))
    begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    words = span_hashes(codes, begin, end)
    first = np.searchsorted(begin, starts)
    counts = np.diff(first)
    padded = np.concatenate((words, np.zeros(width, dtype=np.uint64)))
    last = np.repeat(first[1:], counts)  # where the text of each word ends
    at, rolled = np.arange(len(words)), np.zeros(len(words), dtype=np.uint64)
    for k in range(width):
        rolled = mixed(rolled * BASE + np.where(at + k < last, padded[k : k + len(words)], np.uint64(0)))
    whole = (at + width <= last) | (at == np.repeat(first[:-1], counts))
    bounds = np.concatenate(([0], np.cumsum(whole)))[first]
    return rolled[whole], bounds
