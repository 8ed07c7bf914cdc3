"""Texts as numpy arrays: code points, word boundaries and 64-bit hashes of whole batches.

Every function works on many texts at once, laid end to end, so that tasks spend their
time in vectorised steps and not in loops over characters or words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Characters worked on at a time. Temporary arrays are a few dozen times as large and stay small at this size.
CHUNK_CHARS = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.zeros(33, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def text_chunks(
    texts: pa.Array, limit: int = CHUNK_CHARS
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first, last, codes, starts)`` for runs of rows of about ``limit`` characters.

    ``codes`` holds the code points of rows ``first`` to ``last`` (exclusive) end to end and
    ``starts`` has one offset more than there are rows. A null is an empty text. A text
    longer than the limit is never cut: it gets a chunk of its own.
    """
    for first, rows in row_runs(texts, limit, len):
        codes = np.frombuffer("".join(rows).encode("utf-32-le", "surrogatepass"), np.uint32)
        starts = np.zeros(len(rows) + 1, np.int64)
        np.cumsum([len(row) for row in rows], out=starts[1:])
        yield first, first + len(rows), codes, starts


def row_runs(texts: pa.Array, limit: int, size: Callable[[str], int]) -> Iterator[tuple[int, list[str]]]:
    """``(first row, texts)`` for runs of rows with a total ``size`` of at most ``limit``, or one larger row.

    Only one run at a time is turned into Python strings.
    """
    first, rows, held = 0, [], 0
    for number, value in enumerate(texts):
        text = value.as_py() or ""
        if rows and held + size(text) > limit:
            yield first, rows
            first, rows, held = number, [], 0
        rows.append(text)
        held += size(text)
    if rows:
        yield first, rows


def lower_ascii(codes: np.ndarray) -> np.ndarray:
    """``codes`` with A-Z in lower case and everything else as it is."""
    return codes + (((codes >= 65) & (codes <= 90)) * np.uint32(32))


@lru_cache(maxsize=2)
def _plain_table(digits: bool) -> np.ndarray:
    """The lower-case form of each letter below U+10000, and a space for everything else."""
    keep = str.isalnum if digits else str.isalpha
    lowered = (chr(i).lower() for i in range(1 << 16))
    return np.array([ord(c[0]) if keep(c[0]) else 32 for c in lowered], np.uint32)


def plain(codes: np.ndarray, digits: bool = False) -> np.ndarray:
    """``codes`` with letters (and digits, if asked) in lower case and all else as spaces.

    Characters beyond U+FFFF stay as they are.
    """
    table = _plain_table(digits)
    return np.where(codes < len(table), table[np.minimum(codes, len(table) - 1)], codes)


def text_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each text; empty texts have 0."""
    total = np.zeros(len(values) + 1, np.float64)
    np.cumsum(values, out=total[1:])
    return total[starts[1:]] - total[starts[:-1]]


def words(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every word, and how many words precede each text.

    Words are runs of anything but space, tab, line feed, vertical tab, form feed and
    carriage return; they never cross from one text into the next.
    """
    solid = ~_IS_SPACE[np.minimum(codes, 32)]
    solid[codes > 32] = True
    fresh = np.zeros(len(codes) + 1, bool)
    fresh[starts] = True
    before = np.zeros(len(codes), bool)
    before[1:] = solid[:-1]
    begins = np.flatnonzero(solid & (~before | fresh[:-1]))
    after = np.zeros(len(codes), bool)
    after[:-1] = solid[1:]
    ends = np.flatnonzero(solid & (~after | fresh[1:])) + 1
    return begins, ends, np.searchsorted(begins, starts)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and their inverses."""
    with np.errstate(over="ignore"):
        up = np.full(size, _BASE, np.uint64)
        up[0] = 1
        down = np.full(size, pow(_BASE, -1, 2**64), np.uint64)
        down[0] = 1
        return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits of the result."""
    with np.errstate(over="ignore"):
        values = values ^ (values >> np.uint64(32))
        values = values * np.uint64(0xD6E8FEB86659FD93)
        values ^= values >> np.uint64(32)
        values *= np.uint64(0xD6E8FEB86659FD93)
        return values ^ (values >> np.uint64(32))


def span_hashes(codes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span ``codes[begin:end]``; equal spans hash alike wherever they lie."""
    up, down = _powers(1 << max(18, int(len(codes)).bit_length()))
    with np.errstate(over="ignore"):
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes + np.uint64(1)) * up[: len(codes)], out=sums[1:])
        return mix((sums[ends] - sums[begins]) * down[begins] + (ends - begins).astype(np.uint64))


def gram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of every string of ``size`` characters in ``codes``."""
    if len(codes) < size:
        return np.zeros(0, np.uint64)
    up, down = _powers(1 << max(18, int(len(codes)).bit_length()))
    with np.errstate(over="ignore"):
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes + np.uint64(1)) * up[: len(codes)], out=sums[1:])
        hashes = sums[size:] - sums[:-size]
        hashes *= down[: len(hashes)]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        return hashes


def pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of ordered pairs of hashes."""
    with np.errstate(over="ignore"):
        return mix(left * np.uint64(0xA24BAED4963EE407) + right * np.uint64(0x9FB21C651E98DF25))
