"""Texts as arrays: words and slices of many texts found and hashed at once.

Tasks that compare texts word by word work on these arrays instead of Python
strings. Equal slices always get equal 64-bit hashes, in every process.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Characters handled together; bounds a task's memory whatever the batch holds.
SLICE_CHARS = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = np.arange(0x110000)
_VALUES = mixed(_CODES + 1)
_LOWERED = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES).astype(np.uint32)
_WHITE = (_CODES == 32) | ((_CODES >= 9) & (_CODES <= 13))
del _CODES
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_CHARS + 1), base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= 8 * SLICE_CHARS:
            _powers[base] = known
    return known[:n]


def slice_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for every pair of bounds, from one running sum."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_MULTIPLIER, len(values)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(_INVERSE, len(values) + 1)[starts])


def code_points(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, a line feed after each, and where each text starts."""
    joined = "\n".join(t or "" for t in texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t or "") + 1 for t in texts], out=starts[1:])
    return codes, starts


def character_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of every given slice of code points."""
    return slice_hashes(_VALUES[codes], starts, ends)


class Words(NamedTuple):
    """Words of several texts in order: hashes, character bounds, and each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def word_bounds(texts: Sequence[str | None], lower: bool = False) -> tuple[np.ndarray, ...]:
    """Code points of all texts, bounds of their words in them, each text's first word and start.

    Words are runs of characters other than ASCII white space; ``lower`` folds
    A-Z. A null text has no words.
    """
    codes, text_starts = code_points(texts)
    if lower:
        codes = _LOWERED[codes]
    white = _WHITE[codes]
    before = np.concatenate(([True], white[:-1]))
    starts, ends = np.flatnonzero(before & ~white), np.flatnonzero(white & ~before)
    return codes, starts, ends, np.searchsorted(starts, text_starts), text_starts


def words(texts: Sequence[str | None], lower: bool = False) -> Words:
    """Hashed words of all texts, their character bounds counted within each text."""
    codes, starts, ends, bounds, text_starts = word_bounds(texts, lower)
    base = np.repeat(text_starts[:-1], np.diff(bounds))
    return Words(character_hashes(codes, starts, ends), starts - base, ends - base, bounds)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive words, windows across texts included."""
    at = np.arange(max(0, len(hashes) - size + 1))
    return slice_hashes(hashes, at, at + size)


def slices(texts: pa.Array, limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` characters; a longer text gets a range of its own."""
    import pyarrow.compute as pc

    total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) + 1)
    start = 0
    while start < len(total):
        used = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, used + limit, "right")))
        yield start, end
        start = end


def whole_keys(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no key is cut between two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(key)
        last = column[-1]
        if column[0] == last and (not held or held[-1].column(key)[-1] == last):
            held.append(batch)
            continue
        keys = column.to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))
        yield pa.Table.from_batches([*held, batch.slice(0, cut)])
        held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held)


def give_back() -> None:
    """Return free memory to the system; worker processes are reused and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)
