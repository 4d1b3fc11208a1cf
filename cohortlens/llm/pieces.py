"""Texts cut into the pieces that a byte-level BPE tokenizer encodes one by one.

A tokenizer of this kind first splits a text by
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``
and then merges bytes inside each piece only. So what is known of a piece holds
wherever the piece stands, and a task works each distinct piece out once.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Sequence
from functools import cache

import numpy as np

from cohortlens.llm import arrays

#: Distinct pieces that a task remembers; beyond, it starts anew.
REMEMBERED = 1 << 19
_LETTER, _NUMBER, _OTHER, _WHITE, _END = range(5)
#: White space besides the Unicode separators (category Z).
_CONTROL_SPACE = (9, 10, 11, 12, 13, 0x85)


@cache
def _classes() -> np.ndarray:
    first = [unicodedata.category(chr(c))[0] for c in range(0x110000)]
    kinds = np.array(first)
    classes = np.select([kinds == "L", kinds == "N", kinds == "Z"], [_LETTER, _NUMBER, _WHITE], _OTHER).astype(np.uint8)
    classes[list(_CONTROL_SPACE)] = _WHITE
    return classes


def piece_bounds(codes: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bounds of the pieces of texts joined by one character each, and each text's first piece."""
    kind = _classes()[codes]
    kind[text_starts[1:] - 1] = _END
    start = np.ones(len(kind), bool)
    start[1:] = (kind[1:] != kind[:-1]) & ((kind[1:] >= _WHITE) | (codes[:-1] != 32) | (kind[:-1] != _WHITE))
    start |= kind == _END
    # The last of several white characters goes with, or stands alone before, the next word.
    start[:-1] |= (kind[:-1] == _WHITE) & (kind[1:] < _WHITE)
    quotes = np.flatnonzero((codes == 39) & start)
    for ending in ("s", "t", "re", "ve", "m", "ll", "d"):
        at = quotes[quotes + len(ending) + 1 < len(codes)]
        for i, letter in enumerate(ending):
            at = at[codes[at + i + 1] == ord(letter)]
        start[at + 1] = False
        start[at + len(ending) + 1] |= kind[at + len(ending) + 1] == _LETTER
    starts = np.flatnonzero(start)
    ends = np.append(starts[1:], len(codes))
    inside = kind[starts] != _END
    starts, ends = starts[inside], ends[inside]
    return starts, ends, np.searchsorted(starts, text_starts)


class PieceTable:
    """Numbers for distinct pieces; ``learn`` is called once with the new ones, in order."""

    def __init__(self, learn: Callable[[list[str]], None], forget: Callable[[], None]):
        self.learn, self.forget = learn, forget
        self.hashes, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def look_up(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of every piece of the texts, and each text's first piece."""
        codes, text_starts = arrays.code_points(texts)
        starts, ends, bounds = piece_bounds(codes, text_starts)
        hashes, first, inverse = np.unique(
            arrays.character_hashes(codes, starts, ends), return_index=True, return_inverse=True
        )
        if len(self.hashes) > REMEMBERED:
            self.forget()
            self.hashes, self.numbers = self.hashes[:0], self.numbers[:0]
        at = np.searchsorted(self.hashes, hashes)
        new = np.append(self.hashes, 0)[at] != hashes
        new |= at == len(self.hashes)
        if new.any():
            joined = "\n".join(texts)
            self.learn([joined[starts[i] : ends[i]] for i in first[new]])
            fresh = len(self.numbers) + np.arange(new.sum())
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.numbers = np.insert(self.numbers, at[new], fresh)
            at = np.searchsorted(self.hashes, hashes)
        return self.numbers[at][inverse], bounds


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file.

    Visible Latin-1 characters stand for themselves, the other bytes in order
    for the characters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def special_strings(tokenizer_json: str) -> list[str]:
    """Strings that the tokenizer takes as one token wherever they stand."""
    return [token["content"] for token in json.loads(tokenizer_json)["added_tokens"]]
