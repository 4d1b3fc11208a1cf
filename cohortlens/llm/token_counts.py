"""Token counts without tokens: the tokenizer compiled into a finite-state transducer.

Byte-pair encoding gives every beginning of a piece one last token, and which
token ends there depends only on the tokens that end where it starts. A state
holds, for each place where a token may still be open, how far that token has
come and which token stands before. Each transition reads one byte and is
annotated with the change in the number of tokens. States are compiled when a
text first needs them.

A long text is cut anywhere into chunks. A chunk's state map has the count
between its first and last sure token border and the open text on both sides;
maps are joined pairwise, in any grouping.
"""

from __future__ import annotations

import json
import re
import threading
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm import arrays
from cohortlens.llm.pieces import PieceTable, byte_letters, special_strings

_NONE = -1
#: A change in the number of tokens, which is less than a token is long, as a positive number.
_BITS = 12
_ZERO, _MASK = 1 << 11, (1 << 12) - 1
#: Seconds without another task after which a worker drops what it has compiled.
IDLE_SECONDS = 3


class TokenTransducer:
    """Counts the tokens of a piece, one transition a byte.

    Pairs and triples are kept as single integers: a worker holds hundreds of
    thousands of them.
    """

    def __init__(self, tokenizer_json: str):
        letters = byte_letters()
        numbers = dict(letters)
        self.parts: list[tuple[int, int]] = [(_NONE, _NONE)] * 256
        self.joined: dict[tuple[int, int], int] = {}
        self.next_node: dict[int, int] = {}
        self.token_at: list[int] = [_NONE]
        self.open: list[bool] = [False]
        for byte in range(256):
            self._add(bytes([byte]), byte)
        for left, right in json.loads(tokenizer_json)["model"]["merges"]:
            pair = numbers[left], numbers[right]
            number = numbers.setdefault(left + right, len(self.parts))
            self.joined.setdefault(pair, number)
            if number == len(self.parts):
                self.parts.append(pair)
                self._add(bytes(letters[x] for x in left + right), number)
        self.forget()

    def forget(self) -> None:
        """Drop all compiled states."""
        self.states: dict[tuple[int, ...], int] = {}
        self.contents: list[tuple[int, ...]] = []
        self.moves: dict[int, int] = {}
        self.borders: dict[int, bool] = {}
        self.start = self._state((_packed(0, _NONE, 0),))

    def _add(self, token: bytes, number: int) -> None:
        node = 0
        for byte in token:
            self.open[node] = True
            following = self.next_node.setdefault(node << 8 | byte, len(self.token_at))
            if following == len(self.token_at):
                self.token_at.append(_NONE)
                self.open.append(False)
            node = following
        self.token_at[node] = number

    def _state(self, content: tuple[int, ...]) -> int:
        number = self.states.setdefault(content, len(self.contents))
        if number == len(self.contents):
            self.contents.append(content)
        return number

    def _border_holds(self, left: int, right: int) -> bool:
        """Whether no merge would ever have joined what meets between two tokens.

        Merges are undone from the latest on. At each moment the parts that
        then met must not form a token earlier than the merge just undone.
        """
        key = left << 32 | right
        known = self.borders.get(key)
        if known is not None:
            return known
        a, b, before, holds = left, right, len(self.parts), True
        while True:
            if self.joined.get((a, b), before) < before:
                holds = False
                break
            if max(a, b) < 256:
                break
            if a > b:
                before, a = a, self.parts[a][1]
            else:
                before, b = b + 1, self.parts[b][0]
        self.borders[key] = holds
        return holds

    def _compile(self, state: int, byte: int) -> int:
        last = change = None
        going = []
        for packed in self.contents[state]:
            node, before, count = _unpacked(packed)
            node = self.next_node.get(node << 8 | byte)
            if node is None:
                continue
            token = self.token_at[node]
            if last is None and token != _NONE and (before == _NONE or self._border_holds(before, token)):
                last, change = token, count + 1
            if self.open[node]:
                going.append((node, before, count))
        content = (*(_packed(node, before, count - change) for node, before, count in going), _packed(0, last, 0))
        move = self.moves[state << 8 | byte] = self._state(content) << _BITS | change + _ZERO
        return move

    def count(self, piece: bytes) -> int:
        """Number of tokens of one piece."""
        state, total, moves = self.start, 0, self.moves
        for byte in piece:
            move = moves.get(state << 8 | byte) or self._compile(state, byte)
            state = move >> _BITS
            total += (move & _MASK) - _ZERO
        return total


def _packed(node: int, before: int, count: int) -> int:
    return (node << 32 | before + 1) << _BITS | count + _ZERO


def _unpacked(packed: int) -> tuple[int, int, int]:
    rest = packed >> _BITS
    return rest >> 32, (rest & 0xFFFFFFFF) - 1, (packed & _MASK) - _ZERO


class TokenCounter:
    """Counts the tokens of whole texts as the tokenizer of a vocabulary file gives them."""

    def __init__(self, tokenizer_json: str):
        self.transducer = TokenTransducer(tokenizer_json)
        self.special = re.compile("|".join(map(re.escape, special_strings(tokenizer_json))) or "(?!)")
        self.known = np.zeros(0, np.int64)
        self.table = PieceTable(self._learn, self._forget)

    def _forget(self) -> None:
        self.transducer.forget()
        self.known = np.zeros(0, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        self.known = np.append(self.known, [self.transducer.count(p.encode()) for p in pieces])

    def _sums(self, texts: list[str]) -> np.ndarray:
        numbers, bounds = self.table.look_up(texts)
        return np.diff(np.concatenate(([0], np.cumsum(self.known[numbers])))[bounds])

    def counts(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of each text; a null text has none."""
        parts, owners, total = [], [], np.zeros(len(texts), np.int64)
        for row, text in enumerate(texts):
            found = self.special.split(text or "")
            total[row] = len(found) - 1
            parts += found
            owners += [row] * len(found)
        long = [len(part) > arrays.SLICE_CHARS for part in parts]
        sums = self._sums(["" if is_long else part for part, is_long in zip(parts, long)])
        for at in np.flatnonzero(long):
            sums[at] = self._long(parts[at])
        np.add.at(total, owners, sums)
        return total

    def _long(self, text: str) -> int:
        size = arrays.SLICE_CHARS
        maps = [self._state_map(text[i : i + size]) for i in range(0, len(text), size)]
        while len(maps) > 1:
            maps = [self._composed(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        head, inner, tail = maps[0]
        return int(self._sums([head]).sum() if inner is None else inner + self._sums([head, tail]).sum())

    def _state_map(self, chunk: str) -> tuple[str, int | None, str]:
        """Text before the first sure border, tokens up to the last one, text after it."""
        first = re.search("(?<=[A-Za-z]) ", chunk)
        if first is None:
            return chunk, None, ""
        last = first.start() + max(m.start() for m in re.finditer("(?<=[A-Za-z]) ", chunk[first.start() - 1 :])) - 1
        return chunk[: first.start()], int(self._sums([chunk[first.start() : last]])[0]), chunk[last:]

    def _composed(self, one: tuple, two: tuple) -> tuple[str, int | None, str]:
        if one[1] is None:
            return one[0] + two[0], two[1], two[2]
        if two[1] is None:
            return one[0], one[1], one[2] + two[0]
        return one[0], one[1] + int(self._sums([one[2] + two[0]])[0]) + two[1], two[2]


@cache
def counter(tokenizer_json: str) -> TokenCounter:
    """One counter for each vocabulary in a worker process, which keeps what it has compiled."""
    return TokenCounter(tokenizer_json)


_ending: list[threading.Timer] = []


def _drop() -> None:
    counter.cache_clear()
    arrays.give_back()


def _counted(batches: Iterator[pa.RecordBatch], text: str, tokenizer_json: str) -> Iterator[pa.RecordBatch]:
    while _ending:
        _ending.pop().cancel()
    count = counter(tokenizer_json)
    for batch in batches:
        total = np.zeros(batch.num_rows, np.int64)
        for start, end in arrays.slices(batch.column(text)):
            total[start:end] = count.counts(batch.column(text).slice(start, end - start).to_pylist())
        columns = {name: batch.column(name) for name in batch.schema.names}
        yield pa.RecordBatch.from_pydict(columns | {"n_tokens": pa.array(total)})
    # The worker may next serve a job that needs the memory; a task that still counts keeps its counter.
    _ending.append(threading.Timer(IDLE_SECONDS, _drop))
    _ending[-1].daemon = True
    _ending[-1].start()


def with_token_counts(documents: DataFrame, tokenizer_file: str, text_column: str = "text") -> DataFrame:
    """Add ``n_tokens``, the tokens of each whole text without added begin or end tokens.

    ``tokenizer_file`` is a byte-level BPE vocabulary in JSON, read where the
    job is started. Strings of its special tokens count as one token each. A
    null or empty text has 0. A column ``n_tokens`` is replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    kept = documents.drop("n_tokens")
    schema = kept.select("*", F.lit(0).cast("long").alias("n_tokens")).schema
    return kept.mapInArrow(partial(_counted, text=text_column, tokenizer_json=tokenizer_json), schema)
