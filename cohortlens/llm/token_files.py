"""Token ids in Arrow files of equal-length sequences, for random access without copying.

Each file holds batches of two fixed-size-list columns, ``ids`` and ``mask``.
Documents follow each other across sequences, and only a file's last sequence
is padded. A token's place in its file gives its batch, row and column, so a
reader maps the file and takes any sequence or document without a scan.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm import arrays
from cohortlens.llm.pieces import PieceTable, special_strings
from cohortlens.sources.workspace import new_work_dir, staged

#: Tokens of a sequence, and sequences of a batch.
LENGTH, BATCH = 2048, 256
_INDEX = "file string, shard int, doc_id long, offset long, n_tokens long"


class TokenEncoder:
    """Token ids of whole texts; each distinct piece goes through the tokenizer once."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        special = special_strings(tokenizer_json)
        self.special_ids = {text: self.tokenizer.token_to_id(text) for text in special}
        self.special = re.compile(f"({'|'.join(map(re.escape, special)) or '(?!)'})")
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self._forget()
        self.table = PieceTable(self._learn, self._forget)

    def _forget(self) -> None:
        self.ids, self.bounds = np.zeros(0, self.kind), np.zeros(1, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum([len(ids) for ids in found]))
        self.ids = np.append(self.ids, np.fromiter((i for ids in found for i in ids), self.kind))

    def encode(self, texts: list[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, ``end_id`` after each text, and where each text ends."""
        parts, last = [], []
        for text in texts:
            parts += self.special.split(text or "")
            last.append(len(parts) - 1)
        plain = ["" if part in self.special_ids else part for part in parts]
        numbers, bounds = self.table.look_up(plain)
        starts, counts = self.bounds[numbers], np.diff(self.bounds)[numbers]
        sums = np.concatenate(([0], np.cumsum(counts)))
        ids = self.ids[np.arange(sums[-1]) + np.repeat(starts - sums[:-1], counts)]
        # Special tokens and ends go in behind the part that they follow.
        behind = sums[bounds[1:]]
        special = [i for i, part in enumerate(parts) if part in self.special_ids]
        places = np.concatenate((np.array(special, np.int64), last)).astype(np.int64)
        values = np.array([self.special_ids[parts[i]] for i in special] + [end_id] * len(last), self.kind)
        order = np.argsort(places, kind="stable")
        ids = np.insert(ids, behind[places[order]], values[order])
        return ids, behind[last] + np.searchsorted(places[order], last, "right")


@cache
def encoder(tokenizer_json: str) -> TokenEncoder:
    """One encoder for each vocabulary in a worker process."""
    return TokenEncoder(tokenizer_json)


def sequence_batch(ids: np.ndarray, length: int) -> pa.RecordBatch:
    """Ids as rows of ``length``; the last row is padded with 0 and masked."""
    rows = -(-len(ids) // length)
    padded = np.zeros(rows * length, ids.dtype)
    padded[: len(ids)] = ids
    mask = np.arange(rows * length) < len(ids)
    columns = [pa.FixedSizeListArray.from_arrays(pa.array(values), length) for values in (padded, mask)]
    return pa.RecordBatch.from_arrays(columns, ["ids", "mask"])


class TokenFile:
    """Random access to the tokens of one file; a local file is mapped, not read."""

    def __init__(self, path: str):
        system, inner = fs.FileSystem.from_uri(path)
        local = isinstance(system, fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(inner) if local else system.open_input_file(inner))
        self.length = self.reader.schema.field("ids").type.list_size
        self.at, self.values = -1, np.zeros(0)

    def tokens(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from a place in the file on."""
        size, parts = BATCH * self.length, []
        for batch in range(start // size, (start + count - 1) // size + 1):
            if batch != self.at:
                self.at, self.values = batch, self.reader.get_batch(batch).column("ids").flatten().to_numpy()
            parts.append(self.values[max(0, start - batch * size) : start + count - batch * size])
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def _written(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, folder: str, length: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encode, shard = encoder(tokenizer_json), TaskContext.get().partitionId()
    # Every attempt of a task has a file of its own, and only a finished one gets into the index.
    path = f"{folder}/tokens-{shard:06d}-{uuid.uuid4().hex}.arrow"
    system, inner = fs.FileSystem.from_uri(path)
    system.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    schema = sequence_batch(np.zeros(1, encode.kind), length).schema
    held, written = np.zeros(0, encode.kind), 0
    with system.open_output_stream(inner) as stream, pa.ipc.new_file(stream, schema) as file:
        for batch in batches:
            texts = batch.column("text")
            for start, end in arrays.slices(texts):
                ids, ends = encode.encode(texts.slice(start, end - start).to_pylist(), end_id)
                starts = np.concatenate(([0], ends[:-1]))
                offsets = written + len(held) + starts
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([path] * len(ends)),
                        pa.array(np.full(len(ends), shard, np.int32)),
                        batch.column("doc_id").slice(start, end - start),
                        pa.array(offsets),
                        pa.array(ends - starts),
                    ],
                    ["file", "shard", "doc_id", "offset", "n_tokens"],
                )
                held = np.concatenate((held, ids))
                full = len(held) // (BATCH * length) * (BATCH * length)
                for at in range(0, full, BATCH * length):
                    file.write_batch(sequence_batch(held[at : at + BATCH * length], length))
                held, written = held[full:], written + full
        if len(held):
            file.write_batch(sequence_batch(held, length))


def write_token_files(
    documents: DataFrame, tokenizer_file: str, folder: str | None = None, length: int = LENGTH, end_id: int = 0
) -> DataFrame:
    """Write all documents' ids in ascending ``doc_id`` order and return the index of the files.

    The index has ``file, shard, doc_id, offset, n_tokens`` and ``start``, the
    number of tokens in all documents before. ``end_id`` follows every document
    and is counted; a null or empty text has only that. Null ids come first and
    repeated rows are written each. ``folder`` is a URI that all executors
    reach, by default a new one under the session's checkpoint folder.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    folder = folder or new_work_dir(documents.sparkSession, "token-files")
    write = partial(_written, tokenizer_json=tokenizer_json, folder=folder, length=length, end_id=end_id)
    index = staged(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").orderBy("doc_id").mapInArrow(write, _INDEX),
        "token-index",
    )
    # One row a file, so this window stays small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = index.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    bases = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return index.join(bases, "shard").withColumn("start", F.col("base") + F.col("offset")).drop("base")


def _checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path = file = None
    for batch in batches:
        sums = []
        for name, offset, count in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "n_tokens"))):
            if name != path:
                path, file = name, TokenFile(name)
            sums.append(zlib.crc32(file.tokens(offset, count).astype("<u4").tobytes()))
        columns = [batch.column(c) for c in ("doc_id", "start", "n_tokens")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_checksums(index: DataFrame) -> DataFrame:
    """Read every document back from the files: ``doc_id, start, n_tokens, ids_crc32``.

    The checksum is over the ids as little-endian unsigned 32-bit integers.
    """
    return index.mapInArrow(_checked, "doc_id long, start long, n_tokens long, ids_crc32 long")
