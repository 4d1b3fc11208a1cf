"""Passages that repeat earlier text, by parsing documents relative to the corpus.

The corpus is cut into reference blocks, and every block indexes its word
windows. A document is then a sequence of factors: runs of words that a block
holds earlier, each with the place it was copied from. Factors of at least
``size`` words are duplicate spans. Every window is looked up, those across a
factor's boundary too, so no repeat is lost where one factor ends.

Windows of one passage share their smallest inner phrase. Blocks post that
phrase once with the hashes of its windows, so windows that could be equal
meet in one task, and the index takes a few bytes a word. Windows of a phrase
that very many texts share, such as a standard line, are posted one by one
under their own hash, so they spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm import arrays
from cohortlens.llm.membership import likely_among
from cohortlens.sources.workspace import staged

#: Words of the phrase that windows are posted under.
PHRASE = 6
#: A phrase is common if it is posted so often in one block, and so often in all of them.
COMMON_IN_BLOCK, COMMON = 8, 1000
#: Common phrases that are spread at most; any other has a smaller share of the index than each of them.
MOST_SPREAD = 10_000
_FACTOR = "id long, start int, length int, source_id long, source_start int"
_POSTED = f"key long, {_FACTOR}, windows binary"
_NO_ID = -(2**63)


def _first_phrases(hashes: np.ndarray, count: int, inner: int) -> np.ndarray:
    """For each of ``count`` windows, where the smallest of its ``inner`` phrases starts."""
    at = np.arange(len(hashes), dtype=np.uint64)
    bits = np.uint64(max(1, int(len(hashes)).bit_length()))
    ranked = (hashes >> bits << bits) | at
    width = 1
    while 2 * width <= inner:
        ranked = np.minimum(ranked[:-width], ranked[width:])
        width *= 2
    smallest = np.minimum(ranked[:count], ranked[inner - width : inner - width + count])
    return (smallest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new run starts: any of the columns differs from the row before."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def _factors(ids, starts, source_ids, source_starts, size: int) -> list[np.ndarray]:
    """Join windows that follow each other in the document and in the source."""
    ahead = np.arange(len(ids))
    first = _runs(ids, starts - ahead, source_ids, source_starts - ahead)
    length = np.diff(np.append(first, len(ids))) + size - 1
    return [ids[first], starts[first].astype(np.int32), length.astype(np.int32), source_ids[first], source_starts[first].astype(np.int32)]


class _Windows(NamedTuple):
    """Windows of a block's texts: first word in the block, text, first word in it, and smallest phrase."""

    words: np.ndarray
    first: np.ndarray
    text: np.ndarray
    at: np.ndarray
    phrase_at: np.ndarray
    phrase: np.ndarray


def _windows(texts: list[str | None], size: int) -> _Windows | None:
    found = arrays.words(texts)
    lengths = np.diff(found.bounds)
    if not len(lengths) or lengths.max() < size:
        return None
    phrases = arrays.window_hashes(found.hashes, PHRASE)
    count = len(found.hashes) - size + 1
    text = np.repeat(np.arange(len(texts)), lengths)[:count]
    at = np.arange(count) - found.bounds[text]
    inside = np.flatnonzero(at + size <= lengths[text])
    phrase_at = _first_phrases(phrases, count, size - PHRASE + 1)[inside]
    return _Windows(found.hashes, inside, text[inside], at[inside], phrase_at, phrases[phrase_at].view(np.int64))


def _posted(ids: np.ndarray, texts: list[str | None], size: int, common: np.ndarray) -> pa.RecordBatch | None:
    """Index one reference block; repeats inside it are factors at once."""
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    found = _windows([texts[i] for i in order], size)
    if found is None:
        return None
    windows = arrays.window_hashes(found.words, size)[found.first]
    text, at, phrase_at = found.text, found.at, found.phrase_at
    owner = ids[text]

    by_hash = np.argsort(windows, kind="stable")
    same = windows[by_hash]
    heads = np.flatnonzero(np.concatenate(([True], same[1:] != same[:-1])))
    first = np.empty(len(windows), np.int64)
    first[by_hash] = np.repeat(by_hash[heads], np.diff(np.append(heads, len(same))))
    # Rows that share an id and a place are copies of one text, not repeats.
    later = (owner != owner[first]) | (at > at[first])
    local = _factors(owner[later], at[later], owner[first[later]], at[first[later]], size)

    new = np.flatnonzero(first == np.arange(len(windows)))
    spread = np.isin(found.phrase[new], common)
    # Windows of a common phrase don't join a run.
    run = _runs(phrase_at[new], text[new], new - np.arange(len(new)), np.where(spread, new, -1))
    ends = np.append(run[1:], len(new))
    cut = np.append(run, len(new)) * 8
    hashes = windows[new].astype("<u8")
    none = len(run)
    posted = [
        np.where(spread[run], windows[new[run]].view(np.int64), found.phrase[new[run]]),
        owner[new[run]],
        at[new[run]].astype(np.int32),
        (ends - run).astype(np.int32),
    ]
    passing = arrays.mixed(np.arange(len(local[0])) + owner[0]).view(np.int64)
    binary = pa.Array.from_buffers(pa.binary(), none, [None, pa.py_buffer(cut.astype(np.int32)), pa.py_buffer(hashes)])
    columns = [
        pa.array(np.concatenate([posted[0], passing])),
        *(pa.array(np.concatenate([p, f])) for p, f in zip(posted[1:], local[:3])),
        pa.concat_arrays([pa.nulls(none, pa.int64()), pa.array(local[3])]),
        pa.concat_arrays([pa.nulls(none, pa.int32()), pa.array(local[4])]),
        pa.concat_arrays([binary, pa.nulls(len(passing), pa.binary())]),
    ]
    return pa.RecordBatch.from_arrays(columns, ["key", "id", "start", "length", "source_id", "source_start", "windows"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[str | None]]]:
    for batch in batches:
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        texts = batch.column("text")
        for start, end in arrays.slices(texts, 2 * arrays.SLICE_CHARS):
            yield ids[start:end], texts.slice(start, end - start).to_pylist()


def _counted(batches: Iterator[pa.RecordBatch], size: int, least: int) -> Iterator[pa.RecordBatch]:
    """Phrases that a block posts at least ``least`` times, and how often."""
    for _, texts in _blocks(batches):
        found = _windows(texts, size)
        if found is not None:
            run = _runs(found.phrase_at, found.text)
            phrases, counts = np.unique(found.phrase[run], return_counts=True)
            often = counts >= least
            yield pa.RecordBatch.from_arrays([pa.array(phrases[often]), pa.array(counts[often])], ["phrase", "n"])


def _index(batches: Iterator[pa.RecordBatch], size: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    for ids, texts in _blocks(batches):
        posted = _posted(ids, texts, size, common)
        if posted is not None:
            yield posted
    arrays.give_back()


def _merged(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Look every posted window up in the index of all blocks."""
    names = ["id", "start", "length", "source_id", "source_start"]
    for table in arrays.whole_keys(batches, "key"):
        table = table.combine_chunks()
        passing = table.column("windows").is_null()
        yield from table.filter(passing).select(names).to_batches()
        keys = table.column("key").to_numpy()
        # A key that one block posts once has no repeat elsewhere.
        alone = np.ones(len(keys), bool)
        alone[1:] &= keys[1:] != keys[:-1]
        alone[:-1] &= keys[1:] != keys[:-1]
        posted = table.filter(pa.array(~alone & ~passing.to_numpy())).combine_chunks()
        if not posted.num_rows:
            continue
        counts = posted.column("length").to_numpy()
        row = np.repeat(np.arange(len(counts)), counts)
        step = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        key = np.frombuffer(b"".join(posted.column("windows").to_pylist()), "<u8")
        ids = posted.column("id").to_numpy()[row]
        starts = posted.column("start").to_numpy()[row] + step
        order = np.lexsort((starts, ids, key))
        same = key[order]
        heads = np.flatnonzero(np.concatenate(([True], same[1:] != same[:-1])))
        first = np.empty(len(key), np.int64)
        first[order] = np.repeat(order[heads], np.diff(np.append(heads, len(same))))
        later = (ids != ids[first]) | (starts > starts[first])
        found = _factors(ids[later], starts[later], ids[first[later]], starts[first[later]], size)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names)
    arrays.give_back()


def _source(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return documents.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID)).alias("id"), F.col(text_column).alias("text")
    )


def _common_phrases(source: DataFrame, size: int) -> np.ndarray:
    """The most common phrases that windows are posted under; how they are posted doesn't change what is found."""
    counted = (
        source.mapInArrow(partial(_counted, size=size, least=COMMON_IN_BLOCK), "phrase long, n long")
        .groupBy("phrase")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= COMMON)
        .orderBy(F.desc("n"), "phrase")
        .limit(MOST_SPREAD)
    )
    return np.array([row.phrase for row in counted.collect()], np.int64)


def posted_windows(source: DataFrame, size: int) -> DataFrame:
    """The index of all blocks of ``id, text``: windows that could be equal share a ``key``."""
    return source.mapInArrow(partial(_index, size=size, common=_common_phrases(source, size)), _POSTED)


def copied_factors(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 20) -> DataFrame:
    """Factors of at least ``size`` words that stand earlier in the corpus.

    Returns ``id, start, length, source_id, source_start``, counted in words.
    Earlier means a smaller id, or the same id at an earlier place; a null id
    counts as the smallest. Factors of one document may overlap, and together
    they cover exactly the words of its repeated windows.
    """
    return (
        posted_windows(_source(documents, id_column, text_column).where("text is not null"), size)
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(partial(_merged, size=size), _FACTOR)
    )


def _without(text: str | None, spans: list[int] | None) -> tuple[str | None, int, int]:
    """The text without the given words, the number of words, and of removed ones."""
    found = arrays.words([text])
    count = len(found.hashes)
    if not spans or not count:
        return text, count, 0
    change = np.zeros(count + 1, np.int64)
    bounds = np.minimum(np.array(spans, np.int64), count)
    np.add.at(change, bounds[0::2], 1)
    np.add.at(change, bounds[1::2], -1)
    gone = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate(([True], gone, [True]))))
    parts = []
    for start, end in edges.reshape(-1, 2):
        parts.append(text[found.starts[start] : found.starts[end] if end < count else len(text)])
    kept = "".join(parts)
    return kept.rstrip(" \t\n\v\f\r") if gone[-1] else kept, count, int(gone.sum())


def _cleaned(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [_without(t, s) for t, s in zip(batch.column(text).to_pylist(), batch.column("_spans").to_pylist())]
        kept, counts, removed = zip(*rows) if rows else ((), (), ())
        arrays_out = {name: batch.column(name) for name in batch.schema.names if name != "_spans"}
        arrays_out[text] = pa.array(kept, pa.string())
        arrays_out["n_words"] = pa.array(counts, pa.int64())
        arrays_out["n_removed"] = pa.array(removed, pa.int64())
        yield pa.RecordBatch.from_pydict(arrays_out)
    arrays.give_back()


def remove_repeats(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 20
) -> DataFrame:
    """Documents without the words of any ``size``-word window that stands earlier in the corpus.

    The text keeps its own white space; columns ``n_words`` and ``n_removed``
    are added and replace columns of those names. Words are runs of characters
    other than ASCII white space, compared unchanged, and windows are judged
    on the input. Rows that share an id are copies of one document: they don't
    count as earlier than each other, and each loses what any of them repeats.
    A null text stays null and a blank one stays as it is.
    """
    spans = staged(
        copied_factors(documents, id_column, text_column, size)
        .groupBy("id")
        .agg(F.flatten(F.collect_list(F.array("start", F.expr("start + length")))).alias("_spans"))
        .withColumnRenamed("id", "_id"),
        "repeated-spans",
    )
    kept = documents.drop("n_words", "n_removed", "_id", "_spans")
    keyed = kept.withColumn("_id", F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID)))
    # Texts without repeats stay where they are.
    repeats = likely_among(F.col("_id"), spans, "_id")
    joined = keyed.where(repeats).join(spans, "_id", "left").unionByName(keyed.where(~repeats), allowMissingColumns=True).drop("_id")
    schema = kept.select("*", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema
    return joined.mapInArrow(partial(_cleaned, text=text_column), schema)
