"""Near-duplicate embeddings: every pair above a cosine, by a dual traversal of cover trees.

Unit vectors are covered by balls whose radius halves from level to level. Two
subtrees are compared together: they are skipped if the distance of their
centres less both radii exceeds the threshold, taken whole if even their
farthest members are linked, and opened otherwise. The pairs are exact.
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
from cohortlens.llm.graph import components, meetings, pair_labels
from cohortlens.sources.workspace import staged

#: Vectors of a block; a label with more is compared block by block.
BLOCK = 2048
#: A node of so many vectors is not divided further.
LEAF = 32
#: Room for rounding when a bound decides a whole pair of nodes.
SLACK = 1e-7


class Node(NamedTuple):
    """A ball around one vector that holds ``members``; a leaf has no children."""

    members: np.ndarray
    center: np.ndarray
    radius: float
    children: list


def _distances(points: np.ndarray, center: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (points @ center)))


def cover_tree(points: np.ndarray, members: np.ndarray, level: float = 2.0) -> Node:
    """Nested balls over unit vectors; a child's level is half of its parent's or less."""
    center = points[members[0]]
    radius = float(_distances(points[members], center).max())
    if len(members) <= LEAF or radius <= SLACK:
        return Node(members, center, radius, [])
    while level >= radius:
        level /= 2
    rest, children, single = members, [], []
    while len(rest):
        heads = rest[:LEAF]
        near = _distances(points[rest], points[heads].T) <= level
        left = np.ones(len(rest), bool)
        for head in range(len(heads)):
            if left[head]:
                own = left & near[:, head]
                own[head] = True
                left &= ~own
                if own.sum() > 1:
                    children.append(cover_tree(points, np.concatenate((heads[head : head + 1], np.setdiff1d(rest[own], heads[head]))), level))
                else:
                    single.append(heads[head])
        rest = rest[left]
    if single:
        # Vectors with nothing near them are compared together.
        children.append(Node(np.array(single), center, radius, []))
    return Node(members, center, radius, children)


def linked_pairs(
    points: np.ndarray, copies: np.ndarray, one: Node, two: Node, cosine: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links of each vector, counted with copies, and pairs that connect what is linked.

    ``one`` and ``two`` are the same node, for its own pairs, or share no vector.
    """
    reach = np.sqrt(2 - 2 * cosine)
    links = np.zeros(len(points), np.int64)
    ends: list[tuple[np.ndarray, np.ndarray]] = []
    todo = [(one, two)]
    while todo:
        a, b = todo.pop()
        apart = float(_distances(a.center, b.center))
        if apart > a.radius + b.radius + reach + SLACK:
            continue
        if apart + a.radius + b.radius < reach - SLACK:
            links[a.members] += copies[b.members].sum()
            if a is b:
                links[a.members] -= copies[a.members]
            else:
                links[b.members] += copies[a.members].sum()
            joined = np.union1d(a.members, b.members)
            ends.append((joined[1:], np.full(len(joined) - 1, joined[0])))
        elif not a.children and not b.children:
            close = points[a.members] @ points[b.members].T >= cosine
            if a is b:
                np.fill_diagonal(close, False)
            else:
                links[b.members] += copies[a.members] @ close
            links[a.members] += close @ copies[b.members]
            left, right = np.nonzero(close)
            ends.append((a.members[left], b.members[right]))
        elif a is b:
            todo += [(x, y) for i, x in enumerate(a.children) for y in a.children[i:]]
        elif b.children and (not a.children or b.radius > a.radius):
            todo += [(a, child) for child in b.children]
        else:
            todo += [(child, b) for child in a.children]
    if not ends:
        return links, np.zeros(0, np.int64), np.zeros(0, np.int64)
    return links, np.concatenate([a for a, _ in ends]), np.concatenate([b for _, b in ends])


def _compared(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    for table in arrays.whole_keys(batches, "meeting"):
        keys = table.column("meeting").to_numpy()
        bounds = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
        for start, end in zip(bounds[:-1], bounds[1:]):
            part = table.slice(start, end - start).combine_chunks()
            ids, copies, own = (part.column(c).to_numpy() for c in ("id", "copies", "own"))
            points = np.array(part.column("vector").to_pylist(), np.float64)
            points /= np.abs(points).max(axis=1, keepdims=True)
            points /= np.sqrt((points**2).sum(axis=1, keepdims=True))
            one = cover_tree(points, np.flatnonzero(own == own[0]))
            if part.column("within")[0].as_py():
                two = one
            elif (own == own[0]).all():
                continue
            else:
                two = cover_tree(points, np.flatnonzero(own != own[0]))
            links, a, b = linked_pairs(points, copies, one, two, cosine)
            roots = ids[pair_labels(len(ids), a, b)]
            found = links > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[found]), pa.array(links[found]), pa.array(roots[found])], ["id", "links", "root"]
            )


def embedding_links(
    embeddings: DataFrame,
    cosine: float = 0.93,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``cosine``.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked
    directly) and ``component_id`` (smallest id reachable over links, its own
    included). A vector that is null, empty, all zero or holds a null or
    non-finite number, or has no label, links with nothing; so do vectors of
    different lengths. Equal vectors are compared once and all counted. Rows
    that share an id are vectors of one item; one without an id has a null
    component unless a copy of it has an id.
    """
    rows = embeddings.select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.col(label_column).alias("label"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)) & F.col("label").isNotNull()
    # A null label keeps unusable vectors out of every join below.
    rows = rows.withColumn("label", F.when(usable, F.col("label"))).withColumn("print", F.xxhash64("vector"))
    classes = staged(
        rows.where("label is not null")
        .groupBy("label", "print", "vector")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        .withColumn("id", F.xxhash64("label", "print"))
        .withColumn("group", F.xxhash64("label", F.size("vector"))),
        "vectors",
    )
    compared = staged(
        meetings(classes.select("group", "id", "copies", "vector"), "group", "id", BLOCK)
        .select("meeting", "own", "within", "id", "copies", "vector")
        .repartition("meeting")
        .sortWithinPartitions("meeting")
        .mapInArrow(partial(_compared, cosine=cosine), "id long, links long, root long"),
        "vector-links",
    )
    reached = components(compared.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    smallest = reached.join(classes.select("id", "vec_id"), "id").groupBy("component").agg(F.min("vec_id").alias("smallest"))
    found = (
        classes.select("label", "print", "id", "copies", F.col("vec_id").alias("first"))
        .join(compared.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(reached.join(smallest, "component"), "id", "left")
        .select("label", "print", "copies", "links", F.coalesce("smallest", "first").alias("component_id"))
    )
    return rows.join(found, ["label", "print"], "left").select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
