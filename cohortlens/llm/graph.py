"""Connected components of links found by many tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.sources.workspace import staged


def meetings(members: DataFrame, group: str, member: str, block: int) -> DataFrame:
    """Repeat members so that any two of one group share a ``meeting``, none of which is large.

    A group of up to ``block`` members is one meeting. A larger one is cut into
    blocks by a hash of the member, and every two blocks meet. ``own`` is the
    member's block, and ``within`` tells the one meeting of a block with itself.
    """
    large = (
        members.groupBy(group).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")).where("blocks > 1")
    )
    return (
        members.join(large, group, "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("within", F.col("own") == F.col("other"))
        .withColumn("meeting", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")))
        .drop("other", "blocks")
    )


def pair_labels(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest of ``count`` members reachable from each over the pairs ``(a, b)``."""
    labels = np.arange(count)
    while True:
        lowest = np.minimum(labels[a], labels[b])
        new = labels.copy()
        np.minimum.at(new, labels[a], lowest)
        np.minimum.at(new, labels[b], lowest)
        new = new[new]
        if np.array_equal(new, labels):
            return labels
        labels = new


def group_labels(linked: np.ndarray) -> np.ndarray:
    """For a symmetric boolean matrix, the smallest member reachable from each member."""
    labels = np.full(len(linked), -1)
    for first in range(len(linked)):
        if labels[first] >= 0:
            continue
        front = np.array([first])
        labels[first] = first
        while len(front):
            near = linked[front].any(axis=0) & (labels < 0)
            labels[near] = first
            front = np.flatnonzero(near)
    return labels


def _content(edges: DataFrame) -> tuple:
    """Row count and hash sum, equal when two rounds give the same links."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _joinable(per_node: DataFrame) -> DataFrame:
    """Values of an aggregate by ``a``, dealt once more so that joins on ``a`` can be split.

    Adaptive execution splits a node with very many links only where both sides
    of the join come straight from a shuffle, not from an aggregate.
    """
    return per_node.repartition(F.xxhash64("a"))


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for links ``(a, b)``; component is the smallest node reachable.

    Every round hangs each node and its neighbours under the smallest of them,
    in turn with larger and with all neighbours, until the links are stars.
    Rounds grow with the logarithm of a component, and each writes its links
    to the shared work folder. A node with many links is collapsed by partial
    aggregates, and its joins are split over several tasks. Null ends and loops are ignored.
    """
    edges = staged(
        links.where("a is not null and b is not null and a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "links",
    )
    before = _content(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(_joinable(smallest), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("b"))
        small = (
            large.join(_joinable(least.withColumnRenamed("b", "m")), "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .where("a <> b")
            .unionByName(least)
            .distinct()
        )
        edges = staged(small, "links")
        now = _content(edges)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


#: Members of a large group that all its blocks see.
HEADS = 8


def _compared(members: DataFrame, values: DataFrame, compare) -> DataFrame:
    """Links that ``compare`` finds between the values of members with one ``meeting``."""
    column = next(c for c in values.columns if c != "id")
    dealt = members.select("meeting", "id").join(values, "id").select("meeting", "id", column)
    return dealt.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(compare, "a long, b long")


def connected(members: DataFrame, group: str, values: DataFrame, compare, block: int) -> DataFrame:
    """``(node, component)`` over all links between the values of members of one group.

    ``members`` has ``id`` and ``group``, ``values`` has ``id`` and one more
    column, and ``compare`` turns batches sorted by ``meeting`` into links. A group
    of more than ``block`` members is first cut into blocks that share a few
    heads. What the blocks and heads connect needs no further comparison, so
    then only the members outside a group's largest connected part meet all
    others. In a large group of copies that is few or none, and every value is
    sent about once instead of once a block. The components are those of all links.
    """
    heads = F.array_distinct(F.array(*[F.min_by("id", F.xxhash64(F.lit(seed), "id")) for seed in range(HEADS)]))
    members = staged(members.select(F.col(group).alias("group"), "id").distinct(), "group-members")
    large = staged(
        members.groupBy("group").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"), heads.alias("heads")).where("blocks > 1"),
        "large-groups",
    )
    blocks = F.coalesce("blocks", F.lit(1))
    own = members.join(large.drop("heads"), "group", "left").select("group", "id", F.pmod(F.xxhash64("id"), blocks).cast("int").alias("own"))
    seen = large.select("group", F.explode("heads").alias("id"), "blocks").select(
        "group", "id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("own"))
    first = own.unionByName(seen).distinct().withColumn("meeting", F.xxhash64("group", "own"))
    reached = components(_compared(first, values, compare))
    if large.isEmpty():
        return reached

    label = F.coalesce("component", "id")
    parts = staged(
        members.join(large.select("group"), "group").join(reached.withColumnRenamed("node", "id"), "id", "left").select("group", "id", label.alias("part")),
        "group-parts",
    )
    sizes = parts.groupBy("group", "part").agg(F.count("*").alias("n"))
    split = staged(
        sizes.groupBy("group").agg(F.max_by("part", F.struct("n", "part")).alias("largest"), F.max("n").alias("n"), (F.sum("n") - F.max("n")).alias("others"))
        .where("others > 0")
        .select("group", "largest", *[F.ceil(F.col(c) / block).cast("int").alias(c) for c in ("n", "others")]),
        "split-groups",
    )
    if split.isEmpty():
        return reached
    # Blocks of the others come first and meet all blocks; those of the largest part meet only the others'.
    inside = F.col("part") == F.col("largest")
    number = F.when(inside, F.col("others") + F.pmod(F.xxhash64("id"), "n")).otherwise(F.pmod(F.xxhash64("id"), "others")).cast("int")
    last = F.when(inside, F.col("others") - 1).otherwise(F.col("others") + F.col("n") - 1)
    second = (
        parts.join(split, "group")
        .select("group", "id", number.alias("own"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
        .withColumn("meeting", F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")))
    )
    known = reached.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return components(known.unionByName(_compared(second, values, compare)))
