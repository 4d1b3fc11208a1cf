"""Random forests whose trees grow to full depth, on any number of rows.

A tree grown until its leaves are pure has about as many nodes as it has rows,
so neither rows nor trees pass through the driver.  Feature values become bins
and rows are packed in chunks.  While a node of a tree holds more than
``BLOCK`` rows, tasks count its rows by bin and the driver learns only the best
split.  The rows of every smaller node then go to one task, which grows the
rest of the tree below it.  Scoring sends rows the same way to the subtrees.

Every tree has its own bootstrap sample: how often a row counts is drawn from
the seed, the tree and the row's place, so each pass sees the same sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.sources.workspace import staged

#: Bounds between bins of a feature, and numbers that a bin can have.
BOUNDS, WIDTH = 63, 64
#: Rows packed together (places in a chunk are 16-bit numbers), and feature values at most.
CHUNK, CHUNK_CELLS = 1 << 16, 1 << 23
#: Rows of a node that one task grows to the end, and feature values at most.
BLOCK, BLOCK_CELLS = 200_000, 1 << 26
#: Subtrees that a task grows or applies, about.
NODES_PER_TASK = 2

PACKED = "source long, bins binary, weights binary"
SHARES = "node int, source long, bins binary, weights binary"
SUBTREES = "node int, feature binary, bound binary, left binary, value binary, slots array<int>, gains array<double>"


class Nodes(NamedTuple):
    """Nodes of trees: rows with a bin above ``bound`` go to ``left + 1``, others to ``left``; leaves have feature -1."""

    feature: np.ndarray
    bound: np.ndarray
    left: np.ndarray


def reached(bins: np.ndarray, nodes: Nodes, start: int = 0) -> np.ndarray:
    """The leaf that each row reaches from the node ``start``."""
    at = np.full(len(bins), start, np.int32)
    rows = np.arange(len(bins))
    while True:
        rows = rows[nodes.feature[at[rows]] >= 0]
        if not len(rows):
            return at
        here = at[rows]
        at[rows] = nodes.left[here] + (bins[rows, nodes.feature[here]] > nodes.bound[here])


def purity(died: np.ndarray, lived: np.ndarray) -> np.ndarray:
    """Summed squares of the class weights over their sum; a split is best where its two sides add up to the most."""
    return (died * died + lived * lived) / np.maximum(died + lived, 1e-300)


def grown(bins: np.ndarray, weights: np.ndarray, tries: int, random: np.random.Generator) -> tuple[Nodes, np.ndarray, np.ndarray]:
    """A tree grown until its leaves are pure or hold equal rows, with each node's share of class 1 and gain.

    Weights are negative for class 0.  All nodes of a level are split together.
    Each tries ``tries`` random features, and more only while none can split it.
    """
    features = bins.shape[1]
    died, lived = np.maximum(weights, 0.0), np.maximum(-weights, 0.0)
    rows, node, count, total = np.arange(len(bins)), np.zeros(len(bins), np.int64), 1, 1
    levels = []
    while count:
        d, l = np.bincount(node, died[rows], count), np.bincount(node, lived[rows], count)
        best = np.full(count, -np.inf)
        feature, bound = np.full(count, -1, np.int32), np.zeros(count, np.uint8)
        order = np.argsort(random.random((count, features)), axis=1)
        impure = (d > 0) & (l > 0)
        for turn in range(features):
            wanted = impure & ((turn < tries) | (feature < 0))
            mine = np.flatnonzero(wanted[node])
            if not len(mine):
                break
            key = node[mine] * WIDTH + bins[rows[mine], order[node[mine], turn]]
            by = np.argsort(key, kind="stable")
            key, sorted_rows = key[by], rows[mine[by]]
            ends = np.flatnonzero(np.diff(key, append=-1))
            owner = key[ends] // WIDTH
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            sums = [np.add.reduceat(w[sorted_rows], np.concatenate(([0], ends[:-1] + 1))).cumsum() for w in (died, lived)]
            sizes = np.diff(np.append(first, len(owner)))
            before = [np.repeat(np.concatenate(([0.0], s))[first], sizes) for s in sums]
            left_d, left_l = (s - b for s, b in zip(sums, before))
            gain = purity(left_d, left_l) + purity(np.maximum(d[owner] - left_d, 0), np.maximum(l[owner] - left_l, 0))
            gain[np.append(first[1:], len(owner)) - 1] = -np.inf  # nothing is above a node's last bin
            top = np.maximum.reduceat(gain, first)
            at = np.flatnonzero((gain == np.repeat(top, sizes)) & (gain > best[owner]))
            chosen, one = np.unique(owner[at], return_index=True)
            best[chosen] = gain[at[one]]
            feature[chosen], bound[chosen] = order[chosen, turn], key[ends[at[one]]] % WIDTH
        split = feature >= 0
        left = np.where(split, total + 2 * (np.cumsum(split) - 1), 0).astype(np.int32)
        levels.append((feature, bound, left, d / (d + l), np.where(split, best - purity(d, l), 0.0)))
        keep = split[node]
        rows, node = rows[keep], node[keep]
        node = left[node] - total + (bins[rows, feature[node]] > bound[node])
        count = 2 * int(split.sum())
        total += count
    feature, bound, left, value, gains = (np.concatenate(part) for part in zip(*levels))
    return Nodes(feature, bound, left), value, gains


def _times(seed: int, tree: int, source: int, rows: int) -> np.ndarray:
    """How often each row of a chunk counts in a tree's bootstrap sample."""
    return np.random.default_rng([seed, tree, source]).poisson(1.0, rows)


def _binned(batches: Iterator[pa.RecordBatch], bounds: list[np.ndarray]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows with the bins of their features, a chunk at a time."""
    most = max(1, min(CHUNK, CHUNK_CELLS // len(bounds)))

    def chunk(held: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(held)
        values = np.concatenate([c.flatten().to_numpy() for c in table.column("features").chunks]).reshape(-1, len(bounds))
        return table, np.stack([np.searchsorted(b, x).astype(np.uint8) for b, x in zip(bounds, values.T)], axis=1)

    held, rows = [], 0
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, most - rows)
            batch = batch.slice(part.num_rows)
            held.append(part)
            rows += part.num_rows
            if rows == most:
                yield chunk(held)
                held, rows = [], 0
    if held:
        yield chunk(held)


def _pack(batches: Iterator[pa.RecordBatch], bounds: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get().partitionId()
    for number, (table, bins) in enumerate(_binned(batches, bounds)):
        weights = table.column("weight").to_numpy().astype(np.float32)
        signed = np.where(table.column("label").to_numpy() == 1, weights, -weights)
        yield pa.RecordBatch.from_pydict({"source": [(task << 32) + number], "bins": [bins.tobytes()], "weights": [signed.tobytes()]})


def _unpacked(rows, features: int) -> tuple[np.ndarray, np.ndarray]:
    bins = np.frombuffer(b"".join(rows["bins"]), np.uint8).reshape(-1, features)
    return bins, np.frombuffer(b"".join(rows["weights"]), np.float32)


def _samples(batches, features: int, trees, nodes: Nodes, seed: int):
    """Each chunk's bootstrap sample for each tree: ``source``, bins, weights and the nodes that the rows reach."""
    for batch in batches:
        for row in batch.to_pylist():
            bins, weights = _unpacked({k: [row[k]] for k in ("bins", "weights")}, features)
            for tree in trees:
                times = _times(seed, tree, row["source"], len(bins))
                held = np.flatnonzero(times)
                mine = bins[held]
                yield row["source"], mine, weights[held] * times[held].astype(np.float32), reached(mine, nodes, tree)


def _by_node(at: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(at, kind="stable")
    starts = np.flatnonzero(np.diff(at[order], prepend=-1))
    for part in np.split(order, starts[1:]):
        if len(part):
            yield int(at[part[0]]), part


def _count(batches, features, trees, nodes, seed, open_nodes: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Weights of both classes and rows by bin, for the features that each large node tries."""
    for source, bins, weights, at in _samples(batches, features, trees, nodes, seed):
        found = {"node": [], "source": [], "counts": []}
        for node, rows in _by_node(at):
            if node in open_nodes:
                w = weights[rows].astype(float)
                counts = [np.bincount(bins[rows, f], part, WIDTH) for f in open_nodes[node]
                          for part in (np.maximum(w, 0), np.maximum(-w, 0), np.ones(len(w)))]
                for column, value in zip(found.values(), (node, source, np.concatenate(counts).tobytes())):
                    column.append(value)
        yield pa.RecordBatch.from_pydict(found, pa.schema([("node", pa.int32()), ("source", pa.int64()), ("counts", pa.binary())]))


def _best(rows: pd.DataFrame) -> pd.DataFrame:
    """The best split of a large node: place among its tried features (-1: none), bound, gain, rows of both sides, share of class 1."""
    counts = sum(np.frombuffer(c) for c in rows.sort_values("source")["counts"]).reshape(-1, 3, WIDTH)
    below = counts.cumsum(axis=2)
    whole = below[:, :, -1:]
    above = whole - below
    gain = np.where((below[:, 2] > 0) & (above[:, 2] > 0), purity(below[:, 0], below[:, 1]) + purity(above[:, 0], above[:, 1]), -np.inf)
    place, bound = np.unravel_index(np.argmax(gain), gain.shape)
    died, lived = whole[0, 0, 0], whole[0, 1, 0]
    split = (place, bound, gain[place, bound] - purity(died, lived), below[place, 2, bound], above[place, 2, bound])
    if died == 0 or lived == 0:
        split = (-2, 0, 0.0, 0, 0)  # pure: nothing to try
    elif gain[place, bound] == -np.inf:
        split = (-1, 0, 0.0, 0, 0)
    return pd.DataFrame([(rows["node"].iloc[0], *split, died / (died + lived))], columns=["node", "place", "bound", "gain", "below", "above", "value"])


def _share(batches, features, trees, nodes, seed, done: set[int]) -> Iterator[pa.RecordBatch]:
    """Sampled rows by the node under which a task grows the rest of the tree."""
    for source, bins, weights, at in _samples(batches, features, trees, nodes, seed):
        parts = [(node, source, bins[rows].tobytes(), weights[rows].tobytes()) for node, rows in _by_node(at) if node not in done]
        if parts:
            yield pa.RecordBatch.from_pydict(dict(zip(("node", "source", "bins", "weights"), map(list, zip(*parts)))), pa.schema(
                [("node", pa.int32()), ("source", pa.int64()), ("bins", pa.binary()), ("weights", pa.binary())]))


def _subtree(node: int, nodes: Nodes, value: np.ndarray, gains: np.ndarray) -> tuple:
    split = nodes.feature >= 0
    slots, at = np.unique(nodes.feature[split], return_inverse=True)
    return (node, *(part.tobytes() for part in nodes), value.astype(np.float32).tobytes(), slots.tolist(),
            np.bincount(at, gains[split], len(slots)).tolist())


def _grow(rows: pd.DataFrame, features: int, tries: int, seed: int) -> pd.DataFrame:
    node = int(rows["node"].iloc[0])
    bins, weights = _unpacked(rows.sort_values("source"), features)
    found = grown(bins, weights.astype(float), tries, np.random.default_rng([seed, node]))
    return pd.DataFrame([_subtree(node, *found)], columns=["node", "feature", "bound", "left", "value", "slots", "gains"])


def _route(batches, bounds, trees: int, nodes: Nodes) -> Iterator[pa.RecordBatch]:
    """Rows to score by the subtree that they reach in each tree."""
    for table, bins in _binned(batches, bounds):
        ids = table.column("_row").to_numpy()
        for chunk, members in _by_chunk(ids >> 16):
            places, mine = (ids[members] & 0xFFFF).astype(np.uint16), bins[members]
            for tree in range(trees):
                parts = [(node, tree, chunk, places[rows].tobytes(), mine[rows].tobytes()) for node, rows in _by_node(reached(mine, nodes, tree))]
                yield pa.RecordBatch.from_pydict(dict(zip(("node", "tree", "chunk", "places", "bins"), map(list, zip(*parts)))), pa.schema(
                    [("node", pa.int32()), ("tree", pa.int32()), ("chunk", pa.int64()), ("places", pa.binary()), ("bins", pa.binary())]))


def _by_chunk(chunks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    for chunk in np.unique(chunks):
        yield int(chunk), np.flatnonzero(chunks == chunk)


def _apply(rows: pd.DataFrame, subtree: pd.DataFrame, features: int) -> pd.DataFrame:
    out = rows[["tree", "chunk", "places"]]
    if not len(subtree) or not len(rows):
        return out.iloc[:0].assign(scores=b"")
    feature, bound, left, value = (np.frombuffer(subtree[c].iloc[0], t) for c, t in (
        ("feature", np.int32), ("bound", np.uint8), ("left", np.int32), ("value", np.float32)))
    scores = [value[reached(np.frombuffer(b, np.uint8).reshape(-1, features), Nodes(feature, bound, left))].tobytes() for b in rows["bins"]]
    return out.assign(scores=scores)


def _mean(rows: pd.DataFrame) -> pd.DataFrame:
    """Mean over the trees for each row of a chunk, added up in the order of the trees."""
    total, times = np.zeros(CHUNK), np.zeros(CHUNK)
    for places, scores in rows.sort_values("tree")[["places", "scores"]].itertuples(index=False):
        at = np.frombuffer(places, np.uint16)
        total[at] += np.frombuffer(scores, np.float32)
        times[at] += 1
    at = np.flatnonzero(times)
    return pd.DataFrame({"_row": (int(rows["chunk"].iloc[0]) << 16) + at, "_score": total[at] / times[at]})


class FullDepthForest(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator of a forest for two classes, reading ``features``, ``label`` and ``weight``."""

    numTrees = Param(Params._dummy(), "numTrees", "trees", typeConverter=TypeConverters.toInt)
    tries = Param(Params._dummy(), "tries", "features tried per split", typeConverter=TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of samples and tried features", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, numTrees=200, tries=1, seed=42):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "FullDepthForestModel":
        trees, tries, seed = (self.getOrDefault(p) for p in ("numTrees", "tries", "seed"))
        spark = dataset.sparkSession
        rows = dataset.select(vector_to_array("features").alias("features"), F.col("label").cast("int").alias("label"),
                              F.col("weight").cast("double").alias("weight"))
        quantiles = F.percentile_approx("value", [i / BOUNDS for i in range(BOUNDS)], 100 * BOUNDS)
        table = rows.select(F.posexplode("features").alias("slot", "value")).groupBy("slot").agg(
            F.array_sort(F.array_distinct(quantiles)).alias("bounds"), F.count("*").alias("n")).orderBy("slot").collect()
        bounds, n = [np.array(r["bounds"], float) for r in table], table[0]["n"]
        features = len(bounds)
        packed = staged(rows.mapInArrow(partial(_pack, bounds=bounds), PACKED), "packed-rows")

        block = min(BLOCK, BLOCK_CELLS // features)
        feature, bound, left, tree_of = [-1] * trees, [0] * trees, [0] * trees, list(range(trees))
        tried = dict.fromkeys(range(trees), 0) if n > block else {}
        done, top_gains = {}, []
        while tried:
            order = {node: np.random.default_rng([seed, node, 1]).permutation(features) for node in tried}
            open_nodes = {node: order[node][at:] if at else order[node][:tries] for node, at in tried.items()}
            count = partial(_count, features=features, trees=sorted({tree_of[node] for node in tried}),
                            nodes=_nodes(feature, bound, left), seed=seed, open_nodes=open_nodes)
            best = packed.mapInArrow(count, "node int, source long, counts binary").groupBy("node").applyInPandas(
                _best, "node int, place int, bound int, gain double, below long, above long, value double").collect()
            for r in sorted(best):
                at = tried.pop(r["node"])
                if r["place"] >= 0:
                    node, slot = r["node"], int(open_nodes[r["node"]][r["place"]])
                    feature[node], bound[node], left[node] = slot, r["bound"], len(feature)
                    top_gains.append((tree_of[node], slot, r["gain"]))
                    for size in (r["below"], r["above"]):
                        if size > block:
                            tried[len(feature)] = 0
                        for column, value in ((feature, -1), (bound, 0), (left, 0), (tree_of, tree_of[node])):
                            column.append(value)
                elif r["place"] == -1 and not at and tries < features:
                    tried[r["node"]] = tries  # none of these can split it: try all others
                else:
                    done[r["node"]] = r["value"]

        nodes = _nodes(feature, bound, left)
        tasks = -(-int((nodes.feature < 0).sum()) // NODES_PER_TASK)
        share = partial(_share, features=features, trees=range(trees), nodes=nodes, seed=seed, done=set(done))
        leaf = Nodes(np.array([-1], np.int32), np.zeros(1, np.uint8), np.zeros(1, np.int32))
        leaves = [_subtree(node, leaf, np.array([value]), np.zeros(1)) for node, value in done.items()]
        subtrees = staged(
            packed.mapInArrow(share, SHARES).repartition(tasks, "node").groupBy("node")
            .applyInPandas(partial(_grow, features=features, tries=tries, seed=seed), SUBTREES)
            .unionByName(spark.createDataFrame(leaves, SUBTREES)),
            "subtrees",
        )
        owners = spark.createDataFrame(list(enumerate(tree_of)), "node int, tree int")
        gains = subtrees.select("node", F.inline(F.arrays_zip("slots", "gains"))).join(owners, "node").select(
            "tree", F.col("slots").alias("slot"), F.col("gains").alias("gain")
        ).unionByName(spark.createDataFrame(top_gains, "tree int, slot int, gain double"))
        sums = gains.groupBy("tree", "slot").agg(F.sum("gain").alias("gain"))
        whole = sums.groupBy("tree").agg(F.sum("gain").alias("whole")).where("whole > 0")
        shares = dict(sums.join(whole, "tree").groupBy("slot").agg(F.sum(F.col("gain") / F.col("whole"))).collect())
        total = sum(shares.values()) or 1.0
        model = FullDepthForestModel(numTrees=trees, importances=[shares.get(i, 0.0) / total for i in range(features)])
        model.subtrees = subtrees.drop("slots", "gains")
        model.tops = spark.createDataFrame(list(zip(range(len(feature)), feature, bound, left)), "node int, feature int, bound int, left int")
        model.bounds = spark.createDataFrame([(i, b.tolist()) for i, b in enumerate(bounds)], "slot int, bounds array<double>")
        return model


def _nodes(feature, bound, left) -> Nodes:
    return Nodes(np.array(feature, np.int32), np.array(bound, np.uint8), np.array(left, np.int32))


TABLES = ("subtrees", "tops", "bounds")


class _ForestWriter(MLWriter):
    def __init__(self, instance: "FullDepthForestModel"):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession)
        for name in TABLES:
            getattr(self.instance, name).write.parquet(f"{path}/{name}")


class _ForestReader(DefaultParamsReader):
    def load(self, path: str) -> "FullDepthForestModel":
        model = super().load(path)
        for name in TABLES:
            setattr(model, name, self.sparkSession.read.parquet(f"{path}/{name}"))
        return model


class FullDepthForestModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted forest: adds ``probability``, the mean of the trees' class shares in the leaf that a row reaches.

    ``subtrees`` is the table of the trees' lower parts, ``tops`` their few
    upper nodes and ``bounds`` the bounds between bins; all are saved with the model.
    """

    numTrees = Param(Params._dummy(), "numTrees", "trees", typeConverter=TypeConverters.toInt)
    importances = Param(Params._dummy(), "importances", "share of the gain per slot", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, numTrees=None, importances=None):
        super().__init__()
        self.subtrees = self.tops = self.bounds = None
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ForestReader(cls)

    @property
    def featureImportances(self) -> DenseVector:
        return DenseVector(self.getOrDefault("importances"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        bounds = [np.array(r["bounds"], float) for r in self.bounds.orderBy("slot").collect()]
        nodes = _nodes(*zip(*[r[1:] for r in self.tops.orderBy("node").collect()]))
        tasks = -(-int((nodes.feature < 0).sum()) // NODES_PER_TASK)
        rows = staged(dataset.withColumn("_row", F.monotonically_increasing_id()), "rows-to-score")
        route = partial(_route, bounds=bounds, trees=self.getOrDefault("numTrees"), nodes=nodes)
        routed = rows.select("_row", vector_to_array("features").alias("features")).mapInArrow(
            route, "node int, tree int, chunk long, places binary, bins binary")
        scored = routed.repartition(tasks, "node").groupBy("node").cogroup(self.subtrees.repartition(tasks, "node").groupBy("node")).applyInPandas(
            partial(_apply, features=len(bounds)), "tree int, chunk long, places binary, scores binary")
        means = scored.groupBy("chunk").applyInPandas(_mean, "_row long, _score double")
        probability = array_to_vector(F.array(1 - F.col("_score"), F.col("_score")))
        return rows.join(means, "_row").select(*dataset.columns, probability.alias("probability"))
