"""All pairs of vectors that point in nearly the same direction, with cover trees.

Vectors are compared by the distance of their directions: unit vectors of cosine c
lie ``sqrt(2 - 2c)`` apart.  A node of a cover tree has a centre and a radius that
covers all its vectors, and its children lie half as far from their centres, or
less.  Two nodes are walked together from the root down.  If their centres are
further apart than the limit and both radii, no pair of theirs links; if all their
vectors must lie within the limit, all pairs do, without being looked at; only
nodes in between are opened.

The upper levels are tables: cells with too many vectors are split around centres
of their own, until each fits into one task.  There every cell gets a tree of its
own, and cells that may hold links meet in pairs.  A pair returns how many links
each vector has and a spanning forest of these links, never the links themselves.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..storage import stored
from .components import connected_components
from .textbatch import expand

LEAST_COSINE = 0.9
CELL_ROWS = 4096            #: different vectors in a cell at most
CELLS_TOGETHER = 4          #: cells in each of the two parts that a task compares
LEAST_PARTS = 8             #: parts into which fewer cells are dealt, so that enough tasks share the work
MOST_PARTS = 64             #: cells into which one is split at a time
SLACK = 0.005               #: distance by which bounds are widened, as they are found in single precision
DENSE = 4096                #: pairs of children from which on they are compared as one matrix
SETTLED_AT_ONCE = 1 << 16   #: pairs of nodes whose centres are compared at a time
OPENED_AT_ONCE = 1 << 20    #: pairs of children at a time


def unit_rows(data: bytes | list[bytes], size: int, kind: str) -> np.ndarray:
    """Vectors of ``size`` bytes each, in double precision and scaled to length 1."""
    rows = np.frombuffer(data if isinstance(data, bytes) else b"".join(data), kind).reshape(-1, size // np.dtype(kind).itemsize).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, initial=0, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


@dataclass
class CoverTree:
    """Nested nodes over the vectors of a cell, which are in such an order that each node has a range of them."""

    ids: np.ndarray
    copies: np.ndarray      # rows of the table that have each vector
    raw: bytes
    center: np.ndarray      # for each node its centre ...
    begin: np.ndarray       # ... the first of its vectors ...
    end: np.ndarray
    radius: np.ndarray
    child: np.ndarray       # ... and its first child; a single vector has none
    last: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, copies: np.ndarray, raw: list[bytes], kind: str) -> CoverTree:
        rows = unit_rows(raw, len(raw[0]), kind).astype(np.float32)
        cosine = rows @ rows.T
        order = np.zeros(len(ids), np.int64)
        center, begin, members = [0], [0], [np.arange(len(ids))]
        radius, child, last = [], [], []
        node = 0
        while node < len(center):
            inside = members[node]
            members[node] = None
            child.append(len(center))
            if len(inside) == 1:
                order[begin[node]] = inside[0]
                radius.append(0.0)
                last.append(len(center))
                node += 1
                continue
            radius.append(float(np.sqrt(np.maximum(2 - 2 * cosine[inside[0], inside].min(), 0))))
            half = 2.0 ** (np.ceil(np.log2(radius[-1])) - 1) if radius[-1] > SLACK else 0
            at = begin[node]
            if not half:    # all but equal: there is nothing left to tell apart
                parts = np.split(inside, len(inside))
            else:
                parts = []
                while len(inside):
                    near = cosine[inside[0], inside] >= 1 - half * half / 2
                    near[0] = True
                    parts.append(inside[near])
                    inside = inside[~near]
            for part in parts:
                center.append(int(part[0]))
                begin.append(at)
                members.append(part)
                at += len(part)
            last.append(len(center))
            node += 1
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        sizes = np.zeros(len(center), np.int64)
        for k in range(len(center) - 1, -1, -1):
            sizes[k] = sizes[child[k]:last[k]].sum() if last[k] > child[k] else 1
        begin = np.array(begin)
        return cls(ids[order], copies[order], b"".join(raw[i] for i in order.tolist()), place[center], begin, begin + sizes,
                   np.array(radius), np.array(child), np.array(last))


class Side:
    """One of two trees that are walked together, and what is found out about its vectors."""

    def __init__(self, tree: CoverTree, kind: str):
        self.tree = tree
        self.rows = unit_rows(tree.raw, len(tree.raw) // len(tree.ids), kind)
        self.centers = self.rows[tree.center].astype(np.float32)
        self.weight = np.r_[0, np.cumsum(tree.copies)]
        self.fan = tree.last - tree.child                    # 0 for a single vector
        self.links = np.zeros(len(tree.ids) + 1, np.int64)   # changes from each vector to the next
        self.itself = np.zeros(len(tree.ids) + 1, np.int64)  # likewise, how often a vector is among its own links
        self.joined = np.zeros(len(tree.center), bool)       # nodes whose vectors all hang together

    def link(self, nodes: np.ndarray, other: Side, others: np.ndarray) -> None:
        """Link all vectors of each node with all of another one."""
        weight = other.weight[other.tree.end[others]] - other.weight[other.tree.begin[others]]
        np.add.at(self.links, self.tree.begin[nodes], weight)
        np.add.at(self.links, self.tree.end[nodes], -weight)
        self.joined[nodes] = True

    def counts(self) -> np.ndarray:
        return np.cumsum(self.links)[:-1] - self.tree.copies * np.cumsum(self.itself)[:-1]


class Walk:
    """The walk over the pairs of nodes of two trees, or of one with itself."""

    def __init__(self, one: CoverTree, two: CoverTree, least: float, kind: str):
        self.least, self.limit = least, float(np.sqrt(2 - 2 * least))
        self.one = Side(one, kind)
        self.two = self.one if two is one else Side(two, kind)
        self.same = two is one
        self.shift = 0 if self.same else len(one.ids)
        self.edges = [np.zeros((2, 0), np.int64)]            # places of linked vectors, those of the second tree behind
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.settle(np.zeros(1, np.int64), np.zeros(1, np.int64))
        while self.waiting:
            self.open(*self.waiting.pop())

    def settle(self, x: np.ndarray, y: np.ndarray) -> None:
        """Decide pairs of nodes; those in between wait to be opened."""
        for k in range(0, len(x), SETTLED_AT_ONCE):
            self._settle(x[k:k + SETTLED_AT_ONCE], y[k:k + SETTLED_AT_ONCE])

    def _settle(self, x: np.ndarray, y: np.ndarray) -> None:
        one, two = self.one, self.two
        apart = np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ij->i", one.centers[x], two.centers[y]), 0))
        equal = (x == y) & self.same
        apart[equal] = 0
        radii = one.tree.radius[x] + two.tree.radius[y]
        single = (one.fan[x] == 0) & (two.fan[y] == 0)
        whole = ~single & (apart + radii <= self.limit - SLACK)
        near = np.flatnonzero(single & ~equal & (apart <= self.limit + SLACK))
        whole[near] = np.einsum("ij,ij->i", one.rows[one.tree.center[x[near]]], two.rows[two.tree.center[y[near]]]) >= self.least

        p, q = x[whole], y[whole]
        own = equal[whole]
        one.link(p, two, q)
        two.link(q[~own], one, p[~own])
        np.add.at(one.itself, one.tree.begin[p[own]], 1)
        np.add.at(one.itself, one.tree.end[p[own]], -1)
        self.edges.append(np.stack([one.tree.center[p], two.tree.center[q] + self.shift]))
        if sum(e.shape[1] for e in self.edges) > OPENED_AT_ONCE:
            root = self.roots()
            moved = np.flatnonzero(root != np.arange(len(root)))
            self.edges = [np.stack([moved, root[moved]])]

        between = ~whole & ~single & (apart <= self.limit + radii + SLACK)
        x, y = x[between], y[between]
        dense = np.maximum(one.fan[x], 1) * np.maximum(two.fan[y], 1) >= DENSE
        self.waiting += [(np.array([i]), np.array([j])) for i, j in zip(x[dense].tolist(), y[dense].tolist())]
        if not dense.all():
            self.waiting.append((x[~dense], y[~dense]))

    def open(self, x: np.ndarray, y: np.ndarray) -> None:
        """Settle the pairs of children of each pair of nodes; a node without children stands for itself."""
        one, two = self.one, self.two
        high, wide = np.maximum(one.fan[x], 1), np.maximum(two.fan[y], 1)
        if high[0] * wide[0] >= DENSE:
            rows, columns = (np.arange(n) + (s.tree.child[i] if s.fan[i] else i) for s, i, n in ((one, x[0], high[0]), (two, y[0], wide[0])))
            alone = two.fan[columns] == 0
            for columns, radius in ((columns[alone], np.zeros(1)), (columns[~alone], two.tree.radius[columns[~alone]])):
                for k in range(0, len(rows), 512):
                    part = rows[k:k + 512]
                    reach = np.minimum(one.tree.radius[part][:, None] + (radius + self.limit + SLACK), 2.1).astype(np.float32)
                    u, v = np.nonzero(one.centers[part] @ two.centers[columns].T >= 1 - reach * reach / 2)
                    self._settle_children(part[u], columns[v], np.full(len(u), x[0] == y[0]))
            return
        n = max(1, int(np.searchsorted(np.cumsum(high * wide), OPENED_AT_ONCE, side="right")))
        if n < len(x):
            self.waiting.append((x[n:], y[n:]))
        pairs = (high * wide)[:n]
        number, i, j, wide = expand(np.zeros(n, np.int64), pairs), np.repeat(x[:n], pairs), np.repeat(y[:n], pairs), np.repeat(wide[:n], pairs)
        self._settle_children(np.where(one.fan[i] > 0, one.tree.child[i] + number // wide, i), np.where(two.fan[j] > 0, two.tree.child[j] + number % wide, j), i == j)

    def _settle_children(self, x: np.ndarray, y: np.ndarray, siblings: np.ndarray) -> None:
        once = ~siblings | (x <= y) if self.same else slice(None)
        self.settle(x[once], y[once])

    def roots(self) -> np.ndarray:
        """The smallest place that each vector hangs together with."""
        return forest(self.shift + len(self.two.tree.ids), *np.concatenate(self.edges, axis=1))

    def linked(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The vectors with links: their ids, how many rows each links to, and one id for all that hang together."""
        sides = [(self.one, 0)] if self.same else [(self.one, 0), (self.two, self.shift)]
        for side, shift in sides:
            nodes = np.flatnonzero(side.joined)
            sizes = side.tree.end[nodes] - side.tree.begin[nodes]
            self.edges.append(np.stack([expand(side.tree.begin[nodes], sizes), np.repeat(side.tree.center[nodes], sizes)]) + shift)
        ids, counts = np.concatenate([s.tree.ids for s, _ in sides]), np.concatenate([s.counts() for s, _ in sides])
        some = np.flatnonzero(counts)
        return ids[some], counts[some], ids[self.roots()[some]]


def forest(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest place that each of ``n`` places reaches over links."""
    root = np.arange(n)
    while True:
        a, b = root[left], root[right]
        low, before = np.minimum(a, b), root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        while (root[root] != root).any():
            root = root[root]
        if (root == before).all():
            return root


def _keyed(kind: str) -> Callable:
    """Every vector as bytes, or null if nothing can link to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("embedding")
            sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
            raw = np.full(len(batch), None, object)
            for size in np.unique(sizes[sizes > 0]).tolist():
                rows = np.flatnonzero(sizes == size)
                values = pc.list_flatten(vectors.take(pa.array(rows))).to_numpy(zero_copy_only=False).reshape(-1, size).astype(kind)
                good = np.isfinite(values).all(axis=1) & (values != 0).any(axis=1)
                raw[rows[good]] = np.ascontiguousarray(values[good] + 0.0).view(f"V{values[0].nbytes}").ravel().tolist()  # no negative zeros
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(raw, pa.binary())], names=["vec_id", "raw"])
    return run


def _nearest(kind: str) -> Callable:
    """Move the rows of split cells to the cell of the nearest centre."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas()
            rows["apart"] = 0.0
            for parent, part in rows[rows["centers"].notna()].groupby("cell"):
                centers = unit_rows(list(part["centers"].iloc[0]), len(part["raw"].iloc[0]), kind)
                cosine = unit_rows(part["raw"].tolist(), len(part["raw"].iloc[0]), kind) @ centers.T
                # vectors as near to one centre as to another are dealt out by their number
                tie = (part["node"].to_numpy()[:, None] * 7919 + 104729 * np.arange(len(centers))) % 1009 * 1e-12
                best = (cosine + tie).argmax(axis=1)
                rows.loc[part.index, "cell"] = [f"{parent}.{k + 1}" for k in best.tolist()]
                rows.loc[part.index, "apart"] = np.sqrt(np.maximum(2 - 2 * cosine[np.arange(len(part)), best], 0))
            yield pa.RecordBatch.from_pandas(rows[["node", "raw", "copies", "cell", "apart"]], preserve_index=False)
    return run


def split_cells(nodes: DataFrame, kind: str, cell_rows: int) -> tuple[DataFrame, list[DataFrame]]:
    """Put vectors (``node``, ``raw``, ``copies``) into cells of at most ``cell_rows``.

    Also returns the levels of cells above, from the top: each has every ``cell`` of
    its level, its ``parent`` in the level before, ``center``, ``hub`` (the
    centre's node), ``radius`` and ``weight`` (rows of the table in it).
    """
    nodes, levels = nodes.withColumn("cell", F.octet_length("raw").cast("string")), []
    while True:
        large = nodes.groupBy("cell").agg(F.count("*").alias("n")).where(F.col("n") > cell_rows)
        large = stored(large.select("cell", F.least(F.lit(MOST_PARTS), F.ceil(2 * F.col("n") / cell_rows)).alias("parts")))
        if large.isEmpty():
            return nodes, levels
        place = F.row_number().over(Window.partitionBy("cell").orderBy(F.xxhash64("node"), "node"))
        picked = nodes.withColumn("k", place).where(F.col("k") <= MOST_PARTS).join(large, "cell").where("k <= parts")
        picked = stored(picked.select(F.col("cell").alias("parent"), "k", F.concat("cell", F.lit("."), "k").alias("cell"), F.col("raw").alias("center"), F.col("node").alias("hub")))
        centers = picked.groupBy(F.col("parent").alias("cell")).agg(F.sort_array(F.collect_list(F.struct("k", "center")))["center"].alias("centers"))
        nodes = stored(nodes.select("node", "raw", "copies", "cell").join(centers, "cell", "left").mapInArrow(
            _nearest(kind), "node long, raw binary, copies long, cell string, apart double"))
        filled = nodes.groupBy("cell").agg(F.max("apart").alias("radius"), F.sum("copies").alias("weight"))
        level = picked.drop("k").join(filled, "cell")
        if levels:
            as_before = levels[-1].join(large, "cell", "left_anti").withColumn("parent", F.col("cell"))
            level = level.unionByName(as_before)
        levels.append(stored(level))


def _between(least: float, kind: str) -> Callable:
    """Leave out pairs of cells that are too far apart, and mark those whose vectors all link."""
    limit = float(np.sqrt(2 - 2 * least))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (unit_rows(batch.column(c).to_pylist(), len(batch.column(c)[0].as_py()), kind) if len(batch) else np.zeros((0, 1)) for c in ("center", "other_center"))
            apart = np.sqrt(((a - b) ** 2).sum(axis=1))
            radii = batch.column("radius").to_numpy() + batch.column("other_radius").to_numpy()
            out = batch.append_column("whole", pa.array(apart + radii <= limit - SLACK)).filter(pa.array(apart <= limit + radii + SLACK))
            yield out.drop_columns(["center", "other_center", "radius", "other_radius"])
    return run


def cell_pairs(levels: list[DataFrame], least: float, kind: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Walk over pairs of cells from the top level down.

    Returns the pairs of the last level that may hold links (``a``, ``b``); for its
    cells the ``links`` found on the way, with ``own`` where a cell is linked with
    itself, and ``hub``, a node that all its vectors hang together with; and the
    links between such hubs.
    """
    pairs, known, edges = None, None, None
    for level in levels:
        other = level.select(*(F.col(c).alias(f"other_{c}") for c in level.columns))
        if pairs is None:   # vectors of one length share a top cell
            below = level.join(other, (F.col("parent") == F.col("other_parent")) & (F.col("cell") <= F.col("other_cell")))
        else:
            below = pairs.join(level, F.col("a") == F.col("parent")).join(other, F.col("b") == F.col("other_parent"))
            below = below.where((F.col("a") != F.col("b")) | (F.col("cell") <= F.col("other_cell")))
        columns = ["cell", "other_cell", "hub", "other_hub", "weight", "other_weight"]
        judged = stored(below.select(*columns, "center", "other_center", "radius", "other_radius").mapInArrow(
            _between(least, kind), "cell string, other_cell string, hub long, other_hub long, weight long, other_weight long, whole boolean"))
        whole = judged.where("whole")
        found = whole.select("cell", F.col("other_weight").alias("links"), (F.col("cell") == F.col("other_cell")).cast("int").alias("own")).unionByName(
            whole.where("cell != other_cell").select(F.col("other_cell").alias("cell"), F.col("weight").alias("links"), F.lit(0).alias("own")))
        found = found.groupBy("cell").agg(F.sum("links").alias("links"), F.max("own").alias("own"))
        state = level.select("cell", "parent", F.col("hub").alias("center_hub")).join(found, "cell", "left")
        hub = F.when(F.col("links").isNotNull(), F.col("center_hub"))
        state = state.select("cell", "parent", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("own", F.lit(0)).alias("own"), hub.alias("hub"))
        links = whole.select(F.col("hub").alias("a"), F.col("other_hub").alias("b"))
        if known is not None:
            above = known.select(F.col("cell").alias("parent"), F.col("links").alias("l"), F.col("own").alias("o"), F.col("hub").alias("h"))
            state = state.join(above, "parent")
            links = links.unionByName(state.where("hub is not null and h is not null").select(F.col("hub").alias("a"), F.col("h").alias("b"))).unionByName(edges)
            state = state.select("cell", (F.col("links") + F.col("l")).alias("links"), F.greatest("own", "o").alias("own"), F.coalesce("hub", "h").alias("hub"))
        known, edges = stored(state.select("cell", "links", "own", "hub")), links
        pairs = judged.where("not whole").select(F.col("cell").alias("a"), F.col("other_cell").alias("b"))
    return pairs, known, edges


def _planted(kind: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                members = sorted(row["members"], key=lambda m: m["node"])
                tree = CoverTree.of(np.array([m["node"] for m in members]), np.array([m["copies"] for m in members]), [m["raw"] for m in members], kind)
                yield pa.RecordBatch.from_pydict({"cell": [row["cell"]], "tree": [pickle.dumps(tree)]})
    return run


def _walked(least: float, kind: str) -> Callable:
    """Links of each pair of cells, whose trees lie side by side."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                a, b = batch.column("a")[k], batch.column("b")[k]
                one = pickle.loads(batch.column("tree")[k].as_buffer())
                two = one if a == b else pickle.loads(batch.column("other_tree")[k].as_buffer())
                found = Walk(one, two, least, kind).linked()
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], names=["node", "links", "other"])
    return run


def meet(pairs: DataFrame, trees: DataFrame) -> DataFrame:
    """Bring the trees of each pair of cells (``a``, ``b``) together: ``a, b, tree, other_tree``.

    A cell is in as many pairs as there are cells, so its tree isn't shuffled for each.
    The trees are dealt out once, and every task reads two small parts of them.
    """
    cells = trees.count()
    parts = max(-(-cells // CELLS_TOGETHER), min(cells, LEAST_PARTS), 1)
    partners = pairs.groupBy("a").agg(F.collect_set("b").alias("partners"))
    one = trees.withColumnRenamed("cell", "a").join(partners, "a").repartition(parts)
    two = trees.select(F.col("cell").alias("b"), F.col("tree").alias("other_tree")).repartition(parts)
    return one.join(two.hint("shuffle_replicate_nl"), F.array_contains("partners", F.col("b"))).select("a", "b", "tree", "other_tree")


def near_vectors(vectors: DataFrame, least: float = LEAST_COSINE, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Link all vectors whose cosine is ``least`` or more.

    ``vectors`` needs ``vec_id`` and ``embedding``, an array of numbers; further
    columns are ignored.  One row comes back per row: ``vec_id``, ``n_links`` (other
    rows that it links to) and ``component_id`` (smallest vec_id that links lead to,
    its own included).

    Vectors that are null, empty or zero, or that hold null or non-finite numbers,
    link to nothing, and neither do vectors of different lengths.  Repeated rows
    count each.  Rows without a vec_id link like others; their component is named
    after the others in it, or is null.
    """
    element = vectors.schema["embedding"].dataType.elementType
    kind = "<f4" if isinstance(element, T.FloatType) else "<f8"
    numbers = F.col("embedding") if kind == "<f4" else F.col("embedding").cast("array<double>")
    keyed = stored(vectors.select(F.col("vec_id").cast("long"), numbers.alias("embedding")).mapInArrow(_keyed(kind), "vec_id long, raw binary"))
    nodes = keyed.where("raw is not null").groupBy("raw").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()))

    placed, levels = split_cells(nodes.select("node", "raw", "copies"), kind, cell_rows)
    trees = stored(placed.groupBy("cell").agg(F.collect_list(F.struct("node", "copies", "raw")).alias("members")).mapInArrow(_planted(kind), "cell string, tree binary"))
    if levels:
        pairs, known, edges = cell_pairs(levels, least, kind)
        pairs = pairs.unionByName(trees.join(levels[-1], "cell", "left_anti").select(F.col("cell").alias("a"), F.col("cell").alias("b")))
    else:
        pairs = trees.select(F.col("cell").alias("a"), F.col("cell").alias("b"))
    found = stored(meet(pairs, trees).mapInArrow(_walked(least, kind), "node long, links long, other long"))

    links, together = found.select("node", "links", F.lit(0).alias("own")), found.select(F.col("node").alias("a"), F.col("other").alias("b"))
    if levels:
        inside = placed.select("node", "copies", "cell").join(known.where("hub is not null"), "cell")
        links = links.unionByName(inside.select("node", "links", "own"))
        together = together.unionByName(inside.select(F.col("node").alias("a"), F.col("hub").alias("b"))).unionByName(edges)
    links = links.groupBy("node").agg(F.sum("links").alias("links"), F.max("own").alias("own"))
    root = nodes.select("node", "first", "copies", "raw").join(connected_components(together), "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = root.groupBy("root").agg(F.min("first").alias("component_id"))
    n_links = F.coalesce(F.col("links") - F.col("own") * F.col("copies"), F.lit(0)) + F.col("copies") - 1
    known_nodes = root.join(named, "root").join(links, "node", "left").select("raw", n_links.alias("n_links"), "component_id")
    return keyed.join(known_nodes, "raw", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("raw").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
