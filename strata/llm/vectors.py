"""Near copies among embedding vectors, found by comparing cover trees instead of single vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.simhash import Forest
from strata.operators.components import connected_components
from strata.sources.shared import stored

LEAST_COSINE = 0.9
TREE_SIZE = 4096
GROUP_SIZE = 1 << 16  # vectors that a task holds twice, at the most
_LEAST_GROUPS = 8
_GUIDES = 256
# Radii halve from level to level.  Unit vectors are at most 2 apart, so nodes
# wider than the first ones here could never be told apart by their distance.
_RADII = 0.5 / 2.0 ** np.arange(5)
_SLACK = 1e-5  # more than single precision loses
_DIRECT = 1 << 12  # pairs of vectors that are compared at once rather than by further levels
_TILE = 2048

_TREE = "part long, nodes binary, vectors binary, levels binary"
_TREE_NAMES = [field.split()[0] for field in _TREE.split(", ")]
_LINKS = "node long, near long, n long"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class CoverTree:
    """Unit vectors in nested nodes.  A node's vectors stand in a row, its centre first.

    ``levels`` has for each vector the first level at which it is a centre; it is
    one at all deeper levels too.  Nodes at level k reach ``_RADII[k]`` at the most.
    """

    def __init__(self, vectors: np.ndarray, levels: np.ndarray):
        self.exact, self.rough, self.levels = vectors, vectors.astype(np.float32), levels
        self.starts = [np.flatnonzero(levels <= k) for k in range(len(_RADII))]
        self.ends = [np.append(s[1:], len(levels)) for s in self.starts]
        self.reach = []
        for start, end in zip(self.starts, self.ends):
            apart = self.exact - np.repeat(self.exact[start], end - start, axis=0)
            distance = np.sqrt(np.einsum("ij,ij->i", apart, apart))
            self.reach.append(np.maximum.reduceat(distance, start) if len(start) else distance)

    @staticmethod
    def order(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The order in which vectors stand in their tree, and their levels."""
        rough = vectors.astype(np.float32)
        cosine = rough @ rough.T
        places, levels = [], []

        def divide(members: np.ndarray, level: int, top: int) -> None:
            """Cover ``members`` by nodes; the first centre has been one since level ``top``."""
            if len(members) == 1 or level == len(_RADII):
                places.extend(members.tolist())
                levels.extend([top] + [len(_RADII)] * (len(members) - 1))
                return
            near = cosine[np.ix_(members, members)] if level else cosine
            near = near >= 1 - (_RADII[level] - _SLACK) ** 2 / 2
            lonely, open_ = near.sum(1) <= 1, np.ones(len(members), bool)
            for i in range(len(members)):
                if open_[i]:
                    own = [i] if lonely[i] else np.flatnonzero(near[i] & open_)
                    open_[own] = False
                    open_[i] = False
                    rest = [k for k in own if k != i]
                    divide(members[[i, *rest]], level + 1, top if i == 0 else level)

        if len(vectors):
            divide(np.arange(len(vectors)), 0, 0)
        return np.array(places, np.int64), np.array(levels, np.int8)


class Traversal:
    """Links between the vectors of some trees, counted, and joined to groups."""

    def __init__(self, trees: list[CoverTree], least_cosine: float):
        self.trees, self.cosine = trees, least_cosine
        self.distance = np.sqrt(2 - 2 * least_cosine)
        self.first = np.cumsum([0, *(len(t.levels) for t in trees)])
        self.links = np.zeros(self.first[-1], np.int64)
        self.forest = Forest(self.first[-1])

    def compare(self, i: int, k: int) -> None:
        """All links between trees i and k (or within one tree)."""
        self._nodes(i, k, 0, slice(None), slice(None))

    def _nodes(self, i: int, k: int, level: int, of_i: slice, of_k: slice) -> None:
        """Compare the nodes that ``of_i`` and ``of_k`` pick at a level.

        Nodes further apart than their reach allows hold no link.  If even their
        furthest vectors are near, all are linked.  Others are opened.
        """
        a, b = self.trees[i], self.trees[k]
        start_a, end_a, reach_a = (x[level][of_i] for x in (a.starts, a.ends, a.reach))
        start_b, end_b, reach_b = (x[level][of_k] for x in (b.starts, b.ends, b.reach))
        inner = i == k and of_i == of_k
        single_a, single_b = end_a - start_a == 1, end_b - start_b == 1
        for some_a in (np.flatnonzero(single_a), np.flatnonzero(~single_a)):
            for some_b in (np.flatnonzero(single_b), np.flatnonzero(~single_b)):
                if not (len(some_a) and len(some_b)):
                    continue
                alone = single_a[some_a[0]] and single_b[some_b[0]]
                cosine = a.rough[start_a[some_a]] @ b.rough[start_b[some_b]].T
                allowed = 0 if alone else reach_a[some_a][:, None] + reach_b[some_b]
                row, column = np.nonzero(cosine >= 1 - np.minimum(self.distance + allowed + _SLACK, 2) ** 2 / 2 - _SLACK)
                p, q = some_a[row], some_b[column]
                if inner:
                    row, column, p, q = (x[p <= q] for x in (row, column, p, q))
                if alone:
                    other = (p != q) if inner else np.ones(len(p), bool)
                    self._singles(i, k, start_a[p[other]], start_b[q[other]])
                    continue
                furthest = np.sqrt(np.maximum(2 - 2 * cosine[row, column], 0)) + reach_a[p] + reach_b[q]
                for x, y, near in zip(p.tolist(), q.tolist(), (furthest <= self.distance - 1e-3).tolist()):
                    same = inner and x == y
                    self._pair(i, k, level, (start_a[x], end_a[x]), (start_b[y], end_b[y]), near, same)

    def _pair(self, i: int, k: int, level: int, a: tuple[int, int], b: tuple[int, int], near: bool, same: bool) -> None:
        size_a, size_b = a[1] - a[0], b[1] - b[0]
        at_a, at_b = self.first[i], self.first[k]
        if near:
            self.links[at_a + a[0]:at_a + a[1]] += size_b - same
            if not same:
                self.links[at_b + b[0]:at_b + b[1]] += size_a
            members_a, members_b = np.arange(*a) + at_a, np.arange(*b) + at_b
            self.forest.link(members_a, np.full(size_a, members_b[0]))
            self.forest.link(members_b, np.full(size_b, members_a[0]))
        elif level + 1 == len(_RADII) or size_a * size_b <= _DIRECT:
            self._vectors(i, k, a, b, same)
        else:
            below = [slice(*np.searchsorted(self.trees[t].starts[level + 1], ends).tolist()) for t, ends in ((i, a), (k, b))]
            self._nodes(i, k, level + 1, *below)

    def _singles(self, i: int, k: int, a: np.ndarray, b: np.ndarray) -> None:
        linked = np.einsum("ij,ij->i", self.trees[i].exact[a], self.trees[k].exact[b]) >= self.cosine
        a, b = a[linked] + self.first[i], b[linked] + self.first[k]
        np.add.at(self.links, a, 1)
        np.add.at(self.links, b, 1)
        self.forest.link(a, b)

    def _vectors(self, i: int, k: int, a: tuple[int, int], b: tuple[int, int], same: bool) -> None:
        for s in range(*a, _TILE):
            for t in range(s if same else b[0], b[1], _TILE):
                end_s, end_t = min(s + _TILE, a[1]), min(t + _TILE, b[1])
                linked = self.trees[i].exact[s:end_s] @ self.trees[k].exact[t:end_t].T >= self.cosine
                at_a, at_b = s + self.first[i], t + self.first[k]
                if same and s == t:
                    np.fill_diagonal(linked, False)
                else:
                    self.links[at_b:at_b + end_t - t] += linked.sum(0)
                self.links[at_a:at_a + end_s - s] += linked.sum(1)
                apart = self.forest.root[at_a:at_a + end_s - s, None] != self.forest.root[at_b:at_b + end_t - t]
                row, column = np.nonzero(linked & apart)
                self.forest.link(row + at_a, column + at_b)


def _usable(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose vectors have a direction, and these vectors side by side.

    Vectors of other lengths than the rest's usual one can't be compared; they fail.
    """
    size = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(size > 0)
    if not len(rows):
        return rows, np.empty((0, 0))
    if len(np.unique(size[rows])) > 1:
        raise ValueError(f"vectors of different lengths: {sorted({*size[rows].tolist()})[:5]}")
    flat = vectors.take(pa.array(rows)).flatten().cast(pa.float64())
    flat = flat.fill_null(np.nan).to_numpy().reshape(len(rows), -1)
    most = np.abs(flat).max(1)
    good = np.isfinite(most) & (most > 0)
    return rows[good], flat[good] / most[good, None]  # no square over- or underflows


def _placed(guides: np.ndarray):
    """The guide that each vector is nearest to (-1: the vector has no direction)."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, vectors = _usable(batch.column("vector"))
            vectors = unit(vectors) if len(rows) else vectors
            near, packed = np.full(len(batch), -1), np.full(len(batch), None, object)
            if len(rows):
                near[rows] = (vectors @ guides.T).argmax(1)
                packed[rows] = [v.tobytes() for v in vectors]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(near, pa.int32()), pa.array(packed, pa.binary())],
                                             ["id", "guide", "vector"])
    return place


def _planted(table: pa.Table) -> pa.Table:
    """Cover trees over the neighbouring vectors of a part."""
    table, trees = table.sort_by("node"), []
    for at in range(0, len(table), TREE_SIZE):
        some = table.slice(at, TREE_SIZE)
        vectors = np.frombuffer(b"".join(some["vector"].to_pylist())).reshape(len(some), -1)
        order, levels = CoverTree.order(vectors)
        trees.append((some["part"][0].as_py(), some["node"].to_numpy()[order].tobytes(), vectors[order].tobytes(), levels.tobytes()))
    return pa.table([pa.array(column) for column in zip(*trees)], _TREE_NAMES)


def _compared(least_cosine: float):
    def compare(key: tuple, table: pa.Table) -> pa.Table:
        low, high = (x.as_py() for x in key)
        part = table["part"].to_pylist()
        names = np.concatenate([np.frombuffer(n, np.int64) for n in table["nodes"].to_pylist()])
        trees = []
        for packed, levels in zip(table["vectors"].to_pylist(), table["levels"].to_pylist()):
            levels = np.frombuffer(levels, np.int8)
            trees.append(CoverTree(np.frombuffer(packed).reshape(len(levels), -1), levels))
        walk = Traversal(trees, least_cosine)
        for i in range(len(trees)):
            for k in range(i, len(trees)):
                if (min(part[i], part[k]), max(part[i], part[k])) == (low, high):
                    walk.compare(i, k)
        some = np.flatnonzero(walk.links)
        return pa.table([names[some], names[walk.forest.root[some]], walk.links[some]], ["node", "near", "n"])
    return compare


def near_vectors(df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", least_cosine: float = LEAST_COSINE) -> DataFrame:
    """One row per vector: how many others it is near to, and the group that such links lead to.

    Vectors are linked if their cosine is ``least_cosine`` or more, computed in
    double precision; none is missed.  They are sorted by the nearest of a few
    guide vectors and put in cover trees, nested nodes of halving radii.  Two
    trees are compared from the top: pairs of nodes too far apart for a link are
    dropped, pairs whose vectors must all be near are counted as a whole.  Tight
    groups cost little that way, however large.  Vectors far from all others
    remain single nodes, and single nodes are compared in pairs of groups of up
    to ``GROUP_SIZE``, so time grows with the square of their number.

    Vectors that are NULL or empty, zero, or hold NULL or non-finite values have
    no links.  Vectors of different lengths are an error.

    Columns: the id, ``n_links``, ``component_id`` (the smallest id that links lead
    to, the own one included; a NULL id comes last) and ``kept`` (true for one
    row of each group, that of this id).
    """
    spark = df.sparkSession
    rows = df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    total = rows.count()
    sample = rows.where("vector is not null").orderBy(F.xxhash64("vector")).limit(_GUIDES).select("vector").toArrow()["vector"].combine_chunks()
    _, guides = _usable(sample)
    parts = max(_LEAST_GROUPS, -(-total // GROUP_SIZE))
    placed = rows.mapInArrow(_placed(unit(guides) if len(guides) else guides), "id long, guide int, vector binary")
    vectors = stored(placed.repartitionByRange(parts, "guide", F.xxhash64("vector", "id")).sortWithinPartitions("guide")
                     .select("id", "vector", F.spark_partition_id().cast("long").alias("part"), F.monotonically_increasing_id().alias("node")), "vectors")
    usable = vectors.where("vector is not null").select("part", "node", "vector")
    trees = stored(usable.groupBy("part").applyInArrow(_planted, _TREE), "trees")
    other = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("other")
    pairs = trees.select("*", other).select(F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), *trees.columns)
    links = stored(pairs.groupBy("low", "high").applyInArrow(_compared(least_cosine), _LINKS), "links")
    groups = connected_components(links.select("node", "near"), "node", "near")
    member = stored(vectors.select("id", "node").join(links.groupBy("node").agg(F.sum("n").alias("n_links")), "node", "left")
                    .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "members")
    first = member.groupBy("component").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "node")).alias("first"))
    return (member.join(first, "component")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.col("first.id").alias("component_id"), (F.col("first.node") == F.col("node")).alias("kept")))
