import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import cover_tree
from tessera.llm.cover_tree import CoverTree, Walk


def clusters(rng, n, size, spread):
    """Vectors made up for the test, about twenty around each centre."""
    centers = rng.normal(size=(n // 20 + 1, size))
    return (centers[rng.integers(0, len(centers), n)] + rng.normal(size=(n, size)) * spread).astype("<f4")


@pytest.mark.parametrize("n, size, spread", [(1, 3, 0.1), (5, 3, 0.1), (300, 3, 0.2), (900, 16, 0.3), (500, 2, 0.5), (700, 64, 0.05)])
def test_walk_counts_all_links(n, size, spread):
    rng = np.random.default_rng(n)
    vectors, ids, copies = clusters(rng, n, size, spread), np.arange(n) * 3 + 7, rng.integers(1, 4, n)
    raw = [v.tobytes() for v in vectors]
    units = cover_tree.unit_rows(raw, 4 * size, "<f4")
    near = units @ units.T >= 0.9
    np.fill_diagonal(near, False)
    tree = CoverTree.of(ids, copies, raw, "<f4")
    found, links, _ = Walk(tree, tree, 0.9, "<f4").linked()
    assert dict(zip(found, links)) == {i: k for i, k in zip(ids, (near * copies).sum(axis=1)) if k}

    if h := n // 3:
        trees = [CoverTree.of(ids[part], copies[part], raw[part], "<f4") for part in (slice(h), slice(h, None))]
        found, links, _ = Walk(*trees, 0.9, "<f4").linked()
        near[:h, :h] = near[h:, h:] = False
        assert dict(zip(found, links)) == {i: k for i, k in zip(ids, (near * copies).sum(axis=1)) if k}


def test_nodes_cover_their_vectors_at_halving_distances():
    vectors = clusters(np.random.default_rng(3), 600, 4, 0.2)
    tree = CoverTree.of(np.arange(600), np.ones(600, int), [v.tobytes() for v in vectors], "<f4")
    units = cover_tree.unit_rows(tree.raw, 16, "<f4")
    assert sorted(tree.ids) == list(range(600))
    for node in range(len(tree.center)):
        apart = np.linalg.norm(units[tree.begin[node]:tree.end[node]] - units[tree.center[node]], axis=1)
        assert apart.max() <= tree.radius[node] + 0.002
        children = range(tree.child[node], tree.last[node])
        assert not children or [tree.begin[node], *(tree.end[c] for c in children)] == [*(tree.begin[c] for c in children), tree.end[node]]
        half = 2.0 ** (np.ceil(np.log2(max(tree.radius[node], 0.01))) - 1)
        assert all(tree.radius[c] <= half + 0.002 for c in children)


def plain_links(rows):
    """Compare every row with every other one."""
    def unit(vector):
        if not vector or None in vector or not all(map(math.isfinite, vector)) or not any(vector):
            return None
        v = np.array(vector, float)
        return v / np.linalg.norm(v)
    units = [unit(v) for _, v in rows]
    links = [[j for j, b in enumerate(units) if j != i and a is not None and b is not None and len(a) == len(b) and a @ b >= 0.9] for i, a in enumerate(units)]
    out = []
    for i, (vec_id, _) in enumerate(rows):
        seen, waiting = {i}, [i]
        while waiting:
            for j in links[waiting.pop()]:
                if j not in seen:
                    seen.add(j)
                    waiting.append(j)
        out.append((vec_id, len(links[i]), min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)))
    return sorted(out, key=repr)


def odd_rows():
    rng = np.random.default_rng(9)
    vectors = [v.tolist() for v in clusters(rng, 400, 5, 0.25)]
    tight = (np.ones(5) + rng.normal(size=(150, 5)) * 0.001).astype("<f4").tolist()
    same = [[1.0, 2.0, 3.0, 4.0, 5.0]] * 40
    scaled = [[float(k), 0.0, 0.0, 0.0, -float(k)] for k in range(1, 60)]
    rest = [None, [], [0.0] * 5, [1.0, None, 0.0, 0.0, 0.0], [math.nan] + [1.0] * 4, [math.inf] + [1.0] * 4, [1.0, 2.0], [2.0, 4.0], [-0.0, 1.0], [0.0, 1.0]]
    every = [*vectors, *tight, *same, *scaled, *rest]
    return [(int(i) * 2 + 1, v) for i, v in zip(rng.permutation(len(every)), every)] + [(None, same[0]), (None, [9.0]), (77_777, same[0]), (77_777, [0.0, 0.0, 7.0, 0.0, 0.0])]


@pytest.mark.parametrize("kind, cell_rows", [("float", 4096), ("float", 60), ("double", 25)])
def test_against_all_pairs(spark, kind, cell_rows):
    rows = odd_rows()
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], f"vec_id long, embedding array<{kind}>, cell string").repartition(3)
    got = cover_tree.near_vectors(table, cell_rows=cell_rows)
    assert got.columns == ["vec_id", "n_links", "component_id"]
    assert sorted((tuple(r) for r in got.collect()), key=repr) == plain_links(rows)


def test_empty_table(spark):
    assert cover_tree.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def test_trees_are_dealt_out_once_and_not_for_each_pair(spark):
    trees = spark.createDataFrame([(str(k), bytes([k])) for k in range(40)], "cell string, tree binary")
    pairs = trees.crossJoin(trees.select(F.col("cell").alias("b"))).select(F.col("cell").alias("a"), "b").where("a <= b")
    met = cover_tree.meet(pairs, trees)
    rows = met.collect()
    assert sorted((int(r.a), int(r.b), r.tree[0], r.other_tree[0]) for r in rows) == sorted((a, b, a, b) for a in range(40) for b in range(40) if str(a) <= str(b))
    above = met._jdf.queryExecution().executedPlan().toString().split("CartesianProduct")[0]
    assert "Exchange" not in above
