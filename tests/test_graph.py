from collections import deque

from tessera.operators import graph
from tessera.plans import graph as jobs

from .helpers import tables_dir


def _bfs_python(edges, start=0):
    out = {}
    for s, d, l in set(edges):
        out.setdefault(s, []).append((d, l))
    best = {start: (0, ())}
    level = [start]
    dist = 0
    while level:
        dist += 1
        cand = {}
        for u in level:
            for v, l in out.get(u, []):
                if v in best:
                    continue
                p = best[u][1] + (l,)
                if v not in cand or p < cand[v]:
                    cand[v] = p
        for v, p in cand.items():
            best[v] = (dist, p)
        level = list(cand)
    return best


def test_small_graph(spark):
    edges = [(0, 1, "Up"), (0, 2, "Down"), (1, 3, "Left"), (2, 3, "Right"), (3, 4, "Up"), (5, 6, "Up"), (0, 1, "Up")]
    df = spark.createDataFrame(edges, "src long, dst long, label string")
    got = {r.state: (r.dist, tuple(r.path)) for r in graph.shortest_paths(df, 0).collect()}
    assert got == _bfs_python(edges)
    assert got[3] == (2, ("Down", "Right"))
    goal = graph.shortest_paths(df, 0, goal=4).collect()
    assert [(r.state, r.dist) for r in goal] == [(4, 3)]
    assert graph.shortest_paths(df, 0, goal=6).count() == 0
    assert [tuple(r) for r in graph.shortest_paths(df, 0, goal=0).collect()] == [(0, 0, [])]
    assert {r.state for r in graph.shortest_paths(df, 0, max_depth=1).collect()} == {0, 1, 2}


def test_paths_stay_in_order_when_their_numbers_are_replaced(spark):
    # two chains whose paths differ at the first move only, and a state that both reach with equal labels
    edges = [(0, 1, "b"), (0, 2, "a"), (0, 3, "b")]
    edges += [(k, k + 10, "z") for k in range(1, 90) if k % 10 in (1, 2, 3)] + [(91, 200, "a"), (92, 200, "b"), (93, 200, "a"), (200, 0, "a")]
    df = spark.createDataFrame(edges, "src long, dst long, label string")
    got = {r.state: (r.dist, tuple(r.path)) for r in graph.shortest_paths(df, 0, largest_number=40).collect()}
    assert got == _bfs_python(edges)
    assert got[200][1][0] == "a"


def test_table_matches_python(spark):
    folder = tables_dir("sf0.01")
    rows = [(r.src, r.dst, r.label) for r in spark.read.parquet(f"{folder}/moves.parquet").collect()]
    got = {r.state: (r.dist, tuple(r.path)) for r in jobs.shortest_paths(spark, folder).collect()}
    assert got == _bfs_python(rows)
    top = max(max(s, d) for s, d, _ in rows)
    goal = [(r.goal, r.dist, tuple(r.path)) for r in jobs.shortest_path_to_goal(spark, folder).collect()]
    assert goal == ([(top, *got[top])] if top in got else [])


def test_paths_are_not_broadcast(spark, monkeypatch):
    plans = []

    def keep(table):
        table.collect()     # joins are settled when they run
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        return table

    monkeypatch.setattr(graph, "stored", keep)
    states = spark.createDataFrame([(0, 0, None, None, 0)] + [(k, k, k - 1, "ab"[k % 2], 0) for k in range(1, 6)], graph.LEVEL)
    assert {r.state: "".join(r.path) for r in graph._paths(states, 5).collect()} == {k: "bababa"[:k] for k in range(6)}
    assert len(plans) == 3 and not any("Broadcast" in plan for plan in plans)
