from collections import Counter

import numpy as np
import pytest

from tessera.llm.curve_shards import curve_shards, hilbert_index

TABLE = "id long, lang string, size long, note string"


@pytest.mark.parametrize("dimensions,bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_the_curve_steps_from_cell_to_neighbour(dimensions, bits):
    cells = np.stack([a.ravel() for a in np.meshgrid(*[np.arange(1 << bits)] * dimensions)])
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(1 << bits * dimensions))
    steps = np.abs(np.diff(cells[:, np.argsort(index)], axis=1)).sum(axis=0)
    assert (steps == 1).all()


def test_sizes_slots_and_pruning(spark):
    rng = np.random.default_rng(1)
    rows = [(i, "lang%02d" % rng.integers(20), int(rng.integers(10_000)), None) for i in range(2003)]
    got = curve_shards(spark.createDataFrame(rows, TABLE), "id", ["lang", "size"], 16).collect()
    sizes = Counter(r.shard for r in got)
    assert sorted(sizes) == list(range(16)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(size))
    spans = [[len({r.lang for r in got if r.shard == s}), np.ptp([r["size"] for r in got if r.shard == s])] for s in range(16)]
    assert np.mean(spans, axis=0)[0] < 12 and np.mean(spans, axis=0)[1] < 6000  # random shards have 20 and 9,900


def test_nulls_ties_and_few_rows(spark):
    rows = [(1, None, None, "a"), (1, None, None, "a"), (None, "x", 5, None), (2, "x", 5, None)]
    got = curve_shards(spark.createDataFrame(rows, TABLE), "id", ["lang", "size"], 3).collect()
    assert sorted(Counter(r.shard for r in got).values()) == [1, 1, 2]
    assert curve_shards(spark.createDataFrame([], TABLE), "id", ["lang", "size"], 3).collect() == []


def test_ranges_come_from_all_rows(spark):
    # a rare value between two common ones has a range of its own
    rows = [(i, "b" if i == 100 else "a" if i < 100 else "c", i, None) for i in range(300)]
    table = spark.createDataFrame(rows, TABLE)
    places = {(r.lang, r.curve) for r in curve_shards(table, "id", ["lang"], 4).collect()}
    assert len(places) == len({curve for _, curve in places}) == 3
    # many values are cut into ranges of about as many rows
    ranges = Counter(r.curve for r in curve_shards(table, "id", ["size"], 4).collect())
    assert len(ranges) == 64 and set(ranges.values()) == {4, 5}
