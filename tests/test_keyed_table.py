import random

import pytest

from tessera.keyed_table import KeyedTable

SCHEMA = "key string, seq int"


def test_rows_are_added_and_replaced(spark, tmp_path):
    rng, want = random.Random(3), {}
    table = KeyedTable(spark, str(tmp_path / "set"), SCHEMA, "key", parts=16, buckets=4)
    for _ in range(4):
        new = {rng.choice(["a", "é", "", "a'b"]) + str(rng.randrange(40)): rng.randrange(9) for _ in range(15)}
        known = len(new.keys() & want.keys())
        rows = spark.createDataFrame([*new.items(), (None, 1)], SCHEMA)
        assert table.upsert(rows) == (len(new) - known, known)
        assert table.upsert(rows) == (0, len(new))
        want |= new
        assert dict(map(tuple, table.rows().collect())) == want and table.rows().count() == len(want)
    assert table.upsert(rows.limit(0)) == (0, 0)
    again = KeyedTable(spark, str(tmp_path / "set"), SCHEMA, "key", parts=16, buckets=4)
    assert dict(map(tuple, again.rows().collect())) == want
    assert again.upsert(spark.createDataFrame([("new", 1)], SCHEMA)) == (1, 0)


def test_lower_rows_change_nothing(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "set"), SCHEMA, "key", parts=4, buckets=2)
    table.upsert(spark.createDataFrame([("a", 5), ("b", 5), ("c", 5)], SCHEMA))
    assert table.upsert(spark.createDataFrame([("a", 4), ("b", 6), ("d", 1)], SCHEMA), order="seq") == (1, 2)
    assert sorted(map(tuple, table.rows().collect())) == [("a", 5), ("b", 6), ("c", 5), ("d", 1)]


def test_only_touched_folders_are_written(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "set"), SCHEMA, "key", parts=16, buckets=4)
    table.upsert(spark.createDataFrame([(str(k), k) for k in range(200)], SCHEMA))
    files = lambda: {f.relative_to(tmp_path) for f in tmp_path.rglob("*.parquet")}
    before = files()
    table.upsert(spark.createDataFrame([("7", 0)], SCHEMA))
    assert len({f.parent for f in before}) == 16 and len(before - files()) == len(files() - before) == 1
    with pytest.raises(ValueError):
        KeyedTable(spark, str(tmp_path / "other"), SCHEMA, "key", parts=10, buckets=4)
