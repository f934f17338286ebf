import random

import pytest

from tessera.operators import series, sets
from tessera.plans import accounts, imaging, letters
from tessera.session import build_session
from tessera.sources.dump import read_dump_text

from .helpers import assert_same_rows, duck_rows, tables_dir


def test_singleton_and_membership(spark):
    s = sets.set_union(sets.singleton(spark, 3), sets.singleton(spark, 5))
    probes = spark.createDataFrame([(1,), (3,), (3,), (5,), (None,)], "member long")
    got = sorted(r.member for r in sets.set_contains(s, probes).collect())
    assert got == [3, 3, 5]


def test_smallest_k_merged_against_brute_force(spark):
    rng = random.Random(11)
    parts = [[(rng.randrange(3), rng.randrange(6), i * 100 + j) for j in range(40)] for i in range(3)]
    tables = [spark.createDataFrame(p, "g long, v long, id long") for p in parts]
    rows = [r for p in parts for r in p]
    overall = series.smallest_k_merged(tables, 7, ["v", "id"]).collect()
    assert [tuple(r) for r in overall] == sorted(rows, key=lambda r: (r[1], r[2]))[:7]
    per_group = {tuple(r) for r in series.smallest_k_merged(tables, 4, ["v", "id"], group="g").collect()}
    expect = set()
    for g in {r[0] for r in rows}:
        expect |= set(sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))[:4])
    assert per_group == expect


def test_read_dump_text_sets_bad_lines_aside(spark, tmp_path):
    # Made-up dump lines for the test; the second has no title/text marker.
    lines = ["<page> <title>Alpha</title><text>one Java two</text>  </page>",
             "no marker here",
             "<page> <title>Beta</title><text></text>  </page>"]
    (tmp_path / "dump.txt").write_text("\n".join(lines) + "\n", encoding="utf-8")
    parsed = read_dump_text(spark, str(tmp_path / "dump.txt"), drop_bad=True)
    arts = parsed.articles.orderBy("line_no").collect()
    assert [(r.title, r.text) for r in arts] == [("Alpha", "one Java two"), ("Beta", "")]
    assert [r.line for r in parsed.rejected.collect()] == ["no marker here"]
    ids = [r.line_no for r in arts]
    assert ids == sorted(ids) and len(set(ids)) == 2


def test_session_helper_turns_on_adaptive_skew_handling(spark):
    session = build_session(shuffle_partitions=8)
    assert session.conf.get("spark.sql.adaptive.enabled") == "true"
    assert session.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    assert session.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize("query,sql", [
    (accounts.smallest_merged, accounts.SMALLEST_MERGED_SQL),
    (letters.anagram_groups_sizes, letters.ANAGRAM_GROUPS_SIZES_SQL),
    (imaging.seed_centroids_lattice, imaging.SEED_CENTROIDS_LATTICE_SQL)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_queries_match_their_sql(spark, query, sql, folder):
    assert_same_rows(query(spark, tables_dir(folder)).collect(), duck_rows(sql, tables_dir(folder)))
