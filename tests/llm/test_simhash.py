import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tessera.llm import simhash
from tessera.llm.components import connected_components

TABLE = "doc_id long, text string, component_id string"


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Smallest place that each place reaches over links of 4 bits or fewer."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(prints))]


def test_fingerprints():
    texts = [None, "", " \n", "One", "one two THREE", "É é É é", "a b c d", "a b c d e f a b c d\te\nf", "x y z", "w " * 300]
    assert simhash.fingerprints(pa.array(texts)).tolist() == [plain_fingerprint(t) for t in texts]


@pytest.fixture(scope="module")
def prints():
    rng = random.Random(4)
    flip = lambda p, n: p ^ sum(1 << b for b in rng.sample(range(64), n))
    out = {0, 1, 2**64 - 1}
    for _ in range(150):
        p = rng.getrandbits(64)
        out.add(p)
        for _ in range(rng.randrange(5)):
            out.add(p := flip(p, rng.randrange(1, 7)))
    centre = rng.getrandbits(64)
    out |= {flip(centre, rng.randrange(1, 5)) for _ in range(300)}
    return sorted(out, key=lambda p: (p * 0x9E3779B97F4A7C15) % 2**64)


@pytest.mark.parametrize("group_rows", [4096, 20])
def test_components_of_links(spark, prints, group_rows):
    rows = [(int(np.uint64(p).view(np.int64)), i) for i, p in enumerate(prints)]
    roots = dict(map(tuple, connected_components(simhash.near_links(spark.createDataFrame(rows, "print long, node long"), group_rows)).collect()))
    assert [roots.get(i, i) for i in range(len(prints))] == plain_components(prints)


def test_every_link_keeps_a_chain():
    rng = np.random.default_rng(3)
    a = rng.integers(0, 2**63, 5000, dtype=np.uint64)
    b = a.copy()
    for _ in range(4):
        b ^= np.uint64(1) << rng.integers(0, 64, len(a), dtype=np.uint64)
    assert np.any([simhash.linked(a, b, np.full(len(a), k)) for k in range(5)], axis=0).all()


def test_chains_and_loops_of_the_graph(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, 7), (3, 9), (9, 3), (9, 5), (None, 4)]
    roots = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert roots == {i: 100 for i in range(100, 161)} | {3: 3, 9: 3, 5: 3}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def documents():
    rng = random.Random(8)
    text = " ".join(rng.choice(["alpha", "beta", "gamma", "delta"]) + str(rng.randrange(99)) for _ in range(400))
    return [(5, text, "x"), (9, text.upper(), None), (12, text + " end", None), (2, "something else entirely here now", None),
            (3, None, None), (4, " ", None), (3, None, None), (None, "lonely text", None), (None, text, None)]


def test_documents(spark):
    got = simhash.near_duplicates(spark.createDataFrame(documents(), TABLE)).collect()
    want = [(5, 5), (9, 5), (12, 5), (2, 2), (3, 3), (4, 3), (3, 3), (None, None), (None, 5)]
    assert sorted(((r.doc_id, r.component_id) for r in got), key=repr) == sorted(want, key=repr)
    assert {r.doc_id: r.fingerprint for r in got}[3] == "0" * 16
    assert simhash.near_duplicates(spark.createDataFrame([], TABLE)).collect() == []


def test_one_document_of_each_component_stays(spark):
    kept = simhash.drop_near_duplicates(spark.createDataFrame(documents(), TABLE))
    assert kept.columns == ["doc_id", "text", "component_id"]
    assert sorted((r.doc_id for r in kept.collect()), key=repr) == sorted([5, 2, 3, None], key=repr)


def test_rows_are_removed_by_more_than_their_doc_id(spark):
    one, other = (" ".join(f"{word}{k}" for k in range(300)) for word in ("alpha", "beta"))
    rows = [(1, one, None), (7, one, None), (7, other, None), (None, "lonely text", None), (None, "lonely text", None)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, TABLE)).collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=repr) == sorted([(1, one), (7, other), (None, "lonely text")], key=repr)
