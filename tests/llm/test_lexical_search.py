import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import lexical_search


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_ranking(documents, queries, best=10):
    """Score every document for every query, term by term."""
    held = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    n_documents, length = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item_id, text in queries:
        scored = []
        for doc_id, counts in held:
            m = 25 + 75 * sum(counts.values()) * n_documents // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                        for t in terms(text) if counts[t])
            scored += [(-score, doc_id is None, doc_id)] if score > 0 else []
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


def texts(rng, n, words):
    """Texts made up for the test, with a few words in most of them and many in few."""
    word = lambda: rng.choice(["The", "of", "AND", "é"]) if rng.random() < 0.5 else f"w{int(rng.paretovariate(0.7)) % 400}"
    return [" ".join(word() for _ in range(rng.randrange(words))) for _ in range(n)]


def rows():
    rng = random.Random(5)
    documents = list(enumerate(texts(rng, 400, 60))) + [(500, None), (501, ""), (502, "w1, w1! W1"), (502, "w1, w1! W1"), (7, "w2 w3"), (None, "w2 w3"), (503, "the " * 9000)]
    rng.shuffle(documents)
    queries = list(enumerate(texts(rng, 12, 20))) + [(90, None), (91, "?"), (92, "w1"), (92, "w1"), (93, "unheard-of9"), (94, "w2 w3 w2")]
    return documents, queries


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_against_plain_ranking(spark, block_bytes):
    documents, queries = rows()
    table = spark.createDataFrame([(d, t, "x") for d, t in documents], "doc_id long, text string, score string").repartition(5)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    got = lexical_search.ranked_documents(table, asked, block_bytes=block_bytes)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in got.collect()), key=repr) == sorted(plain_ranking(documents, queries), key=repr)


def test_small_slices_keep_the_best(spark, monkeypatch):
    documents, queries = rows()
    cut = lexical_search.bounded_slices
    monkeypatch.setattr(lexical_search, "bounded_slices", lambda batches: cut(batches, limit=500))
    block = lexical_search.Queries.of([t for _, t in queries])
    shared = type("Shared", (), {"value": block})
    import pyarrow as pa
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array([d for d, _ in documents], pa.int64()), "text": pa.array([t for _, t in documents])})
    counts = {}
    for out in lexical_search._counter(shared)(iter([batch])):
        counts = dict(zip(*out.to_pydict().values()))
    weight = lexical_search.weights(counts[-1], np.array([counts.get(t, 0) for t in range(len(block.vocabulary))]))
    found = next(lexical_search._ranker(shared, weight, counts[-1], counts[-2], 10)(iter([batch]))).to_pylist()
    want = plain_ranking(documents, [(i, t) for i, (_, t) in enumerate(queries)])
    assert sorted(((r["item"], r["doc_id"], r["score"]) for r in found), key=repr) == sorted(((i, d, s) for i, _, d, s in want), key=repr)


def test_empty_tables(spark):
    documents, queries = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([("a", "w1")], "item_id string, text string")
    assert lexical_search.ranked_documents(documents, queries).collect() == []
    assert lexical_search.ranked_documents(spark.createDataFrame([(1, "w1")], "doc_id long, text string"), queries.limit(0)).collect() == []
