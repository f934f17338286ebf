import random
import re

import pytest

from tessera.llm.decontamination import benchmark_matches, remove_contaminated

DOCUMENTS = "doc_id long, text string, items string"
BENCHMARK = "item_id long, text string, spans string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(documents, benchmark, width=10):
    out = []
    for doc_id, text, _ in documents:
        doc, hit, items = words(text), set(), set()
        for item_id, item, _ in benchmark:
            w = words(item)
            size = min(width, len(w))
            for i in range(len(w) - size + 1) if w else ():
                for j in range(len(doc) - size + 1):
                    if doc[j:j + size] == w[i:i + size]:
                        hit.update(range(j, j + size))
                        items.add("" if item_id is None else str(item_id))
        out.append((doc_id, len(doc), len(hit), sorted(items)))
    return sorted(out, key=repr)


def found(spark, documents, benchmark, **options):
    rows = benchmark_matches(spark.createDataFrame(documents, DOCUMENTS), spark.createDataFrame(benchmark, BENCHMARK), **options)
    return sorted(((r.doc_id, r.n_words, sum(s.end - s.first for s in r.spans), list(r["items"])) for r in rows.collect()), key=repr)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["a", "b", "É", "D4", "x-y"]) for _ in range(n))
    benchmark = [(i, text(n), "x") for i, n in enumerate([0, 3, 4, 12, 12, 30, 60])]
    benchmark += [(7, None, None), (None, "only, one", None), (8, benchmark[5][1], None), (3, benchmark[3][1], None)]
    documents = [(i, text(rng.randrange(80)), None) for i in range(60)]
    documents += [(100, None, None), (101, "", None), (102, benchmark[5][1].upper().replace("É", "É") + "!", None), (102, "x", None),
                  (None, "zz " + benchmark[6][1].replace(" ", "\n") + " zz", "i"), (103, text(3000), None)]
    return documents, benchmark


def test_all_windows_are_found(spark, tables):
    assert found(spark, *tables) == brute_force(*tables)


def test_blocks_of_the_benchmark_add_up(spark, tables):
    assert found(spark, *tables, block_bytes=100) == brute_force(*tables)


def test_empty_tables(spark, tables):
    documents, benchmark = tables
    assert found(spark, [], benchmark) == []
    assert found(spark, documents, []) == brute_force(documents, [])


def test_longest_match(spark):
    item = " ".join(f"w{i}" for i in range(40))
    doc = "x " + " ".join(f"w{i}" for i in range(5, 30)) + " y " + " ".join(f"w{i}" for i in range(12))
    row = benchmark_matches(spark.createDataFrame([(1, doc, "")], DOCUMENTS), spark.createDataFrame([(1, item, "")], BENCHMARK)).first()
    assert row.longest == 25 and [tuple(s) for s in row.spans] == [(1, 26), (27, 39)]


def test_removal_keeps_clean_rows_whole(spark, tables):
    documents, benchmark = tables
    benchmark = [r for r in benchmark if len(words(r[1])) >= 10]
    clean = {(d, n) for d, n, hit, _ in brute_force(documents, benchmark) if not hit}
    kept = remove_contaminated(spark.createDataFrame(documents, DOCUMENTS), spark.createDataFrame(benchmark, BENCHMARK))
    assert kept.columns == ["doc_id", "text", "items"]
    assert sorted(((r.doc_id, len(words(r.text))) for r in kept.collect()), key=repr) == sorted(clean, key=repr)
