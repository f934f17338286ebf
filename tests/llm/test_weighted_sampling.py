import hashlib
import random
import re
from collections import Counter

from tessera.llm.weighted_sampling import SAMPLES, edit_likeness, likeness, signatures

TABLE = "doc_id long, text string, fingerprint string"


def jaccard(a, b):
    """Sum of the smaller word counts over the sum of the larger ones."""
    a, b = (Counter(re.split("[ \n\r\t]", t)) for t in (a, b))
    return sum((a & b).values()) / sum((a | b).values())


def test_agreement_is_the_weighted_jaccard_similarity(spark):
    rng = random.Random(6)
    pairs = []
    for i in range(200):
        letter = lambda some: f"{i}{rng.choice(some)}"  # words of their own, so that pairs are independent
        words = [letter("abcdefghijklmnopqrst") for _ in range(60)]
        changed = [letter("abcdefghijklmnopqrstuvwxyz") if rng.random() < i / 200 else w for w in words]
        pairs.append((i, " ".join(words), " ".join(changed)))
    frame = spark.createDataFrame(pairs, "id long, a string, b string")
    a, b = signatures(frame, ["id"], "a").withColumnRenamed("signature", "x"), signatures(frame, ["id"], "b").withColumnRenamed("signature", "y")
    found = {r.id: r.near for r in a.join(b, "id").select("id", likeness("x", "y").alias("near")).collect()}
    wrong = [found[i] - jaccard(x, y) for i, x, y in pairs]
    assert abs(sum(wrong) / len(wrong)) < 0.02
    assert (sum(w * w for w in wrong) / len(wrong)) ** 0.5 < 0.6 / SAMPLES ** 0.5


def expected(rows):
    versions = sorted({(d, t or "") for d, t, _ in rows}, key=lambda r: (r[0] is not None, r[0] or 0))
    out = {}
    for k, (doc_id, text) in enumerate(versions):
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + versions[(k + 1) % len(versions)][1][:quarter]
        out[doc_id, text] = (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest())
    return sorted((out[d, t or ""] for d, t, _ in rows), key=repr)


def test_edited_texts(spark):
    rows = [(3, "der längste Text 🙂🙂🙂 hier\n und mehr davon", "x"), (1, "a b c d e f g h", None), (7, "é" * 41, None), (5, None, None), (6, "", None),
            (9, "one two three four five", None), (9, "one two three four five", None), (-4, "short", None), (None, "no id at all", None), (12, "a b c d e f g h", None)]
    got = edit_likeness(spark.createDataFrame(rows, TABLE)).collect()
    assert sorted(((r.doc_id, r.n_chars, r.edited_sha256) for r in got), key=repr) == expected(rows)
    prints = {r.doc_id: r for r in got}
    assert prints[1].fingerprint == prints[12].fingerprint and prints[5].fingerprint == prints[6].fingerprint
    assert len(prints[1].fingerprint) == 4 * SAMPLES and prints[5].near_next == 1 and prints[5].near_edited == 1
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)


def test_one_row_and_none(spark):
    assert [r.near_next for r in edit_likeness(spark.createDataFrame([(1, "just this one", None)], TABLE)).collect()] == [1.0]
    assert edit_likeness(spark.createDataFrame([], TABLE)).collect() == []
