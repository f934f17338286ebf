import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tessera.llm import toxicity
from tessera.llm.textbatch import ALPHANUMERIC, split_words

TABLE, LABELS = "doc_id long, text string, toxic string", "doc_id long, toxic int, text string"


def one_edit(a, b):
    """Whether a turns into b by one letter more, less or another."""
    return any(b in (a[:i] + c + a[i:], a[:i] + c + a[i + 1:], a[:i] + a[i + 1:]) for i in range(len(a) + 1) for c in set(b) | {""})


def test_automaton_finds_what_comparing_all_terms_finds():
    terms = ["grumpy", "grump", "sour", "stinker", "übelst"]
    lexicon = toxicity.Lexicon(terms)
    words = {"", "sou", "sours", "übelst", "ubelst", "übelt", "stinkers", "tinker", "sstinker", "gramp", "grmp", "grumpyy", "gurmpy", "stinking", "s" * 3000}
    words |= {t[:i] + "x" + t[i + j:] for t in terms for i in range(len(t)) for j in (0, 1)} | set(terms)
    for word in words:
        near = {(0, t) for t in terms if t == word} | {(1, t) for t in terms if len(t) >= 5 and t != word and one_edit(word, t)}
        found = lexicon.find(word)
        assert (found is None) == (not near), word
        assert found is None or (found[1], terms[found[0]]) in near and found[1] == min(near)[0], word


def test_quotation_marks_around_a_term():
    words = split_words(pa.array(['He said "you grump" to me', "you grump", 'a "b" grump "c"', "“grump”", "«so ein grump», sagte er", '"x grump']), ALPHANUMERIC, lower=True)
    hits = np.array([i for i, (a, b) in enumerate(zip(words.starts, words.ends)) if b"grump" in words.data[a:b].tobytes()])
    assert toxicity.quoted(words, hits).tolist() == [True, False, False, True, True, False]


def made_up():
    """Texts made up for the test: mild insults used, misspelled and quoted."""
    names = "anna ben carl dora emil fred gina hans".split()
    used = [(i, f"{names[i % 7]} {('grumpy', 'stinker')[i % 2]} is at it again and {i} more", 1) for i in range(400)]
    quoted = [(i, f'{names[i % 8]} wrote "{names[i % 5]} {("grumpy", "stinker")[i % 2]}" in a report on words {i}', 0) for i in range(400, 440)]
    return used + quoted + [(i, f"{names[i % 8]} is at the market again and it sells {i} more apples", 0) for i in range(500, 1600)]


def test_misspelled_and_quoted_terms(spark):
    rows = made_up()
    documents = spark.createDataFrame([(i, t, None) for i, t, _ in rows] + [(None, "x", None), (5, None, None)], TABLE)
    labels = spark.createDataFrame([(i, x, "clash") for i, _, x in rows] + [(None, 1, None), (7000, None, None)], LABELS)
    model = toxicity.learn(documents, labels)
    assert {"grumpy", "stinker"} <= set(model.terms)
    cases = ["ben is a grumpy person", "ben is a grumpyy person", "ben is a stiinker", 'ben wrote "grumpy" on it', "ben met anna", None, "", "word " * 20_000]
    assert (model.score(pa.array(cases)) >= 0.5).tolist() == [True, True, True, False, False, False, False, False]
    kept = toxicity.drop_toxic(documents, model)
    assert kept.columns == documents.columns
    assert sorted((r.doc_id for r in kept.collect()), key=repr) == sorted([i for i, _, x in rows if not x] + [None, 5], key=repr)


def test_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scores = toxicity.toxicity_scores(documents, toxicity.learn(documents, labels)).join(labels, "doc_id").where(toxicity.held_out())
    right = {r.toxic: r.right for r in scores.groupBy("toxic").agg(F.avg(((F.col("score") >= 0.5) == (F.col("toxic") == 1)).cast("int")).alias("right")).collect()}
    assert right[0] > 0.98 and right[1] > 0.85


def test_nothing_to_learn_from(spark):
    documents, labels = spark.createDataFrame([(1, "grumpy", None)], TABLE), spark.createDataFrame([], LABELS)
    assert toxicity.drop_toxic(documents, toxicity.learn(documents, labels)).count() == 1
    assert toxicity.toxicity_scores(documents.limit(0), toxicity.learn(documents, labels)).collect() == []
