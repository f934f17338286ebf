import os

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import quality

TABLE = "doc_id long, text string, score string"


def test_accuracies_come_from_agreement():
    rng = np.random.default_rng(2)
    good = rng.random(20_000) < 0.8
    right = rng.random((20_000, 5)) < [0.95, 0.9, 0.85, 0.9, 0.6]
    votes = np.where(rng.random((20_000, 5)) < 0.2, 0, np.where(right == good[:, None], 1, 2))
    patterns, place, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    found = quality.estimate_accuracies(patterns, counts)[place.ravel()] > 0.5
    majority = (votes == 1).sum(axis=1) > (votes == 2).sum(axis=1)
    assert (found == good).mean() > 0.95 and (found == good).mean() > (majority == good).mean()


def test_labels_that_were_never_seen(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scores = quality.quality_scores(documents, quality.fit_scorer(documents)).join(labels, "doc_id")
    right = {r.quality: r.right for r in scores.groupBy("quality").agg(F.avg(((F.col("score") >= 0.5) == (F.col("quality") == 1)).cast("int")).alias("right")).collect()}
    assert right[1] > 0.97 and right[0] > 0.9


def rows():
    prose = "The quick brown fox jumps over the lazy dog and runs away from it in the morning. " * 2
    return ([(i, f"{prose} {i} times a day, more or less.", "x") for i in range(40)] + [(100 + i, f"BUY!! NOW!! ${i}$ " * 30, None) for i in range(6)]
            + [(200, None, None), (201, "", None), (201, "", None), (None, prose, None), (202, "x" * 50_000, None)])


def test_odd_rows(spark):
    table = spark.createDataFrame(rows(), TABLE)
    scorer = quality.fit_scorer(table)
    assert quality.quality_scores(table, scorer).count() == len(rows())
    kept = quality.keep_good(table, scorer)
    assert kept.columns == table.columns
    found = [r.doc_id for r in kept.collect()]
    assert set(range(40)) <= set(found) and not set(range(100, 106)) & set(found) and None in found


def test_empty_table(spark):
    table = spark.createDataFrame([], TABLE)
    assert quality.keep_good(table, quality.fit_scorer(table)).collect() == []


def test_sample_takes_a_share_of_the_copies(spark):
    table = spark.range(10_000).select(F.col("id").alias("doc_id"), F.lit("the same text").alias("text"))
    assert 400 < quality._sample(table, 500).count() < 600
