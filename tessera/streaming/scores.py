"""Answered questions and mean best answer score of every language, as postings arrive.

The state holds each question's tag and the highest score among its answers, in whichever
order they came, with a bounded block of question ids in one row.  When a posting changes what a question adds to
its language, only the difference goes on, and a micro-batch adds all differences to the
totals of the one before.  So a batch costs as much as it has postings, however many
came earlier.  Repeated postings change nothing.  Questions are kept for as long as the
query runs, as an answer may come at any time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..operators.terms import LANGUAGES
from ..sources.postings import POSTING_SCHEMA

TOTALS_SCHEMA = "language string, answered long, score long, changed boolean"

#: Question ids that share one row of state.  Handing a block to Python takes some milliseconds, as much as its work for
#: thousands of postings, and ids have gaps; so blocks are wide.
BLOCK = 16_384

_QUESTION = "block long, question_id long, tag string, best long"
_CHANGE = "language string, answered long, score long"
_STATE = "question_id array<long>, tag array<string>, best array<long>"


def _merge_early(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge postings of one question before they are shuffled, so that a hot one sends few rows."""
    for batch in batches:
        batch = batch.astype({"best": "Int64"}).sort_values("tag", ascending=False)     # the first is the highest
        yield batch.groupby(["block", "question_id"], as_index=False)[["tag", "best"]].agg({"tag": "first", "best": "max"})


def _higher(old, new):
    return new if old is None else old if new is None else max(old, new)


def _adds(tag: str | None, best: int | None) -> tuple[str, int] | None:
    return (tag, max(best, 0)) if tag is not None and best is not None else None


def _changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What new postings to the questions of one block change in the totals of their languages."""
    questions = {q: (tag, best) for q, tag, best in zip(*state.get)} if state.exists else {}
    totals: Counter = Counter()
    for batch in batches:
        scores = [int(best) if known else None for best, known in zip(batch["best"].tolist(), batch["best"].notna().tolist())]
        for q, tag, best in zip(batch["question_id"].tolist(), batch["tag"].tolist(), scores):
            old = questions.get(q, (None, None))
            new = (_higher(old[0], tag if isinstance(tag, str) else None), _higher(old[1], best))
            questions[q] = new
            before, after = _adds(*old), _adds(*new)
            if before != after:
                for part, sign in ((before, -1), (after, 1)):
                    if part:
                        totals[part[0], "answered"] += sign
                        totals[part[0], "score"] += sign * part[1]
    ids = sorted(questions)
    state.update((ids, [questions[q][0] for q in ids], [questions[q][1] for q in ids]))
    changed = sorted({language for language, _ in totals})
    if changed:
        yield pd.DataFrame([(t, totals[t, "answered"], totals[t, "score"]) for t in changed], columns=["language", "answered", "score"])


def language_changes(postings: DataFrame, languages=LANGUAGES) -> DataFrame:
    """``(language, answered, score)``: what to add to the totals, from a stream of postings."""
    is_question = F.col("posting_type") == 1
    parts = postings.filter((is_question & F.col("tags").isin(list(languages))) | ((F.col("posting_type") == 2) & F.col("parent_id").isNotNull()))
    question = F.when(is_question, F.col("id")).otherwise(F.col("parent_id"))
    parts = parts.select(F.floor(question / BLOCK).cast("long").alias("block"), question.alias("question_id"),
                         F.when(is_question, F.col("tags")).alias("tag"), F.when(~is_question, F.col("score").cast("long")).alias("best"))
    return parts.mapInPandas(_merge_early, _QUESTION).groupBy("block").applyInPandasWithState(
        _changes, _CHANGE, _STATE, "update", GroupStateTimeout.NoTimeout)


def run_language_scores(spark: SparkSession, source: str, checkpoint: str, output: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Read every file of postings under ``source`` available now and write new totals to ``output`` batch by batch.

    Each batch has its own folder with the totals of all languages, at most one row for
    each, and marks those that it changed.  Running again with the same ``checkpoint``
    goes on after the last batch.  A batch that was cut off starts from the totals before
    it, and so writes the same rows again, which ``read_language_scores`` counts once.
    """
    reader = spark.readStream.schema(POSTING_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def add(batch: DataFrame, batch_id: int) -> None:
        changes = batch.withColumn("changed", F.lit(True))
        if batch_id:
            before = spark.read.schema(TOTALS_SCHEMA).parquet(f"{output}/batch={batch_id - 1}").distinct()
            changes = changes.unionByName(before.withColumn("changed", F.lit(False)))
        totals = changes.groupBy("language").agg(F.sum("answered").alias("answered"), F.sum("score").alias("score"), F.max("changed").alias("changed"))
        totals.coalesce(1).write.mode("append").parquet(f"{output}/batch={batch_id}")

    query = (language_changes(reader.parquet(source)).writeStream.outputMode("update").foreachBatch(add)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def read_score_changes(spark: SparkSession, output: str) -> DataFrame:
    """``(batch, language, answered, score, mean)``: the new values of each language after every batch that changed them."""
    totals = spark.read.schema(f"{TOTALS_SCHEMA}, batch long").parquet(output).distinct()
    return totals.filter("changed").select("batch", "language", "answered", "score", _mean())


def read_language_scores(spark: SparkSession, output: str) -> DataFrame:
    """``(language, answered, score, mean)`` after the last batch, for languages with an answered question."""
    totals = spark.read.schema(f"{TOTALS_SCHEMA}, batch long").parquet(output)
    last = totals.groupBy("language").agg(F.max_by(F.struct("answered", "score"), "batch").alias("t")).select("language", "t.*")
    return last.filter("answered > 0").select("language", "answered", "score", _mean())


def _mean():
    return F.when(F.col("answered") > 0, F.col("score") / F.col("answered")).alias("mean")
