"""Question-and-answer threads over postings.

Postings are ``posting_type`` (1 question, 2 answer), ``id``, ``accepted_answer``,
``parent_id``, ``score``, ``tags``.  Answers are reduced per question before they
meet the questions, so the join sees one row per question however many answers
a hot question draws; identical repeated records count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .terms import LANGUAGES


def questions(postings: DataFrame) -> DataFrame:
    """``(question_id, tags)``, one row per question id."""
    return (postings.filter(F.col("posting_type") == 1).groupBy(F.col("id").alias("question_id"))
            .agg(F.max("tags").alias("tags")))


def answers(postings: DataFrame) -> DataFrame:
    """Answer records that name a parent, one row per ``(parent_id, id)``."""
    return (postings.filter((F.col("posting_type") == 2) & F.col("parent_id").isNotNull())
            .groupBy("parent_id", "id").agg(F.max("score").alias("score")))


def group_answers(postings: DataFrame) -> DataFrame:
    """``(question_id, tags, n_answers, answer_ids, best_raw)`` per answered question.

    Answers with a missing or unknown parent drop out, as do unanswered questions.
    """
    per_question = (answers(postings).groupBy(F.col("parent_id").alias("question_id"))
                    .agg(F.count("*").alias("n_answers"),
                         F.sort_array(F.collect_list("id")).alias("answer_ids"),
                         F.max("score").alias("best_raw")))
    return questions(postings).join(per_question, "question_id").select(
        "question_id", "tags", "n_answers", "answer_ids", "best_raw")


def best_answer_score(postings: DataFrame, floor: int | None = 0) -> DataFrame:
    """``(question_id, tags, best_score)``: the best answer score, raised to ``floor``.

    The maximum is idempotent, so repeated answer records need no removal first
    and the per-question reduction is a plain partial aggregate.
    """
    best = F.max("score") if floor is None else F.greatest(F.max("score"), F.lit(floor))
    per_question = (postings.filter((F.col("posting_type") == 2) & F.col("parent_id").isNotNull())
                    .groupBy(F.col("parent_id").alias("question_id")).agg(best.alias("best_score")))
    return questions(postings).join(per_question, "question_id").select("question_id", "tags", "best_score")


def orphan_answer_count(postings: DataFrame) -> int:
    """Distinct answer records whose parent is missing or not a question."""
    ans = postings.filter(F.col("posting_type") == 2).select("id", "parent_id").distinct()
    return ans.join(questions(postings), ans.parent_id == F.col("question_id"), "left_anti").count()


def category_index(tags, categories=LANGUAGES):
    """0-based position of ``tags`` in ``categories`` (exact match), or -1."""
    return F.array_position(F.array(*[F.lit(c) for c in categories]), tags).cast("int") - 1


def category_vectors(scored: DataFrame, categories=LANGUAGES, spread: int = 50000,
                     strict: bool = False) -> DataFrame:
    """``(question_id, x, y)`` with x = category index × spread and y = best score.

    Questions whose tag is null or not a listed category drop out; with
    ``strict`` they fail the job instead.
    """
    idx = category_index(F.col("tags"), categories)
    tagged = scored.withColumn("_idx", idx)
    if strict:
        tagged = tagged.filter(F.when(F.coalesce(F.col("_idx"), F.lit(-1)) >= 0, True).otherwise(
            F.raise_error(F.concat(F.lit("unlisted tag for question "), F.col("question_id").cast("string")))))
    else:
        tagged = tagged.filter(F.col("_idx") >= 0)
    return tagged.select("question_id", (F.col("_idx") * F.lit(spread)).cast("int").alias("x"),
                         F.col("best_score").cast("int").alias("y"))


def untagged_count(scored: DataFrame, categories=LANGUAGES) -> int:
    """Scored questions whose tag is null or not a listed category."""
    return scored.filter(F.coalesce(category_index(F.col("tags"), categories), F.lit(-1)) < 0).count()


def accepted_answers(postings: DataFrame, categories=LANGUAGES) -> DataFrame:
    """``(language, questions, answered, accepted, best, percent)`` for every category, zeros included.

    An accepted answer counts if it is among the question's answers; it is ``best``
    if no other of them has a higher score.
    """
    asked = postings.filter((F.col("posting_type") == 1) & F.col("tags").isin(list(categories)))
    asked = asked.groupBy(F.col("id").alias("question_id")).agg(F.max("tags").alias("language"), F.max("accepted_answer").alias("accepted_answer"))
    given = answers(postings)
    highest = given.groupBy(F.col("parent_id").alias("question_id")).agg(F.max("score").alias("highest"))
    chosen = given.select(F.col("parent_id").alias("question_id"), F.col("id").alias("accepted_answer"), F.col("score").alias("chosen"))
    joined = asked.join(highest, "question_id", "left").join(chosen, ["question_id", "accepted_answer"], "left")
    counts = joined.groupBy("language").agg(
        F.count("*").alias("questions"), F.count("highest").alias("answered"), F.count("chosen").alias("accepted"),
        F.count_if(F.col("chosen") >= F.col("highest")).alias("best"))
    listed = postings.sparkSession.createDataFrame([(c,) for c in categories], "language string")
    zero = [F.coalesce(c, F.lit(0)).alias(c) for c in ("questions", "answered", "accepted", "best")]
    every = listed.join(F.broadcast(counts), "language", "left").select("language", *zero)    # a row for each category
    return every.withColumn("percent", F.when(F.col("accepted") > 0, 100.0 * F.col("best") / F.col("accepted")))
