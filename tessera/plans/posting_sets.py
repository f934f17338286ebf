"""Set and quantifier queries over integer sets drawn from ``postings``.

S is the ids of questions tagged exactly ``Scala``; T is the parent ids named by
answers scoring at least 5, whether or not such a question exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import sets
from ..tables import read_table


def scala_questions(postings: DataFrame) -> DataFrame:
    return sets.as_set(postings.filter((F.col("posting_type") == 1) & (F.col("tags") == "Scala")), "id")


def well_answered_parents(postings: DataFrame) -> DataFrame:
    return sets.as_set(postings.filter((F.col("posting_type") == 2) & (F.col("score") >= 5)), "parent_id")


def _st(spark, tables_dir):
    p = read_table(spark, tables_dir, "postings")
    return scala_questions(p), well_answered_parents(p)


def set_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sets.set_union(*_st(spark, tables_dir))


def set_intersect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sets.set_intersect(*_st(spark, tables_dir))


def set_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sets.set_difference(*_st(spark, tables_dir))


def set_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    s, _ = _st(spark, tables_dir)
    return sets.set_map(s, lambda x: F.pmod(x, F.lit(1000)).cast("long"))


def _quantified(spark, tables_dir, quantifier, predicate):
    answers = read_table(spark, tables_dir, "postings").filter(F.col("posting_type") == 2)
    whole = quantifier(answers, predicate).select(F.lit("answers").alias("case"), "result")
    empty = quantifier(answers.filter(F.col("score") > 1_000_000_000), predicate).select(
        F.lit("empty").alias("case"), "result")
    return whole.unionByName(empty)


def all_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quantified(spark, tables_dir, sets.all_match, F.col("score") >= -10)


def any_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quantified(spark, tables_dir, sets.any_match, F.col("score") > 500)


_S = "(SELECT DISTINCT id AS member FROM postings WHERE posting_type = 1 AND tags = 'Scala')"
_T = "(SELECT DISTINCT parent_id AS member FROM postings WHERE posting_type = 2 AND score >= 5 AND parent_id IS NOT NULL)"

SET_UNION_SQL = f"SELECT member FROM {_S} UNION SELECT member FROM {_T}"
SET_INTERSECT_SQL = f"SELECT member FROM {_S} INTERSECT SELECT member FROM {_T}"
SET_DIFFERENCE_SQL = f"SELECT member FROM {_S} EXCEPT SELECT member FROM {_T}"
SET_MAP_SQL = f"SELECT DISTINCT CAST(member % 1000 AS BIGINT) AS member FROM {_S}"
ALL_MATCH_SQL = """SELECT 'answers' AS "case", coalesce(bool_and(score >= -10), true) AS result FROM postings WHERE posting_type = 2
UNION ALL SELECT 'empty', coalesce(bool_and(score >= -10), true) FROM postings WHERE posting_type = 2 AND score > 1000000000"""
ANY_MATCH_SQL = """SELECT 'answers' AS "case", coalesce(bool_or(score > 500), false) AS result FROM postings WHERE posting_type = 2
UNION ALL SELECT 'empty', coalesce(bool_or(score > 500), false) FROM postings WHERE posting_type = 2 AND score > 1000000000"""
