"""Anagram queries over the ``words`` and ``phrases`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import letters as ops
from ..report import JobResult
from ..tables import read_table

MAX_WORDS = 3


def _words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "words")


def _phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "phrases")


def phrase_anagrams_job(phrases: DataFrame, words: DataFrame, max_words: int = MAX_WORDS) -> JobResult:
    """Every ordered sequence of up to ``max_words`` dictionary words spelling each phrase.

    Empty dictionary words are rejected (and counted), so every search round
    consumes letters and the search ends after ``max_words`` rounds.
    """
    report = {"empty_words": words.filter(F.length("word") == 0).count()}
    return JobResult(ops.phrase_anagrams(phrases, words, max_words), report).log("phrase_anagrams")


def letter_signature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.letter_signature(_words(spark, tables_dir))


def anagram_groups_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.anagram_group_sizes(_words(spark, tables_dir))


def subtract_signature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.subtract_signature(_phrases(spark, tables_dir))


def anagram_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.anagram_lookup(_phrases(spark, tables_dir), _words(spark, tables_dir))


def spellable_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.spellable_words(_phrases(spark, tables_dir), _words(spark, tables_dir))


def anagram_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.anagram_groups(_words(spark, tables_dir))


def phrase_anagrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return phrase_anagrams_job(_phrases(spark, tables_dir), _words(spark, tables_dir)).result


def phrase_anagram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.anagram_counts(_phrases(spark, tables_dir), _words(spark, tables_dir))


_SIG = "array_to_string(list_sort(regexp_extract_all(lower({}), '(?s).')), '')"
_DICT = f"(SELECT DISTINCT word, {_SIG.format('word')} AS signature FROM words WHERE length(word) > 0)"
_PHRASE_SIG = "(SELECT phrase_id, " + _SIG.format("replace(phrase, ' ', '')") + " AS signature FROM phrases)"

LETTER_SIGNATURE_SQL = f"""SELECT word, {_SIG.format('word')} AS signature,
       coalesce(list_aggregate(regexp_extract_all(lower(word), '(?s).'), 'histogram'), MAP {{}}) AS counts
FROM (SELECT DISTINCT word FROM words)"""
ANAGRAM_LOOKUP_SQL = f"SELECT p.phrase_id, d.word FROM {_PHRASE_SIG} p JOIN {_DICT} d USING (signature)"
ANAGRAM_GROUPS_SQL = f"SELECT signature, list_sort(list(word)) AS words, count(*) AS n FROM {_DICT} GROUP BY signature"
ANAGRAM_GROUPS_SIZES_SQL = f"""SELECT n AS size, count(*) AS groups, n * count(*) AS words FROM ({ANAGRAM_GROUPS_SQL}) GROUP BY n"""
