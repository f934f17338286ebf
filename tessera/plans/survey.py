"""Survey jobs over the ``time_use`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import survey
from ..report import JobResult
from ..tables import read_table


def _table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "time_use")


def time_use_by_life_period_job(raw: DataFrame, show: bool = False) -> JobResult:
    """Validate, summarise and group a wide survey table.

    Rows with a blank cell are set aside and counted; identical repeated rows
    count once; respondents outside the labour force are left out.
    """
    report = {"blank_rows": survey.blank_rows(raw).count()}
    summary = survey.distinct_summary(survey.complete_rows(raw))
    grouped = survey.time_use_grouped(summary)
    if show:
        raw.show()
        summary.show()
        grouped.show()
    return JobResult(grouped, report).log("time_use_by_life_period")


def sum_column_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.sum_column_groups(_table(spark, tables_dir))


def bucket_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.bucket_codes(_table(spark, tables_dir))


def time_use_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.time_use_summary(_table(spark, tables_dir))


def conform_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.conform_summary(survey.time_use_summary(_table(spark, tables_dir)))


def time_use_grouped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.time_use_grouped(survey.time_use_summary(_table(spark, tables_dir)))


def time_use_grouped_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.time_use_grouped_sql(survey.time_use_summary(_table(spark, tables_dir)))


def time_use_grouped_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.time_use_grouped_typed(survey.time_use_summary(_table(spark, tables_dir)))


_PRIMARY = "'^(t01|t03|t11|t1801|t1803)'"
_WORK = "'^(t05|t1805)'"
_OTHER = "'^(t0[246789]|t1[023456]|t18([^0]|0[^135]))'"


def _hours(pattern: str, name: str) -> str:
    return f"list_reduce([*COLUMNS({pattern})], lambda a, b: a + b) / 60.0 AS {name}"


_LABELS = """CASE WHEN telfs IS NULL THEN NULL WHEN trunc(telfs) >= 1 AND trunc(telfs) < 3 THEN 'working'
            ELSE 'not working' END AS working,
       CASE WHEN tesex IS NULL THEN NULL WHEN trunc(tesex) = 1 THEN 'male' ELSE 'female' END AS sex,
       CASE WHEN teage IS NULL THEN NULL WHEN trunc(teage) BETWEEN 15 AND 22 THEN 'young'
            WHEN trunc(teage) BETWEEN 23 AND 55 THEN 'active' ELSE 'elder' END AS age"""

SUM_COLUMN_GROUPS_SQL = f"""SELECT tucaseid, {_hours(_PRIMARY, 'primaryNeeds')}, {_hours(_WORK, 'work')},
       {_hours(_OTHER, 'other')} FROM time_use"""

BUCKET_CODES_SQL = f"SELECT tucaseid, {_LABELS} FROM time_use"

TIME_USE_SUMMARY_SQL = f"""SELECT {_LABELS}, {_hours(_PRIMARY, 'primaryNeeds')}, {_hours(_WORK, 'work')},
       {_hours(_OTHER, 'other')} FROM time_use WHERE telfs <= 4"""

CONFORM_SUMMARY_SQL = TIME_USE_SUMMARY_SQL

TIME_USE_GROUPED_SQL = f"""SELECT working, sex, age, round(avg(primaryNeeds), 1) AS primaryNeeds,
       round(avg(work), 1) AS work, round(avg(other), 1) AS other
FROM ({TIME_USE_SUMMARY_SQL}) GROUP BY working, sex, age ORDER BY working, sex, age"""

TIME_USE_BY_LIFE_PERIOD_SQL = f"""SELECT working, sex, age, round(avg(primaryNeeds), 1) AS primaryNeeds,
       round(avg(work), 1) AS work, round(avg(other), 1) AS other
FROM (SELECT {_LABELS}, {_hours(_PRIMARY, 'primaryNeeds')}, {_hours(_WORK, 'work')}, {_hours(_OTHER, 'other')}
      FROM (SELECT DISTINCT * FROM time_use WHERE COLUMNS(*) IS NOT NULL) WHERE telfs <= 4)
GROUP BY working, sex, age ORDER BY working, sex, age"""
