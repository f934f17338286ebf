"""Wide time-use survey: hour totals by column-name prefix and demographic labels.

Activity columns are grouped by the prefix of their name; each group's minutes
are summed per row in one generated expression and divided by 60.  Codes are
truncated toward zero before they are bucketed, and a null code gives a null
label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ..functions.geometry import quote

# Column-name prefixes of the three activity groups.
PRIMARY_NEEDS_PREFIXES = ("t01", "t03", "t11", "t1801", "t1803")
WORK_PREFIXES = ("t05", "t1805")
OTHER_PREFIXES = ("t02", "t04", "t06", "t07", "t08", "t09", "t10", "t12", "t13", "t14", "t15", "t16", "t18")
OTHER_EXCLUDED_PREFIXES = ("t1801", "t1803", "t1805")

LABELS = ("working", "sex", "age")
HOURS = ("primaryNeeds", "work", "other")

SUMMARY_SCHEMA = StructType([StructField("working", StringType()), StructField("sex", StringType()),
                             StructField("age", StringType()), StructField("primaryNeeds", DoubleType()),
                             StructField("work", DoubleType()), StructField("other", DoubleType())])


def classify_columns(names: Sequence[str]) -> tuple[list[str], list[str], list[str]]:
    """Split column names into (primary needs, work, other); other names are ignored."""
    primary, work, other = [], [], []
    for n in names:
        if n.startswith(PRIMARY_NEEDS_PREFIXES):
            primary.append(n)
        elif n.startswith(WORK_PREFIXES):
            work.append(n)
        elif n.startswith(OTHER_PREFIXES) and not n.startswith(OTHER_EXCLUDED_PREFIXES):
            other.append(n)
    return primary, work, other


def hours_sql(columns: Sequence[str]) -> str:
    """SQL for the group's minutes in hours: null if any cell is null, 0.0 for no columns."""
    if not columns:
        return "CAST(0.0 AS DOUBLE)"
    return "(" + " + ".join(quote(c) for c in columns) + ") / 60.0"


def hour_columns(df: DataFrame):
    groups = classify_columns(df.columns)
    return [F.expr(hours_sql(cols)).alias(name) for name, cols in zip(HOURS, groups)]


def sum_column_groups(df: DataFrame, id_col: str = "tucaseid") -> DataFrame:
    """``(id, primaryNeeds, work, other)`` per row."""
    return df.select(id_col, *hour_columns(df))


def label_columns():
    telfs, tesex, teage = (F.col(c).cast("int") for c in ("telfs", "tesex", "teage"))
    working = F.when(telfs.isNull(), None).when((telfs >= 1) & (telfs < 3), "working").otherwise("not working")
    sex = F.when(tesex.isNull(), None).when(tesex == 1, "male").otherwise("female")
    age = (F.when(teage.isNull(), None).when(teage.between(15, 22), "young")
           .when(teage.between(23, 55), "active").otherwise("elder"))
    return [working.alias("working"), sex.alias("sex"), age.alias("age")]


def bucket_codes(df: DataFrame, id_col: str = "tucaseid") -> DataFrame:
    """``(id, working, sex, age)`` per row."""
    return df.select(id_col, *label_columns())


def time_use_summary(df: DataFrame) -> DataFrame:
    """Labels and hour totals for respondents in the labour force (``telfs <= 4``)."""
    return df.filter(F.col("telfs") <= 4).select(*label_columns(), *hour_columns(df))


def distinct_summary(df: DataFrame, id_col: str = "tucaseid") -> DataFrame:
    """``time_use_summary`` with identical repeated rows counted once.

    Copies meet by their id and a hash of all cells, so the shuffle carries the
    summary instead of every activity column.
    """
    summary = df.filter(F.col("telfs") <= 4).select(
        id_col, F.xxhash64(*map(quote, df.columns)).alias("_cells"), *label_columns(), *hour_columns(df))
    return summary.distinct().select(*LABELS, *HOURS)


def conform_summary(df: DataFrame) -> DataFrame:
    """The six summary fields by name, typed as ``SUMMARY_SCHEMA``; a missing field fails."""
    missing = [f.name for f in SUMMARY_SCHEMA if f.name not in df.columns]
    if missing:
        raise ValueError(f"summary lacks fields {missing}")
    return df.to(SUMMARY_SCHEMA)


def time_use_grouped(summary: DataFrame) -> DataFrame:
    """Mean hours per (working, sex, age), rounded half away from zero to 1 decimal."""
    return (summary.groupBy(*LABELS).agg(*[F.round(F.avg(h), 1).alias(h) for h in HOURS])
            .orderBy(*LABELS))


GROUPED_SQL = """
SELECT working, sex, age,
       round(avg(primaryNeeds), 1) AS primaryNeeds, round(avg(work), 1) AS work, round(avg(other), 1) AS other
FROM {summary}
GROUP BY working, sex, age
ORDER BY working, sex, age"""


def time_use_grouped_sql(summary: DataFrame) -> DataFrame:
    """The grouped means as one SQL query over the summary."""
    return summary.sparkSession.sql(GROUPED_SQL, summary=summary)


def time_use_grouped_typed(summary: DataFrame) -> DataFrame:
    """The grouped means over conformed records, returned conformed."""
    return conform_summary(time_use_grouped(conform_summary(summary)))


def blank_rows(df: DataFrame) -> DataFrame:
    """Rows with at least one null cell."""
    return df.filter(F.expr(" OR ".join(f"{quote(c)} IS NULL" for c in df.columns)))


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows without any null cell."""
    return df.filter(F.expr(" AND ".join(f"{quote(c)} IS NOT NULL" for c in df.columns)))
