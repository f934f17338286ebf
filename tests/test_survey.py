import pytest

from tessera.operators import survey
from tessera.plans import survey as jobs
from tessera.sources.survey import read_wide_csv

from .helpers import assert_same_rows, duck_rows, tables_dir


def test_sum_column_groups_golden(spark):
    cols = ["tucaseid", "t010101", "t180101", "t050101", "t180501", "t181201", "t500101"]
    df = spark.createDataFrame([("1", 480.0, 30.0, 240.0, 60.0, 90.0, 10.0)], ", ".join(
        f"{c} {'string' if c == 'tucaseid' else 'double'}" for c in cols))
    r = survey.sum_column_groups(df).first()
    assert (r.primaryNeeds, r.work, r.other) == (8.5, 5.0, 1.5)


def test_empty_group_is_zero_and_null_cell_propagates(spark):
    df = spark.createDataFrame([("1", 60.0, None)], "tucaseid string, t010101 double, t020101 double")
    r = survey.sum_column_groups(df).first()
    assert (r.primaryNeeds, r.work, r.other) == (1.0, 0.0, None)


def test_bucket_codes_golden(spark):
    ages = [14.0, 15.0, 22.0, 23.0, 55.0, 56.0]
    df = spark.createDataFrame([(str(i), 2.9, 1.0, a) for i, a in enumerate(ages)] + [("x", None, None, None)],
                               "tucaseid string, telfs double, tesex double, teage double")
    got = {r.tucaseid: (r.working, r.sex, r.age) for r in survey.bucket_codes(df).collect()}
    assert [got[str(i)][2] for i in range(6)] == ["elder", "young", "young", "active", "active", "elder"]
    assert got["0"][:2] == ("working", "male")
    assert got["x"] == (None, None, None)


def test_conform_requires_fields(spark):
    df = spark.createDataFrame([("a", "b", "c", 1.0, 2.0)], "working string, sex string, age string, "
                                                            "primaryNeeds double, work double")
    with pytest.raises(Exception):
        survey.conform_summary(df).collect()


def test_grouped_forms_agree(spark):
    folder = tables_dir("sf0.01")
    a = [tuple(r) for r in jobs.time_use_grouped(spark, folder).collect()]
    b = [tuple(r) for r in jobs.time_use_grouped_sql(spark, folder).collect()]
    c = [tuple(r) for r in jobs.time_use_grouped_typed(spark, folder).collect()]
    assert a == b == c
    assert len(a) <= 12
    assert [r[:3] for r in a] == sorted(r[:3] for r in a)


def test_wide_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("00001", 1.0, 480.0), ("00002", 5.0, None)], "tucaseid string, telfs double, t010101 double")
    df.write.option("header", True).csv(str(tmp_path / "csv"))
    back = read_wide_csv(spark, str(tmp_path / "csv"))
    assert [f.dataType.simpleString() for f in back.schema] == ["string", "double", "double"]
    assert sorted(tuple(r) for r in back.collect()) == [("00001", 1.0, 480.0), ("00002", 5.0, None)]
    assert survey.blank_rows(back).count() == 1


def test_csv_file_with_other_column_order_fails(spark, tmp_path):
    for i, header in enumerate(["id,a,b", "id,b,a"]):
        (tmp_path / f"{i}.csv").write_text(f"{header}\n1,2,3\n")
    with pytest.raises(Exception):
        read_wide_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("name", ["sum_column_groups", "bucket_codes", "time_use_summary", "conform_summary",
                                  "time_use_grouped"])
def test_against_duckdb(spark, name):
    folder = tables_dir("sf0.01")
    got = getattr(jobs, name)(spark, folder).collect()
    assert_same_rows(got, duck_rows(getattr(jobs, name.upper() + "_SQL"), folder))


def test_whole_job_on_table(spark):
    folder = tables_dir("sf0.01")
    raw = spark.read.parquet(f"{folder}/time_use.parquet")
    res = jobs.time_use_by_life_period_job(raw)
    assert_same_rows(res.result.collect(), duck_rows(jobs.TIME_USE_BY_LIFE_PERIOD_SQL, folder))
    assert res.report["blank_rows"] == survey.blank_rows(raw).count()
