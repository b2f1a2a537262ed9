"""Tests for staged tables that expose their bucketing to the query planner."""

import pytest

from censario.plans import report
from censario.sources.bucketed import BucketedArea, BucketSpec
from censario.sources.tables import read_table
from tests.support import assert_rows


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_census_municipal_tables_join_without_shuffle(spark, data_dir, staged):
    report.census_etl(spark, data_dir, staged.folder, buckets=5)
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def join_municipal_tables(territory_df, staging_area):
        population_df = (
            staging_area.read("age_bands_by_sex").groupBy("munic_co").sum("homens")
        )
        return territory_df.join(
            staging_area.read("census_long_series"), "munic_co"
        ).join(population_df, "munic_co")

    unbucketed_df = join_municipal_tables(staged.read("territory"), staged)
    bucketed_df = join_municipal_tables(
        read_table(new_session, staged.folder, "territory"),
        BucketedArea(new_session, staged.folder),
    )
    assert "Exchange" in get_executed_plan(
        unbucketed_df
    ) and "Exchange" not in get_executed_plan(bucketed_df)
    assert_rows(bucketed_df, unbucketed_df)
    assert len(staged.read("census_long_series").inputFiles()) == 5
    assert "SelectedBucketsCount: 1 out of 5" in get_executed_plan(
        bucketed_df.filter("munic_co = 6000108")
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("censario")
    ]


def test_writes_are_visible_immediately_and_compaction_restores_bucketing(
    spark, tmp_path, many_tasks
):
    table = BucketedArea(
        spark, f"{tmp_path}/it's 100%", {"counts": BucketSpec(["code"], 3)}
    ).table("counts")
    df = spark.range(20).selectExpr(
        "nullif(id, 0) AS code", "struct(id AS `a b`) AS `1970-1980`"
    )

    def requires_shuffle():
        return "Exchange" in get_executed_plan(table.read().groupBy("code").count())

    table.replace(df.filter("false"))
    assert table.read().isEmpty()
    table.replace(df)
    snapshot_df = table.read()
    table.append(df)
    assert requires_shuffle() and table.read().count() == 40
    table.compact()
    assert not requires_shuffle()
    assert_rows(
        table.read().groupBy("code").count(), [(code or None, 2) for code in range(20)]
    )
    assert_rows(snapshot_df, df)
    with pytest.raises(ValueError, match="kept in buckets"):
        table.replace(df, partition_by=["code"])
