"""Tests for operational behaviour of the batch jobs: validation, restarts, retries and side outputs."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from censario.cli import main
from censario.jobs.census import OUTPUTS, SERIES_EXPORT, CensusEtl, append_census
from censario.jobs.report import run_report
from censario.jobs.revisions import RevisedSeries
from censario.jobs.schools import REGISTER, ActiveSchoolRegister
from censario.plans import census, census_sql, report_sql, schools, schools_sql
from censario.population.growth import regional_growth
from censario.population.series import (
    build_historical_series,
    build_latest_series,
    build_long_series,
)
from censario.schools.dictionary import get_variables_by_ordinal, with_column_comments
from censario.sources.staging import MissingTableError, StagingArea
from censario.sources.schemas import SchemaError
from censario.sources.tables import read_census, read_table
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    collect_sorted_rows,
    source,
    write_sources,
)


def _files(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


def test_census_job_reports_missing_column_before_writing(spark, tmp_path, staged):
    folder = write_sources(tmp_path / "data")
    table = pq.read_table(f"{folder}/census_latest.parquet")
    pq.write_table(table.drop_columns("urb2022"), f"{folder}/census_latest.parquet")
    with pytest.raises(SchemaError, match="census_latest.*urb2022 is missing"):
        CensusEtl(spark, folder, staged.folder).run()
    assert not _files(staged.folder)


def test_census_job_resumes_and_report_reads_only_staged_tables(
    spark, tmp_path, odd_dir, staged
):
    folder = write_sources(tmp_path / "data", **make_edge_case_tables(seed=1))
    CensusEtl(spark, folder, staged.folder).run(outputs=OUTPUTS[:3])
    completed_files = _files(staged.folder)
    spark.range(5).write.parquet(staged.path("intercensal_growth/load=1"))
    with pytest.raises(
        MissingTableError, match="intercensal_growth, age_sex_structure"
    ):
        run_report(spark, staged.folder)

    job = CensusEtl(spark, folder, staged.folder)
    assert job.run(resume=True) == list(OUTPUTS[3:])
    assert job.run(resume=True) == []
    assert completed_files.items() <= _files(staged.folder).items()
    assert [job.finished_by(name) for name in OUTPUTS] == [1, 1, 1, 2, 2, 2, 2, 2]
    assert_matches_sql(job.summary().drop("run_no"), folder, report_sql.CENSUS_ETL)
    assert_matches_sql(
        staged.read(SERIES_EXPORT), folder, census_sql.CENSUS_LONG_SERIES
    )

    write_sources(folder)
    output = StagingArea(spark, str(tmp_path / "report"))
    assert_matches_sql(
        run_report(spark, staged.folder, output.folder),
        odd_dir,
        report_sql.POPULATION_REPORT,
    )
    for name in (
        "growth_series",
        "growth_ranking",
        "headline_figures",
        "share_of_parent",
    ):
        assert_matches_sql(
            output.read(name), odd_dir, getattr(report_sql, name.upper())
        )


def test_resume_rebuilds_stale_output_from_earlier_run(spark, odd_dir, staged):
    job = CensusEtl(spark, odd_dir, staged.folder)
    job.run(outputs=OUTPUTS[:2])
    job.run(outputs=OUTPUTS[:1])
    assert job.run(resume=True, outputs=OUTPUTS[:2]) == [OUTPUTS[1]]
    assert_matches_sql(staged.read(OUTPUTS[1]), odd_dir, census_sql.CENSUS_LONG_SERIES)


def test_append_census_is_idempotent_and_preserves_existing_partitions(
    spark, odd_dir, staged
):
    territory, history, latest = read_census(spark, odd_dir)
    table = staged.table("series")
    table.replace(build_historical_series(territory, history), ["ano"])
    files_before = _files(table.folder)
    assert [
        append_census(table, build_latest_series(territory, latest), 2022)
        for _ in range(2)
    ] == [True, False]
    assert {
        path.parent.name
        for path, _ in _files(table.folder).items() ^ files_before.items()
    } == {"ano=2022"}
    assert_matches_sql(table.read(), odd_dir, census_sql.CENSUS_LONG_SERIES)


def test_revision_merge_is_order_independent_and_idempotent(spark, odd_dir, staged):
    territory, history, latest = read_census(spark, odd_dir)
    revisions = read_table(spark, odd_dir, "count_revisions")
    revised = RevisedSeries(staged, territory)
    revised.start_from(build_long_series(territory, history, latest))
    is_after_cutoff = revisions.issued_at > datetime(2024, 1, 10)
    revised.merge_and_refresh(revisions.filter(is_after_cutoff))
    revised.merge_and_refresh(revisions.filter(~is_after_cutoff))
    assert_matches_sql(revised.series.read(), odd_dir, census_sql.MERGE_COUNT_REVISIONS)
    assert_rows(
        revised.growth.read(), regional_growth(revised.series.read(), territory)
    )

    assert revised.merge_and_refresh(revisions).isEmpty()
    rejected = collect_sorted_rows(
        revised.rejected.read().select("revision_id", "reason")
    )
    assert len(rejected) == len(dict(rejected))
    assert set(dict(rejected).values()) == {"unknown_code", "bad_year", "bad_situation"}


def test_census_dates_are_configurable(spark, odd_dir):
    dates = ["1-9-1970", "1-9-1980", "1-9-1991", "1-9-2000", "1-9-2010", "2-3-2022"]
    spans = (
        census.intercensal_growth(spark, odd_dir, census_dates=dates)
        .select("ano_from", "span_years")
        .distinct()
    )
    assert_rows(
        spans, [(1970, 10), (1980, 11), (1991, 9), (2000, 10), (2010, 11 + 182 / 365)]
    )


def test_school_register_resumes_after_restart(spark, odd_dir, staged):
    records = read_table(spark, odd_dir, "schools")
    ActiveSchoolRegister(staged).catch_up(records.filter("nu_ano_censo < 2020"))
    restarted = ActiveSchoolRegister(staged)
    assert restarted.years_applied() == [2017, 2018, 2019]
    restarted.apply_year(records, 2019)
    restarted.catch_up(records)
    assert_matches_sql(
        restarted.table.read(), odd_dir, schools_sql.UPSERT_SCHOOL_REGISTER
    )
    assert (
        restarted.rejected.read().count()
        == records.filter("tp_situacao_funcionamento IS NULL").distinct().count()
    )
    with pytest.raises(ValueError, match="already at 2021"):
        restarted.apply_year(records, 2018)


def test_stored_register_has_column_comments(spark, data_dir, staged):
    descriptions = dict(
        collect_sorted_rows(
            schools.extend_dictionary(spark, data_dir, staged.folder).select(
                "var_name", "descricao"
            )
        )
    )
    stored_df = spark.read.parquet(*staged.table(REGISTER).paths())
    assert {
        column.name: column.metadata["comment"] for column in stored_df.schema
    } == descriptions
    assert len(descriptions) == 66


def test_school_register_filters_by_region(spark, odd_dir):
    expected_sql = (
        f"FROM ({schools_sql.SCHOOL_REGISTER}) WHERE no_mesorregiao = 'Zé D''Areia'"
    )
    assert_matches_sql(
        schools.school_register(spark, odd_dir, region="Zé D'Areia"),
        odd_dir,
        expected_sql,
    )


def test_data_dictionary_mismatch_raises_schema_error(spark):
    dictionary_df = source(
        spark, "school_dictionary", [{"sheet_row": 1, "var_no": 1, "var_name": "GONE"}]
    )
    with pytest.raises(SchemaError, match="lacks: gone"):
        get_variables_by_ordinal(dictionary_df, ["here"])
    with pytest.raises(SchemaError, match="GONE, here"):
        with_column_comments(make_df(spark, "here int", []), dictionary_df)


def test_cli_passes_options_and_saves_result(spark, odd_dir, tmp_path):
    main(
        [
            "territory_subset",
            odd_dir,
            "--name-prefix",
            "Serra",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result")).select("meso_no").distinct()
    ) == [("Serra",)]
