"""The census job takes more tasks for more rows, so that no task's memory grows with the sources."""

from collections import Counter

import pytest

from censario import session
from censario.jobs import census as job
from censario.plans import ages_sql, census, report, report_sql
from tests.support import assert_matches_sql, read_source, collect_sorted_rows

ROWS_PER_TASK = 3000
MUNICIPALITIES_PER_BUCKET = 10


@pytest.fixture
def largest_tasks(monkeypatch):
    """Makes the samples count as large, and notes the most rows that any one task hands to each age step."""
    monkeypatch.setattr(job, "AGE_ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    monkeypatch.setattr(
        job, "MUNICIPALITIES_PER_BUCKET", MUNICIPALITIES_PER_BUCKET, raising=False
    )
    largest = {}

    def watch(step):
        def watched(rows, *others):
            placed = collect_sorted_rows(
                rows.selectExpr("spark_partition_id()", "munic_co")
            )
            largest[step.__name__] = max(Counter(task for task, _ in placed).values())
            return step(rows, *others)

        monkeypatch.setattr(job, step.__name__, watched)

    for step in (job.label_sums, job.tally_ages, job.bands_by_sex):
        watch(step)
    return largest


@pytest.fixture(autouse=True)
def read_by_bucket(settings):
    """Counting a task's rows then reads a bucketed table as grouping it does."""
    settings({"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"})


def test_ages_are_summed_and_written_in_tasks_of_bounded_size(
    spark, data_dir, staged, largest_tasks
):
    assert_matches_sql(
        report.census_etl(spark, data_dir, staged.folder),
        data_dir,
        report_sql.CENSUS_ETL,
    )
    assert largest_tasks.keys() == {"label_sums", "tally_ages", "bands_by_sex"}
    assert max(largest_tasks.values()) < 2 * ROWS_PER_TASK
    assert_matches_sql(
        staged.read("age_sex_structure"), data_dir, ages_sql.AGE_SEX_STRUCTURE
    )
    assert_matches_sql(
        staged.read("age_bands_by_sex"), data_dir, ages_sql.AGE_BANDS_BY_SEX
    )
    buckets = len(read_source(data_dir, "territory")) / MUNICIPALITIES_PER_BUCKET
    assert len(staged.read("age_bands_by_sex").inputFiles()) >= buckets
    assert len(census.staged_hierarchy(spark, data_dir).inputFiles()) == len(
        staged.read("territory").inputFiles()
    )


def test_a_session_with_tasks_splits_scans_and_shuffles_and_leaves_the_callers_alone(
    spark, tmp_path, settings
):
    settings(
        {"spark.sql.session.timeZone": "America/Sao_Paulo", "store.region": "south"}
    )
    rows = spark.range(1_000_000, numPartitions=1).selectExpr("xxhash64(id) AS code")
    rows.write.option("parquet.block.size", 100_000).parquet(
        path := str(tmp_path / "codes")
    )
    earlier = spark.conf.getAll
    sibling = session.clone_session_with_parallelism(spark, 25)
    assert sibling.read.parquet(path).rdd.getNumPartitions() in (24, 25, 26)
    assert sibling.read.parquet(path).distinct().rdd.getNumPartitions() == 25
    assert sibling.conf.get("spark.sql.session.timeZone") == "America/Sao_Paulo"
    assert sibling.conf.get("store.region") == "south"
    assert spark.conf.getAll == earlier


def test_a_small_study_area_does_not_reduce_the_tasks_that_sum_all_ages(
    spark, data_dir, staged, largest_tasks
):
    report.study_area_report(spark, data_dir, staged.folder)
    assert largest_tasks.keys() == {"label_sums", "tally_ages", "bands_by_sex"}
    assert max(largest_tasks.values()) < 2 * ROWS_PER_TASK
    area = "SELECT munic_co FROM territory WHERE starts_with(meso_no, 'Litoral')"
    bands = f"SELECT * FROM ({ages_sql.AGE_BANDS_BY_SEX}) WHERE munic_co IN ({area})"
    assert_matches_sql(staged.read("age_bands_by_sex"), data_dir, bands)


@pytest.mark.parametrize("stopped_in", ["intercensal_growth", "age_bands_by_sex"])
def test_a_resumed_run_sums_ages_in_tasks_of_bounded_size(
    spark, data_dir, staged, largest_tasks, stopped_in
):
    job.CensusEtl(spark, data_dir, staged.folder).run(
        outputs=job.OUTPUTS[: job.OUTPUTS.index(stopped_in)]
    )
    largest_tasks.clear()
    summary = report.census_etl(spark, data_dir, staged.folder, resume=True)
    assert max(largest_tasks.values()) < 2 * ROWS_PER_TASK
    assert_matches_sql(summary, data_dir, report_sql.CENSUS_ETL)
    assert len(staged.read("age_bands_by_sex").inputFiles()) == len(
        staged.read("territory").inputFiles()
    )
