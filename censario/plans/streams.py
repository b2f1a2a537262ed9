"""Streaming jobs, backfilled from the source tables in several micro-batches with a stop and restart.

``partitions`` sets the number of state partitions and table buckets, which is fixed when a job first starts. Pass 0
to use the session's shuffle partition count.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from censario.ages.bands import ALL_AGES
from censario.ages.structure import TALLY_KEY
from censario.functions.categories import not_among
from censario.functions.numbers import sum_or_zero
from censario.functions.sql import exprs
from censario.population.series import SERIES_KEY
from censario.schools.register import RECORD_KEY
from censario.sources.staging import StagingArea
from censario.sources.tables import read_table, table_path
from censario.streaming import ages, revisions, schools
from censario.streaming.running import backfill

_REVISION = ("revision_id", *SERIES_KEY, "pop", "withdrawn", "issued_at")
_ADDRESS = ("ds_endereco", "nu_endereco", "no_municipio", "no_uf", "co_cep")


def _backfill(
    staged: StagingArea,
    data_dir: str,
    name: str,
    columns: Sequence[str],
    job: Callable,
    partitions: int,
) -> None:
    source_df = read_table(staged.spark, data_dir, name).selectExpr(*columns)
    backfill(
        source_df,
        table_path(data_dir, name),
        staged,
        partial(job, staged=staged),
        partitions,
    )


def stream_age_structure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partitions: int = 0,
) -> DataFrame:
    """Incrementally update the regional age and sex structure from the age count stream."""
    staged = StagingArea(spark, output_dir)
    job = partial(
        ages.follow_age_counts, territory=read_table(spark, data_dir, "territory")
    )
    _backfill(
        staged, data_dir, "age_counts", [*TALLY_KEY, "grid", "pop"], job, partitions
    )
    return staged.read(ages.AGE_STRUCTURE_TABLE)


def stream_extract_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partitions: int = 0,
) -> DataFrame:
    """Ingest age extracts, with newer files superseding older ones, and return row count and population per census."""
    staged = StagingArea(spark, output_dir)
    ages.backfill_age_extracts(
        read_table(spark, data_dir, "raw_files"), staged, partitions=partitions
    )
    population_expr = sum_or_zero("pop", where=not_among("grid", [ALL_AGES]))
    ingested_df = staged.read(ages.EXTRACT_ROWS_TABLE)
    return ingested_df.groupBy(*ages.EXTRACT_KEY, "file_path").agg(
        *exprs("count(*) AS n_rows", f"{population_expr} AS pop")
    )


def stream_latest_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partitions: int = 0,
) -> DataFrame:
    """Maintain the latest revision of each count, handling late, out-of-order and duplicate events."""
    staged = StagingArea(spark, output_dir)
    _backfill(
        staged,
        data_dir,
        "count_revisions",
        _REVISION,
        revisions.follow_latest_counts,
        partitions,
    )
    return staged.read(revisions.LATEST_COUNTS)


def stream_revision_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partitions: int = 0,
) -> DataFrame:
    """Count streamed revisions per state and week to show which figures are still being revised."""
    staged = StagingArea(spark, output_dir)
    _backfill(
        staged,
        data_dir,
        "count_revisions",
        _REVISION,
        revisions.follow_revision_activity,
        partitions,
    )
    return staged.read(revisions.WEEKLY_ACTIVITY)


def stream_school_geocoding(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partitions: int = 0,
) -> DataFrame:
    """Clean and geocode active school records from all years as they arrive."""
    staged = StagingArea(spark, output_dir)
    job = partial(
        schools.follow_school_records,
        gazetteer=read_table(spark, data_dir, "gazetteer"),
    )
    _backfill(
        staged,
        data_dir,
        "schools",
        [*RECORD_KEY, "tp_situacao_funcionamento", *_ADDRESS],
        job,
        partitions,
    )
    return staged.read(schools.GEOCODED)
