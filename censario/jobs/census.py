"""Census ETL job: builds the staged tables used by downstream jobs from the published sources."""

import json
import logging
import math
from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from censario.ages.structure import (
    bands_by_sex,
    label_sums,
    build_regional_structure,
    tally_ages,
)
from censario.functions.numbers import sum_or_zero
from censario.functions.sql import literal
from censario.population.calendar import CALENDAR, Calendar
from censario.population.growth import intercensal_growth
from censario.population.panel import (
    counts_to_panel,
    panel_to_counts,
    build_unit_counts,
)
from censario.population.series import build_long_series, situation_crosstab
from censario.population.territory import expand_to_regions
from censario.session import clone_session_with_parallelism
from censario.sources.bucketed import BucketedArea, BucketSpec
from censario.sources.folders import FileSystem
from censario.sources.staging import StagedTable, StagingArea, run_concurrently
from censario.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

SOURCES = ("territory", "census_history", "census_latest", "age_counts")
# Maps each staged table to the column whose null count and sum are reported in the summary.
CHECK_COLUMNS = {
    "territory": "munic_co5",
    "census_long_series": "pop",
    "territorial_panel": "total",
    "intercensal_growth": "rate",
    "age_sex_structure": "pop",
    "situation_crosstab": "y2010",
    "age_bands_by_sex": "homens",
}
SERIES_EXPORT = "census_long_series_csv"
OUTPUTS = (*CHECK_COLUMNS, SERIES_EXPORT)

# Built first because the other outputs depend on them.
_BASE_TABLES = ("territory", "census_long_series", "territorial_panel")
_AGE_TABLES = {"age_sex_structure", "age_bands_by_sex"}
# These have few rows per municipality regardless of its population, so capitals cause no skew.
_MUNICIPAL_TABLES = ("territory", "census_long_series", "age_bands_by_sex")
# Each task holds its aggregates, or the bucket it sorts, in memory. A municipality has about 100 age band rows.
AGE_ROWS_PER_TASK = 1_000_000
MUNICIPALITIES_PER_BUCKET = 10_000


def _compute_partition_count(rows: DataFrame, rows_per_partition: int) -> int:
    return max(
        math.ceil(rows.count() / rows_per_partition),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def _has_oversized_partition(rows: DataFrame, max_rows: int) -> bool:
    partition_sizes = (
        rows.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    return not partition_sizes.filter(partition_sizes["count"] > max_rows).isEmpty()


def compute_bucket_count(territory: DataFrame) -> int:
    """Return a bucket count based on the hierarchy's size, with at least one bucket per cluster core."""
    return _compute_partition_count(territory, MUNICIPALITIES_PER_BUCKET)


def create_census_staging_area(
    spark: SparkSession, folder: str | None = None, buckets: int = 0
) -> StagingArea:
    """Create a staging area that buckets the municipal tables by ``munic_co`` for shuffle-free joins.

    ``buckets`` sets the bucket count; 0 means one bucket per cluster core.
    """
    bucket_spec = BucketSpec(
        ["munic_co"], buckets or spark.sparkContext.defaultParallelism
    )
    return BucketedArea(spark, folder, dict.fromkeys(_MUNICIPAL_TABLES, bucket_spec))


class CensusEtl:
    """Validates the sources in ``source_dir`` and stages seven tables and a CSV export in ``output_dir``.

    Each output records the run that completed it. A fresh run overwrites all outputs. A resumed run builds only
    those the original run did not complete, even if older versions of them exist, and must use the same source.
    If ``area`` is given, the tables contain only its regions (``meso_co``), plus all states and the country.
    ``buckets`` sets the municipal tables' bucket count; 0 uses :func:`compute_bucket_count` on the staged hierarchy.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        output_dir: str | None = None,
        calendar: Calendar = CALENDAR,
        area: DataFrame | None = None,
        buckets: int = 0,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.staged = create_census_staging_area(spark, output_dir, buckets)
        self.calendar = calendar
        self.area = area
        self.buckets = buckets
        self._ages: DataFrame | None = None

    def run(
        self, *, resume: bool = False, outputs: Collection[str] = OUTPUTS
    ) -> list[str]:
        """Build the requested outputs and return the names of those written by this run."""
        if unknown_outputs := set(outputs) - set(OUTPUTS):
            raise ValueError(
                f"the census job makes no {', '.join(sorted(unknown_outputs))}"
            )
        self._check_sources()
        run_no, original_run_no = self._start_run(resume)
        self.staged = create_census_staging_area(
            self.spark,
            self.staged.folder,
            self.buckets or compute_bucket_count(self.territory()),
        )
        pending_outputs = [
            name for name in outputs if self.finished_by(name) < original_run_no
        ]
        writers = {name: partial(self._make, name, run_no) for name in pending_outputs}
        base_writers = [writers.pop(name) for name in _BASE_TABLES if name in writers]
        run_concurrently(
            self.spark,
            [partial(self._prepare_ages, _AGE_TABLES & writers.keys()), *base_writers],
        )
        run_concurrently(self.spark, list(writers.values()))
        return pending_outputs

    def territory(self) -> DataFrame:
        """Return the source hierarchy, filtered to the regions of ``area`` if one is set."""
        territory = read_table(self.spark, self.source_dir, "territory")
        return (
            territory if self.area is None else expand_to_regions(territory, self.area)
        )

    def build(self, name: str) -> DataFrame:
        """Build the DataFrame for the named output."""
        read_staged = self.staged.read
        calendar = self.calendar
        read_counts = partial(
            read_tables, self.spark, self.source_dir, "census_history", "census_latest"
        )
        match name:
            case "territory":
                return self.territory()
            case "census_long_series":
                return build_long_series(self.territory(), *read_counts(), calendar)
            case "territorial_panel":
                return counts_to_panel(
                    build_unit_counts(self.territory(), *read_counts(), calendar),
                    calendar,
                )
            case "intercensal_growth":
                return intercensal_growth(
                    panel_to_counts(read_staged("territorial_panel"), calendar),
                    calendar,
                )
            case "age_sex_structure":
                return build_regional_structure(
                    tally_ages(self._age_counts()), read_staged("territory"), calendar
                )
            case "situation_crosstab":
                return situation_crosstab(
                    read_staged("census_long_series"),
                    read_staged("territory"),
                    calendar,
                )
            case "age_bands_by_sex":
                return bands_by_sex(self._age_counts(), read_staged("territory"))
            case "census_long_series_csv":
                return read_staged("census_long_series")
        raise ValueError(f"the census job makes no {name}")

    def finished_by(self, name: str) -> int:
        """Return the number of the last run that completed the output, or 0 if none has."""
        return self.staged.table(name).notes().get("run_no", 0)

    def summary(self) -> DataFrame:
        """Read back each staged table and return its control totals and the run that completed it."""
        control_totals = (
            self.staged.read(name).selectExpr(
                f"{literal(name)} AS table_name",
                "count(*) AS n_rows",
                f"count_if({column} IS NULL) AS n_null",
                f"{sum_or_zero(f'double({column})')} AS value_sum",
                f"{self.finished_by(name)} AS run_no",
            )
            for name, column in CHECK_COLUMNS.items()
        )
        return reduce(DataFrame.union, control_totals)

    def _check_sources(self) -> None:
        run_concurrently(
            self.spark,
            [
                partial(read_table, self.spark, self.source_dir, name)
                for name in SOURCES
            ],
        )

    def _prepare_ages(self, table_names: Collection[str]) -> None:
        """Pre-aggregate the age counts by label so the largest source is parsed only once.

        Skipped if only the age-sex structure is requested, since that aggregation has few groups.
        """
        self._ages = (
            self._stage_label_sums() if "age_bands_by_sex" in table_names else None
        )

    def _stage_label_sums(self) -> DataFrame:
        """Stage the age counts aggregated by label.

        There can be as many groups as raw rows, so the raw row count determines the number of partitions. The result
        uses the same number of ``munic_co`` buckets, so the outputs can aggregate each bucket without a shuffle.
        """
        num_partitions = _compute_partition_count(
            read_table(self.spark, self.source_dir, "age_counts"), AGE_ROWS_PER_TASK
        )
        raw_counts = read_table(
            clone_session_with_parallelism(self.spark, num_partitions),
            self.source_dir,
            "age_counts",
        )
        # A scan cannot split an oversized row group. Including the district in the key also reduces skew from capitals.
        if _has_oversized_partition(raw_counts, 4 * AGE_ROWS_PER_TASK):
            raw_counts = raw_counts.repartition(
                num_partitions, "munic_co", "district_co"
            )
        temp_area = BucketedArea(
            self.spark, layouts={"label_sums": BucketSpec(["munic_co"], num_partitions)}
        )
        return temp_area.stage("label_sums", label_sums(raw_counts))

    def _age_counts(self) -> DataFrame:
        return (
            read_table(self.spark, self.source_dir, "age_counts")
            if self._ages is None
            else self._ages
        )

    def _start_run(self, resume: bool) -> tuple[int, int]:
        """Register a new run and return its number and the original run's number (the same unless resuming)."""
        runs_dir = self.staged.path("_runs")
        fs = FileSystem(self.spark, runs_dir)
        last_run_no = max(
            (int(name) for name in fs.names_in(runs_dir) if name.isdigit()), default=0
        )
        source_uri = FileSystem(self.spark, self.source_dir).qualified(self.source_dir)
        run_metadata = {"continues": last_run_no + 1, "source": source_uri}
        if resume and last_run_no:
            run_metadata = json.loads(fs.read_text(f"{runs_dir}/{last_run_no}"))
        if run_metadata["source"] != source_uri:
            raise ValueError(
                f"run {last_run_no} read {run_metadata['source']}; resuming it from {source_uri} would mix two editions"
            )
        fs.publish_text(f"{runs_dir}/{last_run_no + 1}", json.dumps(run_metadata))
        return last_run_no + 1, run_metadata["continues"]

    def _make(self, name: str, run_no: int) -> None:
        file_format = "csv" if name == SERIES_EXPORT else "parquet"
        self.staged.table(name).replace(
            self.build(name), notes={"run_no": run_no}, file_format=file_format
        )
        log.info("run %d finished %s", run_no, name)


def append_census(series_table: StagedTable, rows: DataFrame, year: int) -> bool:
    """Append one census year to a staged series unless already loaded. Return whether it was appended.

    Appends are atomic, so any existing row for the year means the year is fully loaded.
    """
    if not series_table.read().filter(f"ano = {year}").isEmpty():
        log.info("%s already holds the census of %d", series_table.folder, year)
        return False
    series_table.append(rows.filter(f"ano = {year}"))
    return True
