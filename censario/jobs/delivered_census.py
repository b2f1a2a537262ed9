"""Census ETL job that builds the staged tables solely from the workbooks and age extracts in a landing folder."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from censario.ages.structure import bands_by_sex, build_regional_structure, tally_ages
from censario.functions.sql import literals
from censario.jobs import deliveries
from censario.jobs.census import CensusEtl
from censario.operators.ordering import last_per_key
from censario.population.calendar import CALENDAR, get_count_columns
from censario.sources import age_extracts, workbooks
from censario.sources.landing import Landing
from censario.sources.staging import StagingArea

WORKBOOK_LAYOUTS = workbooks.CENSUS_LAYOUTS | workbooks.HIERARCHY_LAYOUTS
LAYOUTS = (*WORKBOOK_LAYOUTS, *age_extracts.LAYOUTS)


class CensusDeliveryEtl(CensusEtl):
    """A :class:`CensusEtl` that first stages its hierarchy and count tables from workbooks, under ``sources``.

    Each territorial unit is deduplicated to its latest sheet row; missing values are never filled from older files.
    """

    def __init__(self, landing: Landing, staged: StagingArea):
        super().__init__(staged.spark, staged.path("sources"), staged.folder)
        self.landing = landing
        self._sheets = deliveries.read_workbooks(landing, WORKBOOK_LAYOUTS, staged)
        _stage_sources(self._sheets, landing, StagingArea(self.spark, self.source_dir))

    def build(self, name: str) -> DataFrame:
        match name:
            case "census_long_series":
                return deliveries.build_workbook_series(
                    self._sheets, self.landing, self.territory()
                )
            case "age_sex_structure":
                age_rows = deliveries.get_latest_age_rows(
                    self._ages, self.landing, deliveries.STRUCTURE_LAYOUTS
                )
                return build_regional_structure(tally_ages(age_rows), self.territory())
            case "age_bands_by_sex":
                age_rows = deliveries.get_latest_age_rows(
                    self._ages, self.landing, deliveries.BAND_LAYOUTS
                )
                return bands_by_sex(age_rows, self.territory())
        return super().build(name)

    def _check_sources(self) -> None:
        """Skip validation: this job stages its own source tables and reads the ages from extract files."""

    def _prepare_ages(self, table_names: Collection[str]) -> None:
        if table_names:
            self._ages = deliveries.read_keyed_age_rows(
                self.landing, age_extracts.LAYOUTS, self.staged
            )


def _stage_sources(
    sheets: DataFrame, landing: Landing, source_area: StagingArea
) -> None:
    """Stage ``territory``, ``census_history`` and ``census_latest``. State panels override the national history."""
    hierarchy = deliveries.build_workbook_hierarchy(sheets, landing).filter(
        "meso_co IS NOT NULL"
    )
    origin_exprs = (f"bigint(NULL) AS origin{number}_co" for number in (1, 2))
    census_rows = landing.with_delivery_time(workbooks.parse_census_rows(sheets))

    def get_latest_unit_counts(layouts: list[str], years: tuple[int, ...]) -> DataFrame:
        order_by = ["layout = 'sheet_panel'", *deliveries.SHEET_ORDER]
        latest_rows = last_per_key(
            census_rows.filter(f"layout IN ({literals(layouts)})"), ["ut_co"], order_by
        )
        count_exprs = (
            f"counts[{index}].pop AS {column}"
            for index, column in enumerate(get_count_columns(years))
        )
        return latest_rows.selectExpr("ut_co", "ut_level", "ut_no", *count_exprs)

    census_history = get_latest_unit_counts(
        ["sheet_history", "sheet_panel"], CALENDAR.history_years
    )
    source_area.write_all(
        {
            "territory": hierarchy.selectExpr("*", *origin_exprs),
            "census_history": census_history,
        }
    )
    # The latest census sheets omit the unit level, so look it up in the hierarchy and fall back to the history.
    census_latest = (
        get_latest_unit_counts(["sheet_situation"], (CALENDAR.latest_year,))
        .join(
            source_area.read("territory").selectExpr(
                "munic_co AS ut_co", "'MU' AS listed"
            ),
            "ut_co",
            "left",
        )
        .join(
            source_area.read("census_history").selectExpr(
                "ut_co", "ut_level AS earlier"
            ),
            "ut_co",
            "left",
        )
        .selectExpr(
            "* EXCEPT (ut_level, listed, earlier)",
            "coalesce(listed, earlier) AS ut_level",
        )
    )
    source_area.write("census_latest", census_latest)
