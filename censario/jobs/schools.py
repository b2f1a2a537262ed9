"""Publish the school register and incrementally update the stored register of active schools."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from censario.jobs.deliveries import load_active_schools
from censario.schools import partial_matches
from censario.schools.dictionary import (
    REGISTER_VARIABLES,
    describe_columns,
    with_column_comments,
)
from censario.schools.geocoding import (
    ADDRESS_KEY,
    geocode,
    geocode_with_fallback,
    geocode_schools,
    select_valid_places,
)
from censario.schools.register import (
    IS_ACTIVE,
    RECORD_KEY,
    REGISTER_YEAR,
    COLUMNS_TO_DROP,
    school_register,
)
from censario.sources import school_returns
from censario.sources.folders import checkpoint
from censario.sources.landing import Landing
from censario.sources.staging import StagingArea, run_concurrently
from censario.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

REGISTER = "school_register"
REGISTER_DICTIONARY = "school_register_dictionary"


def stage_register(
    schools: DataFrame,
    gazetteer: DataFrame,
    dictionary: DataFrame,
    staged: StagingArea,
    variables: Sequence[str] = REGISTER_VARIABLES,
    year: int = REGISTER_YEAR,
) -> None:
    """Stage one year's geocoded register, with a comment on every column, and its data dictionary."""
    geocoded = geocode_schools(schools, gazetteer, year).select(
        "co_entidade", "lat", "lon"
    )
    _stage_with_descriptions(
        school_register(schools, variables, year).join(geocoded, "co_entidade"),
        dictionary,
        staged,
    )


def stage_register_from_returns(
    landing: Landing, gazetteer: DataFrame, dictionary: DataFrame, staged: StagingArea
) -> None:
    """Stage the register from landed school returns, geocoding each school at the best available match level.

    Columns missing from a file are null for that file's schools and are reported in ``lacking_columns``.
    """
    files = landing.files([school_returns.LAYOUT])
    places = select_valid_places(gazetteer)
    staged.write(
        "lacking_columns", school_returns.lacking_columns(files, REGISTER_VARIABLES)
    )
    schema = {name: SCHEMAS["schools"][name] for name in REGISTER_VARIABLES}
    columns = [name for name in REGISTER_VARIABLES if name not in COLUMNS_TO_DROP]
    schools = checkpoint(
        load_active_schools(landing, schema, columns, staged).selectExpr(
            "* EXCEPT (endereco)", "endereco"
        )
    )
    geocoded = geocode_with_fallback(
        geocode(schools.select("co_entidade", *ADDRESS_KEY), places), places
    )
    register = schools.join(
        geocoded.select("co_entidade", "lat", "lon", "match_level"), "co_entidade"
    )
    _stage_with_descriptions(register, dictionary, staged)


def _stage_with_descriptions(
    register: DataFrame, dictionary: DataFrame, staged: StagingArea
) -> None:
    descriptions = staged.stage(
        REGISTER_DICTIONARY, describe_columns(dictionary, register.columns)
    )
    staged.write(REGISTER, with_column_comments(register, descriptions))


def export_register(staged: StagingArea, state: str = "co_uf") -> DataFrame:
    """Export the staged register as CSV partitioned by state, along with its data dictionary."""
    exports = [
        partial(
            staged.export_by, f"{REGISTER}_csv", staged.read(REGISTER), "state", state
        ),
        partial(
            staged.export,
            f"{REGISTER_DICTIONARY}_csv",
            staged.read(REGISTER_DICTIONARY),
        ),
    ]
    return run_concurrently(staged.spark, exports)[0]


def stage_partial_matches(
    geocoded: DataFrame,
    places: DataFrame,
    thresholds: partial_matches.MatchThresholds,
    staged: StagingArea,
) -> DataFrame:
    """Stage and return the match verdict for each ungeocoded school, evaluating the matcher in the same pass."""
    eval_requests = partial_matches.build_evaluation_requests(geocoded)
    requests = partial_matches.build_street_requests(geocoded).unionByName(
        eval_requests, allowMissingColumns=True
    )
    matches = checkpoint(partial_matches.match_streets(requests, places, thresholds))
    results = matches.filter("trial IS NULL").select(
        "co_entidade", "verdict", "score", "margin", "place_id", "lat", "lon"
    )
    staged.write_all(
        {
            "partial_matches": results,
            "partial_match_trials": partial_matches.build_evaluation_report(matches),
        }
    )
    return staged.read("partial_matches")


class ActiveSchoolRegister:
    """Persisted table of active schools, updated with one incremental load per census year."""

    _COLUMNS = (
        *RECORD_KEY,
        "no_entidade",
        "co_municipio",
        "ds_endereco",
        "nu_endereco",
        "qt_mat_bas",
    )

    def __init__(self, staged: StagingArea):
        self.table = staged.table("current_schools")
        self.rejected = staged.table("records_without_status")

    def years_applied(self) -> list[int]:
        return self.table.notes().get("years", [])

    def catch_up(self, schools: DataFrame) -> None:
        """Apply, in order, every year in ``schools`` after the last applied year."""
        applied_years = self.years_applied()
        pending = (
            schools.filter(f"nu_ano_censo > {applied_years[-1]}")
            if applied_years
            else schools
        )
        pending_years = pending.selectExpr(
            "sort_array(collect_set(nu_ano_censo))"
        ).first()[0]
        for year in pending_years:
            self.apply_year(schools, year)
        if not self.table.exists():
            self.table.replace(self._merged(schools))

    def apply_year(self, schools: DataFrame, year: int) -> None:
        """Upsert the year's active schools, delete its inactive ones and quarantine records with a null status."""
        applied_years = self.years_applied()
        if applied_years and year < applied_years[-1]:
            raise ValueError(
                f"cannot apply {year} to a register that is already at {applied_years[-1]}"
            )
        records = schools.filter(f"nu_ano_censo = {year}")
        without_status = records.filter("tp_situacao_funcionamento IS NULL").selectExpr(
            *self._COLUMNS
        )
        self.rejected.upsert(without_status.distinct(), RECORD_KEY)
        # A census updates nearly every school, so overwrite the whole table. The year is recorded in the same
        # final commit, so a restart either reprocesses the year or finds it complete.
        self.table.replace(
            self._merged(records), notes={"years": sorted({*applied_years, year})}
        )
        log.info("applied the school census of %d", year)

    def _merged(self, records: DataFrame) -> DataFrame:
        """Return the register with one year's records merged in."""
        valid = (
            records.selectExpr(*self._COLUMNS, f"{IS_ACTIVE} AS active")
            .filter("active IS NOT NULL")
            .distinct()
        )
        updates = valid.selectExpr("*", "nu_ano_censo AS active_since")
        if not self.table.exists():
            return updates.filter("active").drop("active")
        # Each school has at most one existing row and one incoming row; the incoming row sorts first.
        window = "PARTITION BY co_entidade ORDER BY active NULLS LAST"
        return (
            updates.unionByName(self.table.read(), allowMissingColumns=True)
            .selectExpr(
                "*",
                f"row_number() OVER ({window}) AS place",
                f"lead(active_since) OVER ({window}) AS listed",
            )
            .filter("place = 1 AND active IS NOT FALSE")
            .selectExpr(
                *self._COLUMNS, "coalesce(listed, active_since) AS active_since"
            )
        )
