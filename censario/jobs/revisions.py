"""Apply late-arriving corrections to the staged series and the regional growth derived from it."""

from functools import partial

from pyspark.sql import DataFrame

from censario.population.growth import regional_growth
from censario.population.revisions import (
    growth_movements,
    standing_revisions,
    with_rejection_reason,
)
from censario.population.series import SERIES_COLUMNS, SERIES_KEY
from censario.population.territory import expand_to_regions, with_region
from censario.sources.folders import checkpoint
from censario.sources.staging import StagingArea, run_concurrently


class RevisedSeries:
    """A persisted municipal series that merges revisions idempotently, regardless of arrival order.

    The latest revision for each count, including withdrawals, is stored alongside the series so that a
    late-arriving older revision cannot overwrite a newer one.
    """

    def __init__(self, staged: StagingArea, territory: DataFrame):
        self.territory = territory
        self.series = staged.table("revised_series")
        self.standing = staged.table("standing_revisions")
        self.rejected = staged.table("rejected_revisions")
        self.growth = staged.table("regional_growth")
        self.movements = staged.table("growth_movements")

    def start_from(self, series: DataFrame) -> None:
        """Create the series table from the originally published data, unless it already exists."""
        if not self.series.exists():
            self.series.replace(series.selectExpr("*", "bigint(NULL) AS revision_id"))

    def merge(self, revisions: DataFrame) -> DataFrame:
        """Upsert and delete counts, quarantine invalid revisions, and return the applied revisions."""
        # Validity depends only on the key, so deduplicate to one revision per key before the join.
        validated_revisions = with_rejection_reason(
            standing_revisions(revisions), self.territory
        )
        latest_revisions = validated_revisions.filter("reason IS NULL").drop(
            "reason", "n_revisions"
        )
        if self.standing.exists():
            existing_revisions = self.standing.read().join(
                latest_revisions, list(SERIES_KEY), "left_semi"
            )
            latest_revisions = standing_revisions(
                latest_revisions.unionByName(existing_revisions)
            ).drop("n_revisions")
        latest_revisions = checkpoint(latest_revisions)
        invalid_revisions = with_rejection_reason(revisions, self.territory).filter(
            "reason IS NOT NULL"
        )
        changes = latest_revisions.selectExpr(
            *SERIES_COLUMNS, "revision_id", "withdrawn"
        )
        run_concurrently(
            revisions.sparkSession,
            [
                partial(self.series.upsert, changes, SERIES_KEY, deleted="withdrawn"),
                partial(self.standing.upsert, latest_revisions, SERIES_KEY),
                partial(
                    self.rejected.upsert,
                    invalid_revisions.dropDuplicates(["revision_id"]),
                    ["revision_id"],
                ),
            ],
        )
        return latest_revisions

    def merge_and_refresh(self, revisions: DataFrame) -> DataFrame:
        """Merge revisions, recompute stored growth for the affected regions only, and return the periods that changed.

        The changes are persisted before the growth table is updated, so a retry of the same batch still reports them.
        """
        if not self.growth.exists():
            self.growth.replace(regional_growth(self.series.read(), self.territory))
        applied_revisions = self.merge(revisions).filter("sit = 'total'")
        affected_territory = expand_to_regions(
            self.territory, with_region(applied_revisions, self.territory)
        )
        refreshed_growth = checkpoint(
            regional_growth(self.series.read(), affected_territory)
        )
        batch_fingerprint = list(
            applied_revisions.selectExpr(
                "count(*)", "bit_xor(xxhash64(revision_id))"
            ).first()
        )
        if self.movements.notes().get("delivery") != batch_fingerprint:
            previous_growth = self.growth.read().join(
                refreshed_growth, "meso_co", "left_semi"
            )
            self.movements.replace(
                growth_movements(previous_growth, refreshed_growth),
                notes={"delivery": batch_fingerprint},
            )
        self.growth.upsert(refreshed_growth, ["meso_co"])
        return self.movements.read()
