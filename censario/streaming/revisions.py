"""Streaming jobs for revisions to published counts, which may be late, out of order or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from censario.functions.dates import week_start
from censario.functions.sql import exprs
from censario.population.revisions import standing_revisions
from censario.population.series import SERIES_KEY
from censario.population.territory import state_code_expr
from censario.sources.staging import StagingArea
from censario.streaming.running import (
    deduplicate_stream,
    create_batch_writer,
    create_keyed_table,
)

LATEST_COUNTS = "live_latest_counts"
WEEKLY_ACTIVITY = "live_revision_activity"


def follow_latest_counts(revisions: DataFrame, staged: StagingArea) -> DataStreamWriter:
    """Maintain the current revision of every count. Each micro-batch upserts only the counts that it changed."""
    table = create_keyed_table(revisions, staged, LATEST_COUNTS, ["munic_co"])
    latest = standing_revisions(
        deduplicate_stream(revisions.drop("note"), ["revision_id"])
    )
    return create_batch_writer(
        latest,
        staged,
        LATEST_COUNTS,
        lambda batch_df, _: table.upsert(batch_df, SERIES_KEY),
        "update",
    )


def follow_revision_activity(
    revisions: DataFrame, staged: StagingArea
) -> DataStreamWriter:
    """Maintain counts of revisions, withdrawals and affected municipalities per state and week of issue.

    Streaming does not support distinct aggregations, so municipalities are deduplicated per week and unioned
    with the revisions. A single aggregation then counts both row types.
    """
    keys = ["uf_co", "week_start"]
    table = create_keyed_table(revisions, staged, WEEKLY_ACTIVITY, keys)
    enriched = revisions.selectExpr(
        "*",
        f"{state_code_expr('munic_co')} AS uf_co",
        f"{week_start('issued_at')} AS week_start",
    )
    unique_revisions = deduplicate_stream(
        enriched.selectExpr(*keys, "revision_id", "withdrawn", "issued_at"),
        ["revision_id"],
    )
    unique_municipalities = deduplicate_stream(
        enriched.selectExpr(*keys, "munic_co"), ["munic_co", "week_start"]
    )
    weekly_activity = (
        unique_revisions.unionByName(unique_municipalities, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            *exprs(
                "count(revision_id) AS n_revisions",
                "count_if(withdrawn) AS n_withdrawn",
                "count(munic_co) AS n_municipalities",
                "max(issued_at) AS last_issued_at",
            )
        )
    )
    return create_batch_writer(
        weekly_activity,
        staged,
        WEEKLY_ACTIVITY,
        lambda batch_df, _: table.upsert(batch_df, keys),
        "update",
    )
