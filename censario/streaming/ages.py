"""Streaming jobs for age counts and age extracts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from censario.ages.structure import STRUCTURE_KEY, build_incremental_structure
from censario.jobs.deliveries import DELIVERY_ORDER
from censario.operators.joins import join_null_safe
from censario.operators.ordering import last_per_key
from censario.sources import age_extracts
from censario.sources.folders import checkpoint
from censario.sources.landing import FILES_PER_BATCH, Landing
from censario.sources.staging import StagingArea, run_concurrently
from censario.streaming.running import (
    BACKFILL_BATCHES,
    append_once,
    catch_up,
    create_batch_writer,
    create_keyed_table,
)
from censario.streaming.tallies import compute_tally_changes

AGE_STRUCTURE_TABLE = "live_age_structure"
EXTRACT_ROWS_TABLE = "live_extract_rows"
EXTRACT_FILES = "live_extract_files"
EXTRACT_KEY = ("layout", "munic_co", "ano")


def follow_age_counts(
    age_counts: DataFrame, territory: DataFrame, staged: StagingArea
) -> DataStreamWriter:
    """Incrementally update the regional age and sex structure.

    Create the input stream with a session from :func:`censario.session.clone_session_for_streaming`.
    The state store holds municipal tallies and regional sums. Each micro-batch updates only the state for its own
    keys, and upserts the changed regions and census years without reading the target table.
    """
    table = create_keyed_table(age_counts, staged, AGE_STRUCTURE_TABLE, ["meso_co"])
    updates = build_incremental_structure(compute_tally_changes(age_counts, territory))
    return create_batch_writer(
        updates,
        staged,
        AGE_STRUCTURE_TABLE,
        lambda batch_df, _: table.upsert(batch_df, STRUCTURE_KEY),
        "update",
    )


def stream_age_extracts(
    landing: Landing,
    staged: StagingArea,
    partitions: int = 0,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataStreamWriter:
    """Upsert age extracts, keeping only rows from the latest file for each layout, municipality and census year.

    Each file is ingested once, regardless of its name. Files not yet in the delivery log fall back to their
    modification time as the delivery time.
    """
    manifest_dir = staged.path(f"_streams/{EXTRACT_ROWS_TABLE}/manifests")
    file_stream = landing.arrivals(
        age_extracts.LAYOUTS, manifest_dir, partitions, files_per_batch
    )
    rows_table, files_table = (
        create_keyed_table(file_stream, staged, name, EXTRACT_KEY)
        for name in (EXTRACT_ROWS_TABLE, EXTRACT_FILES)
    )
    quarantine_table = staged.table("live_extract_rows_without_key")
    has_key = "munic_co IS NOT NULL AND ano IS NOT NULL"

    def read_with_delivery_time(files: DataFrame) -> DataFrame:
        timestamps = files.join(landing.log, "file_path", "left").selectExpr(
            "file_path",
            "coalesce(to_timestamp_ntz(delivered_at), to_timestamp_ntz(modificationTime)) AS delivered_at",
        )
        return (
            age_extracts.read_extracts(files)
            .selectExpr("layout", *age_extracts.COLUMNS)
            .join(timestamps, "file_path")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rows = checkpoint(read_with_delivery_time(landing.opened(batch_df)))
        valid_rows = rows.filter(has_key)
        candidates = valid_rows.selectExpr(*EXTRACT_KEY, *DELIVERY_ORDER).distinct()
        if files_table.exists():
            candidates = candidates.unionByName(
                files_table.read_for(candidates).join(
                    candidates, list(EXTRACT_KEY), "left_semi"
                )
            )
        latest_files = checkpoint(last_per_key(candidates, EXTRACT_KEY, DELIVERY_ORDER))
        latest_rows = join_null_safe(
            valid_rows, latest_files, [*EXTRACT_KEY, "file_path"], "left_semi"
        )
        run_concurrently(
            staged.spark,
            [
                partial(rows_table.upsert, latest_rows, EXTRACT_KEY),
                partial(files_table.upsert, latest_files, EXTRACT_KEY),
                partial(
                    append_once,
                    quarantine_table,
                    rows.filter(f"NOT ({has_key})"),
                    batch_id,
                ),
            ],
        )

    if not rows_table.exists():
        rows_table.replace(
            read_with_delivery_time(landing.files(age_extracts.LAYOUTS).filter("false"))
        )
    return create_batch_writer(file_stream, staged, EXTRACT_ROWS_TABLE, process_batch)


def backfill_age_extracts(
    archive: DataFrame,
    staged: StagingArea,
    num_batches: int = BACKFILL_BATCHES,
    partitions: int = 0,
) -> None:
    """Restore all archived age extracts in arbitrary order and ingest them in about ``num_batches`` micro-batches.

    The job first runs on a subset of the files to fail fast, then resumes from its checkpoint for the rest.
    """
    landing = Landing(staged.path("_backfill/landing"), archive)
    landing.prepare(age_extracts.LAYOUTS)
    deliveries = landing.delivered(age_extracts.LAYOUTS)
    in_first_batch = f"pmod(hash(file_path), {num_batches}) = 0"
    remaining = deliveries.filter(f"NOT {in_first_batch}")
    batch_size = min(remaining.count() // max(num_batches - 1, 1) + 1, FILES_PER_BATCH)
    for files, files_per_batch in [
        (deliveries.filter(in_first_batch), FILES_PER_BATCH),
        (remaining, batch_size),
    ]:
        landing.receive(files)
        catch_up(stream_age_extracts(landing, staged, partitions, files_per_batch))
