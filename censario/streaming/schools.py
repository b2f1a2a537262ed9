"""Streaming ingestion and geocoding of school records."""

import hashlib
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from censario.operators.ordering import first_per_key
from censario.schools.geocoding import (
    ADDRESS_COLUMNS,
    ADDRESS_KEY,
    geocode,
    select_valid_places,
)
from censario.schools.register import IS_ACTIVE, RECORD_KEY
from censario.sources.folders import checkpoint
from censario.sources.staging import StagedTable, StagingArea, run_concurrently
from censario.streaming.running import (
    append_once,
    deduplicate_stream,
    create_batch_writer,
)

GEOCODED = "live_geocoded_schools"
UNRESOLVED = "live_unresolved_addresses"
ADDRESS_INDEX = "live_address_index"
ROWS_PER_BUCKET = 20_000
MAX_BUCKETS = 2**16

_MUNICIPALITY_KEY = ("no_uf", "no_municipio")


def build_address_index(
    gazetteer: DataFrame, staged: StagingArea, rows_per_bucket: int = ROWS_PER_BUCKET
) -> StagedTable:
    """Return the gazetteer deduplicated by address, rebuilding the table only when its input file list changes.

    The table is bucketed by municipality, and the bucket count scales with the gazetteer's size. Records arrive
    grouped by municipality, so a micro-batch reads little more than the addresses of its own municipalities.
    """
    fingerprint = hashlib.sha256(
        "\n".join(sorted(gazetteer.inputFiles())).encode()
    ).hexdigest()
    if staged.table(ADDRESS_INDEX).notes().get("edition") != fingerprint:
        places = select_valid_places(gazetteer)
        index = staged.table(
            ADDRESS_INDEX,
            _MUNICIPALITY_KEY,
            min(places.count() // rows_per_bucket + 1, MAX_BUCKETS),
        )
        index.replace(
            first_per_key(places, ADDRESS_KEY, ["place_id"]),
            notes={"edition": fingerprint},
        )
    return staged.table(ADDRESS_INDEX)


def follow_school_records(
    schools: DataFrame, gazetteer: DataFrame, staged: StagingArea
) -> DataStreamWriter:
    """Deduplicate, clean, geocode and append active records, and queue unmatched addresses in a separate table."""
    address_index = build_address_index(gazetteer, staged)
    geocoded_table = staged.table(GEOCODED)
    unresolved_table = staged.table(UNRESOLVED)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Checkpoint the batch: it is read several times, but the stateful deduplication must run only once.
        records = checkpoint(batch_df)
        geocoded = checkpoint(geocode(records, address_index.read_for(records)))
        unresolved = geocoded.filter("place_id IS NULL").selectExpr(
            *RECORD_KEY, *ADDRESS_KEY
        )
        run_concurrently(
            staged.spark,
            [
                partial(
                    append_once,
                    geocoded_table,
                    geocoded.selectExpr(*RECORD_KEY, "endereco", "lat", "lon"),
                    batch_id,
                ),
                partial(append_once, unresolved_table, unresolved, batch_id),
            ],
        )

    unique_records = deduplicate_stream(
        schools.filter(IS_ACTIVE).selectExpr(*RECORD_KEY, *ADDRESS_COLUMNS), RECORD_KEY
    )
    return create_batch_writer(unique_records, staged, GEOCODED, process_batch)
