"""Staged tables with native Spark bucketing, so joins and aggregations on the bucket keys avoid a shuffle.

Loads are written with ``bucketBy`` and remain readable as ordinary staged loads. The bucket spec is stored in a
sidecar file and registered in the catalog on each read, so it needs no metastore and persists across sessions.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from censario.functions.sql import listed, literal, quoted
from censario.sources.staging import StagedTable, StagingArea, TableState

_BUCKET_SPEC_FILE = "_buckets.json"


@dataclass(frozen=True)
class BucketSpec:
    """Bucket ``keys`` and ``count``, with one sorted file per bucket. Tables to be joined need the same ``count``.

    Each bucket is read by a single task, so the keys must not be heavily skewed.
    """

    keys: Sequence[str]
    count: int


class BucketedTable(StagedTable):
    """A staged table that buckets its Parquet loads by ``layout``, if given, and reads a load using its stored spec.

    After an append or upsert, the table is read as unbucketed until it is compacted.
    """

    def __init__(
        self, spark: SparkSession, folder: str, layout: BucketSpec | None = None
    ):
        super().__init__(spark, folder)
        self.layout = layout

    def read(self) -> DataFrame:
        state = self._required_state()
        df, (load_id, *later_load_ids) = self._read(state), state.loads + state.upserts
        if later_load_ids or not self._files.exists(
            f"{self._load_folder(load_id)}/{_BUCKET_SPEC_FILE}"
        ):
            return df
        folder = self._files.qualified(self._load_folder(load_id))
        spec = BucketSpec(
            **json.loads(self._files.read_text(f"{folder}/{_BUCKET_SPEC_FILE}"))
        )
        keys = listed(map(quoted, spec.keys))
        with _temporary_table_name(self.spark) as table_name:
            self.spark.sql(f"""
                CREATE TABLE {table_name} ({df.schema.toDDL()}) USING parquet
                CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {spec.count:d} BUCKETS LOCATION {literal(folder)}
            """)
            return self.spark.table(table_name)

    def _write(self, rows: DataFrame, state: TableState, **options: Any) -> int:
        if not self.layout:
            return super()._write(rows, state, **options)
        if state.partition_by or state.bucket or state.file_format != "parquet":
            raise ValueError(
                f"{self.folder} is kept in buckets, and cannot also be split into folders or exported"
            )
        load_id = self._last_started_load() + 1
        keys = list(self.layout.keys)
        folder = self._files.qualified(self._load_folder(load_id))
        # Partitions and buckets use the same hash, so each bucket is written by one task as one sorted file.
        writer = rows.repartition(self.layout.count, *map(quoted, keys)).write.bucketBy(
            self.layout.count, keys
        )
        with _temporary_table_name(rows.sparkSession) as table_name:
            writer.sortBy(keys).saveAsTable(
                table_name, format="parquet", path=folder, **options
            )
        self._files.publish_text(
            f"{folder}/{_BUCKET_SPEC_FILE}", json.dumps(asdict(self.layout))
        )
        return load_id


class BucketedArea(StagingArea):
    """A staging area that buckets the tables named in ``layouts`` on write and uses stored bucket specs on read."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        layouts: Mapping[str, BucketSpec] | None = None,
    ):
        super().__init__(spark, folder)
        self.layouts = dict(layouts or {})

    def table(
        self, name: str, bucket_by: Sequence[str] = (), buckets: int = 1
    ) -> StagedTable:
        if bucket_by:
            return super().table(name, bucket_by, buckets)
        return BucketedTable(self.spark, self.path(name), self.layouts.get(name))


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit. Its files and derived DataFrames stay valid."""
    table_name = f"censario_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
