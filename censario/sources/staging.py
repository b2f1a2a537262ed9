"""Staged tables with atomic commits, so readers never see a partial write.

Every write goes to a new folder, ``<table>/load=<n>``, and becomes visible only once a small commit file
is published there. Nothing is overwritten or deleted: an interrupted job leaves the previous version
readable, and a job can read the table that it is updating.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from censario.functions.sql import exprs, listed, quoted
from censario.functions.text import fold
from censario.operators.joins import join_null_safe
from censario.sources.folders import FileSystem, rebalance_by_column, new_scratch_path
from censario.sources.schemas import SchemaError, find_schema_mismatches

T = TypeVar("T")

_RECORD = "_finished.json"
# Upserts are compacted into one load after this many, which bounds the cost of merging them on read.
MAX_UPSERTS = 32

_CSV = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {"parquet": {}, "csv": _CSV}
# Null is written as an empty field and an empty string as "". A null token that never occurs keeps them distinct on read.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV, "multiLine": True, "nullValue": "\uffff"},
}


class MissingTableError(LookupError):
    """Raised when a staged table has no committed load."""


@dataclass(frozen=True)
class TableState:
    """Snapshot of the table metadata, stored with each committed load."""

    schema: dict[str, Any]
    file_format: str
    partition_by: list[str]
    notes: dict[str, Any]
    loads: list[int] = field(default_factory=list)
    upserts: list[int] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    # The SQL expression for a row's bucket, and a map from each compacted bucket folder to the load that last rewrote it.
    bucket: str | None = None
    compacted: dict[str, int] = field(default_factory=dict)


class StagedTable:
    """A stored table that supports one writer at a time.

    ``notes`` are metadata committed atomically with the rows, so a restarted job can tell what it has already applied.
    A table created with ``bucket_by`` hashes those columns into a number of ``buckets`` that is fixed for its lifetime.
    Operations on a few keys then read and compact only the affected buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bucket_by: Sequence[str] = (),
        buckets: int = 1,
    ):
        self._bucket = (
            f"pmod(xxhash64({listed(bucket_by)}), {buckets})" if bucket_by else None
        )
        self.spark = spark
        self.folder = folder
        self._files = FileSystem(spark, folder)
        self._last_seen: int | None = None

    def exists(self) -> bool:
        return self._state() is not None

    def notes(self) -> dict[str, Any]:
        state = self._state()
        return state.notes if state else {}

    def paths(self) -> list[str]:
        """Return the folders that hold the current rows, so that external tools can read an export."""
        state = self._required_state()
        return self._folders(state, state.loads + state.upserts)

    def read(self) -> DataFrame:
        """Read a snapshot as of the last committed load; later loads do not affect the returned DataFrame."""
        return self._read(self._required_state())

    def read_for(self, rows: DataFrame) -> DataFrame:
        """Like :meth:`read`, but prune a bucketed table to the buckets that the keys of ``rows`` hash to."""
        state = self._required_state()
        target_buckets = (
            state.bucket
            and rows.selectExpr(f"collect_set('_bucket=' || {state.bucket})").first()[0]
        )
        return self._read(state, target_buckets)

    def _read(
        self, state: TableState, buckets: Collection[str] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(state.schema)
        columns = [quoted(name) for name in schema.names]
        rows = self._scan(
            state, self._folders(state, state.loads, buckets), schema
        ).selectExpr(*columns)
        if not state.upserts:
            return rows
        changes = self._scan(
            state,
            self._folders(state, state.upserts, buckets),
            schema.add("_deleted", "boolean"),
        )
        latest_load_by_key = changes.groupBy(*state.keys).agg(
            *exprs("max(load) AS load")
        )
        unchanged_rows = join_null_safe(
            rows, latest_load_by_key, state.keys, "left_anti"
        )
        if len(state.upserts) > 1:
            changes = join_null_safe(
                changes, latest_load_by_key, [*state.keys, "load"], "left_semi"
            )
        return unchanged_rows.unionByName(
            changes.filter("NOT _deleted").selectExpr(*columns)
        )

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        notes: Mapping[str, Any] | None = None,
        file_format: str = "parquet",
        write_options: Mapping[str, Any] | None = None,
    ) -> None:
        """Replace the table's contents with ``rows``."""
        state = TableState(
            rows.schema.jsonValue(),
            file_format,
            list(partition_by),
            dict(notes or {}),
            bucket=self._bucket,
        )
        load_id = self._write(rows, state, **(write_options or {}))
        self._finish(load_id, replace(state, loads=[load_id]))

    def replace_by(self, rows: DataFrame, column: str, values: Collection[str]) -> None:
        """Replace the table's contents with ``rows``, partitioned by ``column``.

        In a partitioned write, Spark buffers and sorts each task's output. To avoid that, each of ``values``, which must
        be plain path-safe words, is streamed by a separate write; only rows with other values are sorted. This suits a
        union whose branches have one value each, since each write then computes only its own branch.
        """
        if self._bucket:
            raise ValueError(
                f"{self.folder} is kept in buckets, and cannot be written value by value"
            )
        state = TableState(rows.schema.jsonValue(), "parquet", [column], {})
        partition_key = rows[quoted(column)]
        load_id = self._write(
            rows.filter(partition_key.isNull() | ~partition_key.isin(*values)), state
        )

        def write_partition(value: str) -> None:
            folder = f"{self._load_folder(load_id)}/{column}={value}"
            rows.filter(partition_key == value).drop(column).write.save(
                folder, format=state.file_format, mode="errorifexists"
            )

        run_concurrently(
            self.spark, [partial(write_partition, value) for value in values]
        )
        self._finish(load_id, replace(state, loads=[load_id]))

    def append(self, rows: DataFrame, notes: Mapping[str, Any] | None = None) -> None:
        """Append ``rows`` without modifying existing files."""
        state = self._state()
        if state is None:
            self.replace(rows, notes=notes)
            return
        self._check_fit(rows, state)
        if state.upserts:
            self.compact()
            state = self._required_state()
        load_id = self._write(
            rows.selectExpr(*map(quoted, StructType.fromJson(state.schema).names)),
            state,
        )
        self._finish(
            load_id,
            replace(
                state,
                loads=[*state.loads, load_id],
                notes={**state.notes, **(notes or {})},
            ),
        )

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        deleted: str | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all stored rows with matching keys and writing only the changes.

        ``deleted`` names an extra boolean tombstone column; where it is true, the key's rows are deleted instead.
        """
        changes = (
            rows.withColumnRenamed(deleted, "_deleted")
            if deleted
            else rows.selectExpr("*", "false AS _deleted")
        )
        state = self._state()
        if state is None:
            self.replace(changes.filter("NOT _deleted").drop("_deleted"), notes=notes)
            return
        if state.file_format != "parquet":
            raise ValueError(f"{self.folder} is an export and cannot be updated by key")
        if state.upserts and state.keys != list(keys):
            raise ValueError(
                f"{self.folder} is updated by {state.keys}, not by {list(keys)}"
            )
        self._check_fit(changes.drop("_deleted"), state)
        load_id = self._write(changes, state)
        upserts = [*state.upserts, load_id]
        self._finish(
            load_id,
            replace(
                state,
                upserts=upserts,
                keys=list(keys),
                notes={**state.notes, **(notes or {})},
            ),
        )
        if len(upserts) >= MAX_UPSERTS:
            self.compact()

    def compact(self) -> None:
        """Rewrite the current rows as one load; if bucketed, rewrite only the buckets changed since the last compaction."""
        state = self._required_state()
        if not state.bucket:
            self.replace(
                self.read(), state.partition_by, state.notes, state.file_format
            )
            return
        last_compacted_load = max(state.compacted.values(), default=state.loads[0])
        pending_loads = [
            load_id
            for load_id in state.loads + state.upserts
            if load_id > last_compacted_load
        ]
        changed_buckets = {
            name
            for load_id in pending_loads
            for name in self._buckets_in(state, load_id)
        }
        load_id = self._write(self._read(state, changed_buckets), state)
        state = replace(
            state,
            upserts=[],
            compacted=state.compacted | dict.fromkeys(changed_buckets, load_id),
        )
        self._finish(
            load_id,
            replace(
                state,
                loads=[
                    *(old for old in state.loads if self._buckets_in(state, old)),
                    load_id,
                ],
            ),
        )

    def _buckets_in(self, state: TableState, load_id: int) -> list[str]:
        names = self._files.names_in(self._load_folder(load_id))
        return [
            name
            for name in names
            if name.startswith("_bucket=") and state.compacted.get(name, 0) <= load_id
        ]

    def _folders(
        self,
        state: TableState,
        loads: Sequence[int],
        buckets: Collection[str] | None = None,
    ) -> list[str]:
        if not state.bucket or buckets is None and not state.compacted:
            return list(map(self._load_folder, loads))
        live_buckets = (
            (load_id, name)
            for load_id in loads
            for name in self._buckets_in(state, load_id)
        )
        return [
            f"{self._load_folder(load_id)}/{name}"
            for load_id, name in live_buckets
            if buckets is None or name in buckets
        ]

    def _load_folder(self, load_id: int) -> str:
        return f"{self.folder}/load={load_id}"

    def _last_started_load(self) -> int:
        """Return the highest load ID, whether or not it is committed.

        The folder is listed only once, as a stream can produce thousands of loads. Later calls just probe for newer IDs.
        """
        if self._last_seen is None:
            names = (
                name
                for name in self._files.names_in(self.folder)
                if name.startswith("load=")
            )
            self._last_seen = max(
                (int(name.removeprefix("load=")) for name in names), default=0
            )
        while self._files.exists(self._load_folder(self._last_seen + 1)):
            self._last_seen += 1
        return self._last_seen

    def _state(self) -> TableState | None:
        for load_id in range(self._last_started_load(), 0, -1):
            commit_path = f"{self._load_folder(load_id)}/{_RECORD}"
            if self._files.exists(commit_path):
                return TableState(**json.loads(self._files.read_text(commit_path)))
        return None

    def _required_state(self) -> TableState:
        state = self._state()
        if state is None:
            raise MissingTableError(f"there is no finished table at {self.folder}")
        return state

    def _check_fit(self, rows: DataFrame, state: TableState) -> None:
        table_schema = {
            column.name: column.dataType.simpleString()
            for column in StructType.fromJson(state.schema)
        }
        mismatches = find_schema_mismatches(dict(rows.dtypes), table_schema)
        mismatches += [
            f"column {name} is not in the table"
            for name in rows.columns
            if name not in table_schema
        ]
        if mismatches:
            raise SchemaError(
                f"the new rows do not fit {self.folder}: {'; '.join(mismatches)}"
            )

    def _scan(
        self, state: TableState, folders: list[str], schema: StructType
    ) -> DataFrame:
        return self.spark.read.load(
            folders,
            format=state.file_format,
            schema=StructType(list(schema)).add("load", "integer"),
            basePath=self.folder,
            **_READ_OPTIONS[state.file_format],
        )

    def _write(self, rows: DataFrame, state: TableState, **options: Any) -> int:
        load_id = self._last_started_load() + 1
        partition_by = state.partition_by
        if state.bucket:
            rows = rebalance_by_column(
                rows.selectExpr("*", f"{state.bucket} AS _bucket"), "_bucket"
            )
            partition_by = ["_bucket", *partition_by]
        rows.write.save(
            self._load_folder(load_id),
            format=state.file_format,
            mode="errorifexists",
            partitionBy=partition_by or None,
            **_WRITE_OPTIONS[state.file_format],
            **options,
        )
        return load_id

    def _finish(self, load_id: int, state: TableState) -> None:
        self._files.publish_text(
            f"{self._load_folder(load_id)}/{_RECORD}", json.dumps(asdict(state))
        )


class StagingArea:
    """A folder of staged tables. Defaults to a new folder in the shared scratch space."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (folder or new_scratch_path(spark, "output")).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self, name: str, bucket_by: Sequence[str] = (), buckets: int = 1
    ) -> StagedTable:
        return StagedTable(self.spark, self.path(name), bucket_by, buckets)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        self.table(name).replace(rows, partition_by)

    def stage(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``rows`` as Parquet and read them back."""
        table = self.table(name)
        table.replace(rows, partition_by)
        return table.read()

    def stage_by(
        self, name: str, rows: DataFrame, column: str, values: Collection[str]
    ) -> DataFrame:
        """Like :meth:`stage`, but partition by ``column`` using :meth:`StagedTable.replace_by`."""
        table = self.table(name)
        table.replace_by(rows, column, values)
        return table.read()

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write several tables concurrently."""
        run_concurrently(
            self.spark,
            [partial(self.write, name, rows) for name, rows in tables.items()],
        )

    def export(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``rows`` as UTF-8 CSV with a header and read them back, preserving types and whitespace."""
        table = self.table(name)
        table.replace(rows, partition_by, file_format="csv")
        return table.read()

    def export_by(
        self, name: str, rows: DataFrame, folder: str, column: str
    ) -> DataFrame:
        """Like :meth:`export`, with one ``<folder>=<value>`` partition for each value of ``column``.

        The original column stays in the files, since partition values are normalized to letters and digits that are safe
        on any file system. Rebalancing keeps the file count per partition low while still splitting skewed partitions.
        """
        rebalanced = rows.selectExpr(
            "*", f"left({fold(f'string({column})')}, 100) AS {folder}"
        ).hint("rebalance", folder)
        return self.export(name, rebalanced, [folder]).drop(folder)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
