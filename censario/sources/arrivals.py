"""Streaming source that discovers new files in a landing folder, including hidden files.

Spark's file stream source skips names that begin with a dot or an underscore, so this source lists the folder itself.
New files are recorded in a numbered manifest, and the stream offset is the latest manifest number. Manifests are
immutable, so a replayed batch gets the same files and a restarted stream recovers the set of files already seen.

As with Spark's file stream source, files must appear atomically and are identified by name, and the names are held
in driver memory.
"""

import json
import posixpath
import re
import uuid
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from censario.sources.folders import task_file_system

LISTING_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "length": pa.int64(),
        "modificationTime": pa.timestamp("us", "UTC"),
    }
)
# Success markers, checksums and in-progress files written by Hadoop tools.
IGNORED_FILES_PATTERN = r"(^|/)(_SUCCESS|\.[^/]*\.crc|[^/]*\._COPYING_|_temporary/.*)$"


def write_atomically(fs: FileSystem, path: str, content: bytes | pa.Buffer) -> None:
    """Write to a temporary file and move it into place, so listings never see a partial file."""
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}._COPYING_"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, path)


class ArrivalSource(DataSource):
    """The ``arrivals`` data source. Emits ``name``, ``length`` and ``modificationTime`` for each new non-empty file.

    Options are ``folder`` (a fully qualified path), ``layouts`` (comma-separated layouts to watch), ``manifests``
    (a fully qualified folder for this stream's manifests) and ``filesPerBatch``. Files are emitted oldest first.
    """

    @classmethod
    def name(cls) -> str:
        return "arrivals"

    def schema(self) -> StructType:
        return from_arrow_schema(LISTING_SCHEMA)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        folder, layouts, manifests = (
            self.options[name] for name in ("folder", "layouts", "manifests")
        )
        return _ArrivalReader(
            folder, layouts.split(","), manifests, int(self.options["filesPerBatch"])
        )


class _ArrivalReader(DataSourceStreamReader):
    def __init__(
        self, folder: str, layouts: list[str], manifests: str, files_per_batch: int
    ):
        self.folder = folder
        self.layouts = layouts
        self.manifests = manifests
        self.files_per_batch = files_per_batch
        self._last = 0
        self._taken: set[str] = set()
        self._waiting: deque[dict] = deque()

    def initialOffset(self) -> dict:
        return {"manifest": 0}

    def latestOffset(self) -> dict:
        fs, manifest_dir = task_file_system(self.manifests)
        while fs.get_file_info(f"{manifest_dir}/{self._last + 1}").is_file:
            self._advance(self._manifest(self._last + 1))
        self._waiting = self._waiting or deque(self._new_files())
        if batch := [
            self._waiting.popleft()
            for _ in range(min(self.files_per_batch, len(self._waiting)))
        ]:
            fs.create_dir(manifest_dir)
            write_atomically(
                fs, f"{manifest_dir}/{self._last + 1}", json.dumps(batch).encode()
            )
            self._advance(batch)
        return {"manifest": self._last}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return list(
            map(InputPartition, range(start["manifest"] + 1, end["manifest"] + 1))
        )

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pylist(
            self._manifest(partition.value), LISTING_SCHEMA
        )

    def _advance(self, manifest: list[dict]) -> None:
        self._last += 1
        self._taken.update(file["name"] for file in manifest)

    def _manifest(self, manifest_id: int) -> list[dict]:
        fs, manifest_dir = task_file_system(self.manifests)
        with fs.open_input_file(f"{manifest_dir}/{manifest_id}") as stream:
            return json.loads(stream.read())

    def _new_files(self) -> list[dict]:
        fs, root = task_file_system(self.folder)
        listing = (
            {
                "name": entry.path[len(root) + 1 :],
                "length": entry.size,
                "modificationTime": entry.mtime_ns // 1000,
            }
            for layout in self.layouts
            for entry in fs.get_file_info(
                FileSelector(f"{root}/{layout}", allow_not_found=True, recursive=True)
            )
            if entry.is_file and entry.size
        )
        new_files = (
            file
            for file in listing
            if file["name"] not in self._taken
            and not re.search(IGNORED_FILES_PATTERN, file["name"])
        )
        return sorted(
            new_files, key=lambda file: (file["modificationTime"], file["name"])
        )
