"""Stage deliveries that cover the whole country in a single file as source tables for downstream jobs."""

import logging
import posixpath
import re
from collections.abc import Callable
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from censario.functions.geometry import make_envelope
from censario.functions.sql import exprs, listed, literal
from censario.jobs.delivered_maps import LAYER_TABLES
from censario.schools.register import RECORD_KEY
from censario.sources import geopackages, school_returns
from censario.sources.arrivals import IGNORED_FILES_PATTERN
from censario.sources.folders import FileSystem
from censario.sources.staging import StagingArea
from censario.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

_FILE_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "length": pa.int64(), "hidden": pa.bool_()}
)
# Large enough for a header that lists every school census column.
_HEADER_BYTES = 64 * 1024


class DeliveryError(ValueError):
    """Raised when a national delivery is unusable."""


def stage_national_schools(delivery_path: str, staged: StagingArea) -> DataFrame:
    """Stage ``schools``, partitioned by year, from a school census file or folder, and return the staged table.

    Every file is split across tasks, including hidden files that Spark would skip. Spaces and line breaks in string
    values are preserved, and records are not deduplicated.
    """
    files = _list_delivery_files(
        staged.spark, delivery_path, school_returns.LAYOUT, _has_school_census_header
    )
    records = school_returns.read_returns(
        files, SCHEMAS["schools"], keep_spaces=True, max_whole_file_bytes=0
    )
    return staged.stage(
        "schools", records.drop("file_path", "line_no"), ["nu_ano_censo"]
    )


def count_records(schools: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct record as ``n_records``.

    Key and string columns are retained; the rest are concatenated into ``other_values``, separated by ``;``.
    """
    string_columns = [
        name for name, data_type in schools.dtypes if data_type == "string"
    ]
    cast_exprs = listed(
        f"string({name})"
        for name in schools.columns
        if name not in (*RECORD_KEY, *string_columns)
    )
    records = schools.selectExpr(
        *RECORD_KEY,
        *string_columns,
        f"array_join(array({cast_exprs}), ';', '') AS other_values",
    )
    record_counts = records.groupBy(*records.columns).agg(
        *exprs("count(*) AS n_records")
    )
    return record_counts.select(
        *RECORD_KEY, "n_records", *string_columns, "other_values"
    )


def stage_national_layers(delivery_path: str, staged: StagingArea) -> DataFrame:
    """Stage the three map tables from a single GeoPackage and return the union of the staged features.

    Raises :class:`DeliveryError` without modifying any table if the file is corrupt or missing a layer. Features with
    unreadable geometry are kept with a null geometry and recorded in ``bad_geometries``.
    """
    files = _list_delivery_files(
        staged.spark, delivery_path, geopackages.LAYOUT, _has_sqlite_header
    )
    if (file_count := files.count()) != 1:
        raise DeliveryError(
            f"{delivery_path} should be one GeoPackage, and holds {file_count} files that have any bytes"
        )
    features = geopackages.read_layers(files, max_whole_file_bytes=0)
    if (
        file_error := features.filter("fid IS NULL")
        .selectExpr("min(concat_ws(' ', problem, layer))")
        .first()[0]
    ):
        raise DeliveryError(f"{delivery_path}: {file_error}")
    tables = {
        "bad_geometries": features.filter("problem IS NOT NULL").select(
            "layer", "fid", "problem"
        )
    }
    for layer, attribute in geopackages.LAYERS.items():
        columns = (
            "fid",
            attribute,
            "wkb",
            "srid",
            f"if(xmin IS NULL, NULL, {make_envelope()}) AS bbox",
        )
        tables[LAYER_TABLES[layer]] = features.filter(
            f"layer = {literal(layer)}"
        ).selectExpr(*columns)
    staged.write_all(tables)
    if not staged.read("bad_geometries").isEmpty():
        log.warning(
            "some geometries of %s cannot be read; see %s",
            delivery_path,
            staged.path("bad_geometries"),
        )
    layers = (
        staged.read(table).selectExpr(f"{literal(layer)} AS layer", "*")
        for layer, table in LAYER_TABLES.items()
    )
    all_layers = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), layers
    )
    return all_layers.select(
        "layer", "fid", *geopackages.LAYERS.values(), "wkb", "bbox.*"
    )


def _has_school_census_header(start: bytes) -> bool:
    header = start.partition(b"\n")[0].lower()
    return all(name.encode() in header for name in RECORD_KEY)


def _has_sqlite_header(start: bytes) -> bool:
    return start.startswith(b"SQLite format 3")


def _list_delivery_files(
    spark: SparkSession,
    delivery_path: str,
    layout: str,
    has_valid_header: Callable[[bytes], bool],
) -> DataFrame:
    """List a delivery's non-empty files without loading their content, which tasks later read in splits.

    A leading dot or underscore can indicate either late-arriving data or OS metadata, so such a file is included
    only if its first bytes pass ``has_valid_header``.
    """
    fs, files = FileSystem(spark, delivery_path), []
    root = fs.qualified(delivery_path)
    for path, length in fs.files_at(delivery_path):
        relative_path = path.removeprefix(root) or posixpath.basename(path)
        if not length or re.search(IGNORED_FILES_PATTERN, relative_path):
            continue
        if re.search(r"(^|/)(\.|_[^/=]*(/|$))", relative_path) and not has_valid_header(
            fs.read_start(path, _HEADER_BYTES)
        ):
            log.warning(
                "%s is left out: it does not start like a file of the layout %s",
                path,
                layout,
            )
            continue
        files.append(
            {
                "path": path,
                "length": length,
                "hidden": posixpath.basename(path).startswith((".", "_")),
            }
        )
    listing = spark.createDataFrame(pa.Table.from_pylist(files, _FILE_LISTING_SCHEMA))
    return listing.selectExpr(
        "path AS file_path",
        f"{literal(layout)} AS layout",
        "*",
        "binary(NULL) AS content",
    )
