"""Tests for micro-batch processing cost and streaming file discovery."""

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from censario.plans.streams_sql import STREAM_AGE_STRUCTURE
from censario.schools.geocoding import (
    geocode,
    get_school_addresses,
    select_valid_places,
)
from censario.session import clone_session_for_streaming
from censario.sources.arrivals import ArrivalSource
from censario.sources.landing import Landing
from censario.sources.staging import StagedTable
from censario.sources.tables import read_table, read_tables
from censario.streaming import ages, schools
from censario.streaming.running import catch_up
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_sorted_rows,
    write_sources,
)

TOWNS_PER_BATCH = 4
AGE_LABELS = ("0 a 4 anos", "85 a 89 anos", "Idade ignorada", "odd label")


def make_batch_counts(batch_id):
    """Build age counts for new municipalities in region 1, plus increments to one age label of the capital (999)."""
    municipality_codes = range(
        1 + batch_id * TOWNS_PER_BATCH, 1 + (batch_id + 1) * TOWNS_PER_BATCH
    )
    rows = [
        (code, label, code % 7 + len(label))
        for code in municipality_codes
        for label in AGE_LABELS
    ]
    rows += [(999, AGE_LABELS[batch_id % 4], batch_id + 1)] * 8
    return [
        {"munic_co": code, "ano": 2010, "sex": "Homens", "grid": label, "pop": str(pop)}
        for code, label, pop in rows
    ]


def test_micro_batch_cost_stays_constant_as_state_grows(
    spark, staged, tmp_path, monkeypatch
):
    batches = [make_batch_counts(batch_id) for batch_id in range(50)]
    territory = [{"munic_co": code, "meso_co": 1} for code in range(1, 1000)]
    folder = write_sources(
        tmp_path / "data", territory=territory, age_counts=sum(batches, [])
    )
    (tmp_path / "in").mkdir()
    for batch_id, rows in enumerate(batches):
        table = pa.Table.from_pylist(
            rows, pq.read_schema(f"{folder}/age_counts.parquet")
        )
        pq.write_table(table, tmp_path / "in" / f"{batch_id}.parquet")
    read_row_counts = []
    original_read = StagedTable._read

    def counting_read(table, *args):
        df = original_read(table, *args)
        read_row_counts.append(df.count())
        return df

    reader = clone_session_for_streaming(spark, 1).readStream.schema(
        read_table(spark, folder, "age_counts").schema
    )
    stream_df = reader.option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
    with monkeypatch.context() as patched:
        patched.setattr(StagedTable, "_read", counting_read)
        writer = ages.follow_age_counts(
            stream_df, read_table(spark, folder, "territory"), staged
        )
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()

    batch_metrics = [
        (progress.numInputRows, *(op.numRowsUpdated for op in progress.stateOperators))
        for progress in query.recentProgress
    ]
    assert batch_metrics == [(len(batches[0]), 1, TOWNS_PER_BATCH + 1)] * 50
    assert [op.numRowsTotal for op in query.recentProgress[-1].stateOperators] == [
        1,
        50 * TOWNS_PER_BATCH + 1,
    ]
    # The staged table is read only for compaction and has one row per age band.
    assert read_row_counts == [3]
    assert_matches_sql(
        staged.read(ages.AGE_STRUCTURE_TABLE), folder, STREAM_AGE_STRUCTURE
    )


def test_writes_one_file_per_bucket_without_aqe(spark, staged, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    table = staged.table("counts", ["id"], buckets=4)
    table.replace(spark.range(1_000, numPartitions=8))
    assert len(table.read().inputFiles()) == 4


def test_single_municipality_lookup_prunes_address_index_buckets(
    spark, data_dir, staged
):
    schools_df, gazetteer_df = read_tables(spark, data_dir, "schools", "gazetteer")
    index = schools.build_address_index(gazetteer_df, staged, rows_per_bucket=60)
    addresses_df = get_school_addresses(schools_df)
    municipalities_df = (
        addresses_df.groupBy("no_uf", "no_municipio")
        .count()
        .filter("count > 3")
        .orderBy("count", "no_municipio")
    )
    batch_df = addresses_df.join(
        municipalities_df.limit(1), ["no_uf", "no_municipio"], "left_semi"
    )
    pruned_df = index.read_for(batch_df)
    assert (
        0 < pruned_df.count() < index.read().count() / 5
        and len(pruned_df.inputFiles()) == 1
    )
    assert_rows(
        geocode(batch_df, pruned_df),
        geocode(batch_df, select_valid_places(gazetteer_df)),
    )
    assert schools.build_address_index(gazetteer_df, staged).paths() == index.paths()


def write_landing_extract(folder, name, day, pop):
    """Write an extract with one valid row and one missing its key, with an mtime `day` days after the Unix epoch."""
    temp_path = folder.parent / "draft"
    path = folder / "age_history" / name
    temp_path.write_text(
        f"\n\n\n\n700001,A,0 a 4 anos,2010,Homens,{pop}\n,A,0 a 4 anos,2010,Homens,1\n"
    )
    os.utime(temp_path, (day * 86_400, day * 86_400))
    path.parent.mkdir(parents=True, exist_ok=True)
    shutil.move(temp_path, path)


def test_files_with_unusual_names_are_ingested_exactly_once_across_restarts(
    spark, staged, tmp_path, monkeypatch
):
    folder = tmp_path / "landing"
    original_finish = StagedTable._finish

    def run_stream():
        catch_up(
            ages.stream_age_extracts(
                Landing.at(spark, str(folder)), staged, partitions=2, files_per_batch=2
            )
        )

    def crash_after_commit(table, *args):
        original_finish(table, *args)
        raise OSError("power cut")

    write_landing_extract(folder, "first.csv", day=2, pop=10)
    run_stream()
    write_landing_extract(folder, "_late.csv", day=4, pop=40)
    write_landing_extract(folder, ".old/a 100%.csv", day=1, pop=5)
    write_landing_extract(folder, "unfinished.csv._COPYING_", day=9, pop=90)
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patched.setattr(StagedTable, "_finish", crash_after_commit)
        run_stream()
    write_landing_extract(folder, "last.csv", day=3, pop=30)
    run_stream()
    assert collect_sorted_rows(
        staged.read(ages.EXTRACT_ROWS_TABLE).select("file_path", "pop")
    ) == [("age_history/_late.csv", 40)]
    loaded_files = collect_sorted_rows(
        staged.read("live_extract_rows_without_key").selectExpr("substr(file_path, 13)")
    )
    assert loaded_files == [
        (".old/a 100%.csv",),
        ("_late.csv",),
        ("first.csv",),
        ("last.csv",),
    ]


def test_offsets_map_to_same_files_across_restarts(tmp_path):
    options = {
        "folder": f"file:{tmp_path}/in",
        "layouts": "age_history,absent",
        "manifests": f"file:{tmp_path}/seen",
    }

    def create_reader():
        return ArrivalSource(options | {"filesPerBatch": "2"}).streamReader(None)

    def read_file_names(start, end):
        partitions = reader.partitions({"manifest": start}, {"manifest": end})
        return [
            name[12:]
            for partition in partitions
            for batch in reader.read(partition)
            for name in batch["name"].to_pylist()
        ]

    reader = create_reader()
    assert reader.latestOffset() == reader.initialOffset()
    for day, name in enumerate(["c", "b", "a", "_SUCCESS", "_temporary/0/part"]):
        write_landing_extract(tmp_path / "in", name, day, 1)
    (tmp_path / "in" / "age_history" / "growing").touch()
    assert reader.latestOffset() == {"manifest": 1}
    reader = create_reader()
    assert [reader.latestOffset() for _ in range(2)] == [{"manifest": 2}] * 2
    write_landing_extract(tmp_path / "in", "growing", 0, 1)
    write_landing_extract(tmp_path / "in", "a", 7, 2)
    assert reader.latestOffset() == {"manifest": 3}
    assert (read_file_names(0, 1), read_file_names(1, 3)) == (
        ["c", "b"],
        ["a", "growing"],
    )
