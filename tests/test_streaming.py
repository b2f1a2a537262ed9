"""Tests for stream restarts and batch replay. Final results are also checked against reference SQL elsewhere."""

import os
import shutil
from collections import defaultdict
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from censario.plans import streams, streams_sql
from censario.session import clone_session_for_streaming
from censario.sources.staging import StagedTable, run_concurrently
from censario.sources.tables import read_table
from censario.streaming import ages, revisions, schools
from censario.streaming.running import backfill, catch_up, create_batch_writer
from tests import plain_readers as plain
from tests.support import assert_matches_sql, assert_rows

JOBS = {
    ages.AGE_STRUCTURE_TABLE: (
        ages.follow_age_counts,
        ["age_counts", "territory"],
        streams_sql.STREAM_AGE_STRUCTURE,
    ),
    revisions.LATEST_COUNTS: (
        revisions.follow_latest_counts,
        ["count_revisions"],
        streams_sql.STREAM_LATEST_COUNTS,
    ),
    revisions.WEEKLY_ACTIVITY: (
        revisions.follow_revision_activity,
        ["count_revisions"],
        streams_sql.STREAM_REVISION_ACTIVITY,
    ),
    schools.GEOCODED: (
        schools.follow_school_records,
        ["schools", "gazetteer"],
        streams_sql.STREAM_SCHOOL_GEOCODING,
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_batch_replay_after_crash_before_checkpoint_is_idempotent(
    spark, odd_dir, staged, tmp_path, monkeypatch, settings, name
):
    settings({"spark.sql.shuffle.partitions": "2"})
    job, tables, sql = JOBS[name]
    input_df, *static_dfs = (read_table(spark, odd_dir, table) for table in tables)
    input_df.repartition(2).write.parquet(str(tmp_path / "in"))
    reader = clone_session_for_streaming(spark).readStream.schema(input_df.schema)
    stream_df = reader.option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
    create_writer = partial(job, stream_df, *static_dfs, staged)
    original_finish = StagedTable._finish

    def crash_after_commit(table, *args):
        original_finish(table, *args)
        if table.folder == staged.path(name):
            raise OSError("power cut")

    with monkeypatch.context() as patched:
        patched.setattr(StagedTable, "_finish", crash_after_commit)
        with pytest.raises(StreamingQueryException, match="power cut"):
            catch_up(create_writer())
    catch_up(create_writer())
    assert_matches_sql(staged.read(name), odd_dir, sql)
    if name == schools.GEOCODED:
        unresolved_df = staged.read(name).filter("lat IS NULL").drop("lat", "lon")
        assert_rows(
            staged.read(schools.UNRESOLVED).select(unresolved_df.columns), unresolved_df
        )


def test_newer_extracts_replace_older_ones(spark, any_dir, staged):
    lines = list(plain.read_age_lines(any_dir))
    rows_by_key = defaultdict(list)
    keyed_lines = [line for line in lines if None not in (line.munic_co, line.ano)]
    for line in keyed_lines:
        rows = rows_by_key[line.file["layout"], line.munic_co, line.ano]
        rows[:] = [*rows, line] if rows and rows[0].file is line.file else [line]
    expected = [
        (
            *key,
            rows[0].file["file_path"],
            len(rows),
            sum(row.pop or 0 for row in rows if row.grid != "Total"),
        )
        for key, rows in rows_by_key.items()
    ]
    assert_rows(streams.stream_extract_ingest(spark, any_dir, staged.folder), expected)
    assert staged.read("live_extract_rows_without_key").count() == len(lines) - len(
        keyed_lines
    )


@pytest.mark.parametrize("files", [1, 3, 7])
def test_backfill_processes_each_row_exactly_once_across_batches(
    spark, staged, tmp_path, files
):
    path, batches = str(tmp_path / "numbers"), []
    spark.range(100, numPartitions=files).write.parquet(path)
    os.utime(max((tmp_path / "numbers").glob("part-*")), (0, 0))

    def create_writer(stream_df):
        return create_batch_writer(
            stream_df,
            staged,
            "x",
            lambda df, _: batches.append([row.id for row in df.collect()]),
        )

    for _ in range(2):
        backfill(spark.read.parquet(path), path, staged, create_writer)
    assert len(batches) == 3
    assert sorted(row_id for batch in batches for row_id in batch) == list(range(100))


def test_processes_all_files_added_between_runs(spark, odd_dir, tmp_path):
    def check_incremental_runs(query_name, table_name):
        folder = tmp_path / query_name
        source_dir = (
            shutil.copytree(
                odd_dir, folder, ignore=shutil.ignore_patterns(f"{table_name}.*")
            )
            / f"{table_name}.parquet"
        )
        source_dir.mkdir()
        table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        for parts in ([0], [1], [2, 3]):
            for part in parts:
                pq.write_table(table[part::4], source_dir / f"part {part}.parquet")
            result_df = getattr(streams, query_name)(
                spark, str(folder), str(folder / "out"), partitions=2
            )
            assert_matches_sql(
                result_df, str(folder), getattr(streams_sql, query_name.upper())
            )

    source_by_query = {
        "stream_age_structure": "age_counts",
        "stream_latest_counts": "count_revisions",
        "stream_revision_activity": "count_revisions",
        "stream_school_geocoding": "schools",
    }
    run_concurrently(
        spark,
        [partial(check_incremental_runs, *pair) for pair in source_by_query.items()],
    )


def test_single_region_read_and_compaction_touch_only_its_bucket(spark, staged):
    table = staged.table("tallies", ["meso_co"], buckets=16)
    initial_df = spark.range(200).selectExpr("id AS meso_co", "0 AS pop")
    update_df = initial_df.filter("meso_co = 7").selectExpr("meso_co", "1 AS pop")
    table.replace(initial_df)
    table.upsert(update_df, ["meso_co"])
    assert (
        len({path.split("/")[-2] for path in table.read_for(update_df).inputFiles()})
        == 1
    )
    assert (
        table.read_for(update_df).filter("meso_co = 7").collect() == update_df.collect()
    )
    assert table.read_for(update_df.limit(0)).collect() == []
    for _ in range(2):
        table.compact()
        assert sorted(path.split("/")[-2] for path in table.paths()) == [
            "load=1"
        ] * 15 + ["load=3"]
        assert_rows(
            staged.read("tallies"), [(code, int(code == 7)) for code in range(200)]
        )
