"""Tests that staged tables remain readable after successful, failed and interrupted writes."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from censario.sources import staging
from censario.sources.schemas import SchemaError
from censario.sources.staging import MissingTableError, StagingArea
from tests.support import assert_rows, make_df, collect_sorted_rows

SCHEMA = "k int, v string"


def test_partitioned_table_preserves_column_order_types_and_nulls(spark, staged):
    df = make_df(
        spark,
        "part string, year bigint, v double",
        [("01", 1970, None), (None, 2022, 1.5)],
    )
    stored_df = staged.stage("t", df, ["part", "year"])
    assert stored_df.dtypes == df.dtypes
    assert_rows(stored_df, df)


def test_empty_partitioned_table_can_be_read(spark, staged):
    assert (
        collect_sorted_rows(staged.stage("t", make_df(spark, SCHEMA, []), ["k"])) == []
    )


def test_reading_uncommitted_table_raises(staged):
    with pytest.raises(MissingTableError):
        staged.read("t")


def test_readers_ignore_failed_and_uncommitted_writes(spark, staged):
    table = staged.table("t")
    table.replace(make_df(spark, SCHEMA, [(1, "a")]))
    with pytest.raises(PySparkException, match="stopped"):
        table.upsert(
            spark.range(3).selectExpr(
                "int(id) AS k", "if(id = 2, raise_error('stopped'), 'b') AS v"
            ),
            ["k"],
        )
    # Simulate a killed writer, which leaves data files but no commit record.
    make_df(spark, SCHEMA, [(9, "z")]).write.parquet(f"{table.folder}/load=7")
    assert collect_sorted_rows(table.read()) == [(1, "a")]
    table.append(make_df(spark, SCHEMA, [(2, "b")]))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]


def test_table_can_be_overwritten_from_its_own_snapshot(spark, staged):
    snapshot_df = staged.stage("t", make_df(spark, SCHEMA, [(1, "a")]))
    assert collect_sorted_rows(
        staged.stage("t", snapshot_df.selectExpr("k + 1 AS k", "v"))
    ) == [(2, "a")]
    assert collect_sorted_rows(snapshot_df) == [(1, "a")]


@pytest.mark.parametrize("max_upserts", [2, 32])
def test_upsert_replaces_all_rows_for_key(spark, staged, monkeypatch, max_upserts):
    monkeypatch.setattr(staging, "MAX_UPSERTS", max_upserts)
    table = staged.table("t")
    schema = f"{SCHEMA}, gone boolean"
    batches = [
        [
            (1, "a", False),
            (1, "b", False),
            (2, "c", False),
            (None, "d", False),
            (3, "e", False),
            (4, "x", True),
        ],
        [(1, "f", False), (2, None, True), (None, "g", False)],
        [(2, "h", False), (2, "i", False), (3, None, True)],
        [(1, None, True)],
    ]
    for batch_id, batch in enumerate(batches):
        table.upsert(
            make_df(spark, schema, batch),
            ["k"],
            deleted="gone",
            notes={"last": batch_id},
        )
    table.append(make_df(spark, SCHEMA, [(1, "j")]))
    assert collect_sorted_rows(table.read()) == [
        (None, "g"),
        (1, "j"),
        (2, "h"),
        (2, "i"),
    ]
    assert table.notes() == {"last": 3}


def test_append_rejects_schema_mismatch(spark, staged):
    table = staged.table("t")
    table.replace(make_df(spark, SCHEMA, [(1, "a")]))
    with pytest.raises(
        SchemaError,
        match="k is bigint, expected int; column v is missing.*w is not in the table",
    ):
        table.append(make_df(spark, "k bigint, w string", [(2, "b")]))


def test_csv_export_is_an_exact_round_trip(spark, staged):
    texts = [
        None,
        "",
        " ",
        "RUA A, ",
        '"A"; B',
        "two\r\nlines\n",
        "0123",
        "Ação",
        "NA",
        "back\\",
        "#1",
    ]
    states = ["São Tomé", "SAO TOME", None, "", "a/b=c"]
    rows = [(n, states[n % 5], text, n / 3) for n, text in enumerate(texts)]
    df = make_df(spark, "n int, uf string, t string, x double", rows)
    assert collect_sorted_rows(
        staged.export_by("t", df, "state", "uf")
    ) == collect_sorted_rows(df)
    (folder,) = staged.table("t").paths()
    assert (
        next(Path(folder, "state=SAOTOME").glob("*.csv"))
        .read_text("utf-8")
        .startswith("n,uf,t,x\n")
    )


def test_staging_area_defaults_to_checkpoint_dir(spark):
    assert StagingArea(spark).folder.startswith(spark.sparkContext.getCheckpointDir())
