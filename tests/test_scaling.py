"""Tests for query plan properties that affect scalability on a cluster."""

import re

import pytest

from censario.operators.joins import join_null_safe, with_group_aggregates
from censario.operators.ordering import number_rows
from censario.plans import ages, census, maps, report, schools
from censario.schools.geocoding import ADDRESS_KEY, geocode

LAZY_QUERIES = [
    census.region_rollup,
    census.absolute_change,
    report.population_table,
    report.participation_table,
    report.headline_figures,
    ages.age_pyramid,
    ages.cohort_net_migration,
    ages.cohort_projection,
    schools.geocode_addresses,
    schools.geocode_fuzzy,
    maps.features_in_extent,
    maps.grid_population_by_municipality,
    maps.trunk_corridor_density,
]


def _capture_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def _largest_task_share(df):
    partition_sizes = [
        row["count"]
        for row in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def hot_rows(spark, settings):
    """Return a DataFrame with a third of its rows on one key, lowering size thresholds so Spark treats it as large."""
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )
    return spark.range(90_000, numPartitions=16).selectExpr(
        "xxhash64(id) AS id", "if(id % 3 = 0, 0, id % 5000) AS k"
    )


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda query: query.__name__)
def test_plans_use_only_equi_joins_and_no_python_udfs(spark, data_dir, capsys, query):
    assert not re.search(
        "CartesianProduct|NestedLoop|BatchEvalPython",
        _capture_plan(query(spark, data_dir), capsys),
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir, capsys):
    plan = _capture_plan(schools.geocode_addresses(spark, data_dir), capsys)
    assert "EqualTo(nu_ano_censo,2021)" in plan
    assert "EqualTo(country,Brazil)" in plan
    assert "qt_mat_bas" not in plan


def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, capsys):
    assert re.search(
        r"row_number\(\), 2, Partial",
        _capture_plan(report.share_of_parent(spark, data_dir), capsys),
    )


def test_group_aggregates_spread_skewed_key_across_partitions(hot_rows):
    assert (
        _largest_task_share(
            with_group_aggregates(hot_rows, ["k"], ["count(*) AS n"], "id").filter(
                "n > 0"
            )
        )
        < 0.1
    )


def test_row_numbering_spreads_skewed_key_across_partitions(hot_rows):
    assert (
        _largest_task_share(number_rows(hot_rows, ["k"], ["id"], "n").filter("n > 0"))
        < 0.15
    )


def test_geocode_spreads_skewed_address_across_partitions(hot_rows, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    address_exprs = [f"string(k) AS {column}" for column in ADDRESS_KEY]
    places_df = hot_rows.selectExpr(
        "id AS place_id", *address_exprs, "0D AS lat", "0D AS lon"
    )
    geocoded_df = geocode(
        hot_rows.selectExpr("id AS co_entidade", *address_exprs), places_df
    ).filter("place_id IS NOT NULL")
    assert geocoded_df.count() == 90_000
    assert _largest_task_share(geocoded_df) < 0.1


def test_skew_join_applies_when_other_side_is_grouped_by_join_key(hot_rows, capsys):
    joined_df = join_null_safe(
        hot_rows.selectExpr("k", "sha2(string(id), 256)"),
        hot_rows.groupBy("k").count(),
        ["k"],
    )
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in _capture_plan(joined_df, capsys)
