"""Accuracy tests for fitted models and approximate algorithms."""

from collections import defaultdict

import numpy as np
import pytest

from censario.ages.bands import BANDS, SEXES
from censario.jobs.models import load_model
from censario.operators.regression import fit_linear
from censario.plans import ages, census, schools
from censario.plans.ages_sql import TOP_CODE_AGES
from censario.plans.schools_sql import CLEAN_ADDRESS
from censario.schools.geocoding import estimate_distinct_addresses
from censario.schools.imputation import build_device_dataset
from censario.sources.tables import read_table
from tests import brute_force
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_rows,
    make_df,
    read_source,
    collect_sorted_rows,
    run_sql,
    write_sources,
)

CELLS = [(sex, band) for sex in SEXES for band in BANDS]


@pytest.fixture
def large_dir(data_root):
    return f"{data_root}/sf0.1"


def _read_age_counts(folder, year, by_sex=True):
    """Return each municipality's count vector by (sex, age band) or by age band only, clipping negatives to zero."""
    cell_indices = {
        cell: index for index, cell in enumerate(CELLS if by_sex else BANDS)
    }
    counts = defaultdict(lambda: np.zeros(len(cell_indices)))
    for code, _, sex, band, population in collect_sorted_rows(
        run_sql(folder, f"FROM ({TOP_CODE_AGES}) WHERE ano = {year}")
    ):
        if (cell := (sex, band) if by_sex else band) in cell_indices:
            counts[code][cell_indices[cell]] += population
    return defaultdict(
        counts.default_factory,
        {code: np.maximum(vector, 0) for code, vector in counts.items()},
    )


def _shares(counts):
    return {
        code: vector / vector.sum() for code, vector in counts.items() if vector.any()
    }


def test_raked_estimates_fit_both_margins(spark, any_dir, staged):
    latest_census = read_source(any_dir, "census_latest")
    totals = {
        row["ut_co"]: row["total2022"]
        for row in latest_census
        if row["ut_level"] == "MU"
    }
    totals = {code: total for code, total in totals.items() if (total or 0) > 0}
    codes_by_region = defaultdict(list)
    seeds = _read_age_counts(any_dir, 2010)
    counts = _read_age_counts(any_dir, 2022)
    for row in read_source(any_dir, "territory"):
        if row["munic_co"] in totals:
            codes_by_region[row["meso_co"]].append(row["munic_co"])
    estimates = {
        row[:4]: row[4]
        for row in collect_sorted_rows(
            ages.rake_age_estimates(spark, any_dir, staged.folder)
        )
    }
    for region, codes in codes_by_region.items():
        region_counts = sum(counts[code] for code in codes)
        row_totals = np.array([totals[code] for code in codes])
        if region_counts.any():
            fitted = np.array(
                [
                    [estimates.pop((code, *cell, region)) for cell in CELLS]
                    for code in codes
                ]
            )
            assert fitted.sum(axis=1) == pytest.approx(row_totals, rel=1e-8)
            assert fitted.sum(axis=0) == pytest.approx(
                region_counts / region_counts.sum() * row_totals.sum(), rel=1e-8
            )
            assert (
                np.linalg.matrix_rank(
                    fitted / [seeds[code] + 1 for code in codes], rtol=1e-10
                )
                == 1
            )
    assert not estimates
    residuals = dict(collect_sorted_rows(staged.read("raking_gap")))
    assert len(residuals) == 2
    assert max(residuals.values()) < 1e-8


@pytest.mark.parametrize("tables", ["large_dir", "odd_dir"])
def test_similar_pyramids_meet_recall_threshold(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = collect_sorted_rows(ages.similar_pyramids(spark, folder))
    assert (
        brute_force.neighbour_recall(_shares(_read_age_counts(folder, 2022)), rows, 5)
        >= 0.95
    )


def test_age_clusters_explain_most_variance(spark, large_dir, staged):
    counts = _read_age_counts(large_dir, 2022, by_sex=False)
    shares = _shares(counts)
    rows = collect_sorted_rows(
        ages.cluster_age_profiles(spark, large_dir, staged.folder)
    )
    codes, populations, clusters, distances = map(np.array, zip(*rows, strict=True))
    assert list(codes) == sorted(shares)
    assert list(populations) == [counts[code].sum() for code in codes]
    profiles = np.array([shares[code] for code in codes])
    centroids = np.array(
        [profiles[clusters == cluster_id].mean(axis=0) for cluster_id in range(1, 6)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(codes)), clusters - 1], abs=1e-12
    )
    assert (centroid_distances.argmin(axis=1) == clusters - 1).mean() >= 0.99
    assert (distances**2).sum() <= 0.25 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    expected_centroids = [
        (i + 1, band, centroids[i, j]) for i in range(5) for j, band in enumerate(BANDS)
    ]
    assert_rows(staged.read("age_type_profiles"), expected_centroids)


def _error_ratio(actual, predicted, is_test, is_training):
    baseline = np.median(actual[is_training])
    return (
        np.abs(predicted - actual)[is_test].mean()
        / np.abs(baseline - actual)[is_test].mean()
    )


def test_growth_model_beats_median_baseline_on_held_out_municipalities(
    spark, large_dir, staged
):
    result_pdf = census.predict_municipal_growth(
        spark, large_dir, staged.folder
    ).toPandas()
    assert np.isfinite(result_pdf.predicted_rate).all()
    mae_ratio = _error_ratio(
        result_pdf.actual_rate,
        result_pdf.predicted_rate,
        result_pdf.held_out,
        ~result_pdf.held_out,
    )
    assert mae_ratio <= 0.7
    metrics = staged.read("growth_model_error").first()
    assert metrics.n_test == result_pdf.held_out.sum()
    assert metrics.model_error / metrics.baseline_error == pytest.approx(
        mae_ratio, rel=0.01
    )


def test_device_model_beats_median_baseline_and_can_be_reloaded(
    spark, large_dir, staged
):
    result_df = schools.impute_device_counts(spark, large_dir, staged.folder)
    result_pdf = result_df.toPandas()
    assert ((result_pdf.predicted >= 0) & np.isfinite(result_pdf.predicted)).all()
    assert ((result_pdf.usage_kind == "impute") == result_pdf.reported.isna()).all()
    assert (
        _error_ratio(
            result_pdf.reported,
            result_pdf.predicted,
            result_pdf.usage_kind == "test",
            result_pdf.usage_kind == "train",
        )
        <= 0.6
    )
    rescored_df = load_model(staged, "device_model").transform(
        build_device_dataset(read_table(spark, large_dir, "schools"))
    )
    assert_rows(
        rescored_df.select("co_entidade", "predicted"),
        result_df.select("co_entidade", "predicted"),
    )


def test_held_out_labels_do_not_leak_into_training(spark, odd_dir, tmp_path):
    tables = make_edge_case_tables(seed=1)
    for row in tables["census_latest"]:
        if row["ut_co"] % 5 == 0 and (row["total2022"] or 0) > 0:
            row["total2022"] *= 7
    for row in tables["schools"]:
        if row["co_entidade"] % 5 == 0 and row["qt_desktop_aluno"] in (0, 1, 2, 9):
            row["qt_desktop_aluno"] = 500
    modified_dir = write_sources(tmp_path, **tables)
    for query in (census.predict_municipal_growth, schools.impute_device_counts):
        before, after = (
            collect_sorted_rows(query(spark, folder))
            for folder in (odd_dir, modified_dir)
        )
        assert before != after
        assert np.isfinite([row[-1] for row in before]).all()
        assert [row[-1] for row in before] == pytest.approx(
            [row[-1] for row in after], rel=1e-9
        )


@pytest.mark.parametrize(
    ("training", "expected"),
    [([], 0), ([(1.0, 4.0)], 4), ([(None, 2.0), (None, 4.0)], 3)],
)
def test_model_predicts_constant_for_degenerate_training_data(
    spark, training, expected
):
    model = fit_linear(
        make_df(spark, "x double, y double", training), {"x": "x"}, "y", "score"
    )
    scored_df = model.transform(make_df(spark, "x double", [(5.0,), (None,)]))
    assert [row.predicted for row in scored_df.collect()] == pytest.approx(
        [expected] * 2
    )


def test_distinct_address_estimate_is_exact_at_low_cardinality(spark, any_dir):
    exact_count_sql = f"""
        SELECT coalesce(co_uf, 0), coalesce(nu_ano_censo, 0), count(*),
            count(DISTINCT ({CLEAN_ADDRESS}, no_municipio, no_uf, co_cep))
        FROM schools WHERE tp_situacao_funcionamento = 1 AND ds_endereco IS NOT NULL GROUP BY CUBE (co_uf, nu_ano_censo)
    """
    assert_rows(
        schools.approx_distinct_addresses(spark, any_dir),
        run_sql(any_dir, exact_count_sql),
    )


def test_distinct_address_estimate_is_accurate_at_high_cardinality_and_ignores_duplicates(
    spark,
):
    unique_df = spark.range(200_000).selectExpr(
        "id % 2 + 1 AS co_uf",
        "2021 AS nu_ano_censo",
        "1 AS tp_situacao_funcionamento",
        *(
            f"string(id) AS {column}"
            for column in (
                "ds_endereco",
                "nu_endereco",
                "no_municipio",
                "no_uf",
                "co_cep",
            )
        ),
    )
    duplicated_df = unique_df.union(unique_df.where("id < 70000")).repartition(3)
    estimates, estimates_with_duplicates = (
        [row[3] for row in collect_sorted_rows(estimate_distinct_addresses(df))]
        for df in (unique_df, duplicated_df)
    )
    assert estimates == estimates_with_duplicates
    assert estimates == pytest.approx([200_000] * 2 + [100_000] * 4, rel=0.03)
