"""Test that the report reproduces the published tables of a real region from its census counts."""

import pytest

from censario.jobs.delivered_census import LAYOUTS, WORKBOOK_LAYOUTS
from censario.plans import files
from censario.population.calendar import CALENDAR
from censario.population.panel import build_unit_counts
from censario.population.report import RegionalReport
from tests.odd_files import make_workbook
from tests.support import collect_sorted_rows, source

# Published census counts for 1970, 1980, 1991, 2000, 2010 and 2022.
POPULATION_TABLE = """
Carapebus                   | ...        | ...         | ...         | 8.666       | 13.359      | 13.847
Campos dos Goytacazes       | 318.806    | 348.542     | 389.109     | 407.168     | 463.731     | 483.540
Cardoso Moreira             | ...        | ...         | ...         | 12.595      | 12.600      | 12.958
Conceição de Macabu         | 11.560     | 13.624      | 16.963      | 18.782      | 21.211      | 21.104
Macaé                       | 65.318     | 75.863      | 100.895     | 132.461     | 206.728     | 246.391
Quissamã                    | ...        | ...         | 10.467      | 13.674      | 20.242      | 22.393
São Francisco de Itabapoana | ...        | ...         | ...         | 41.475      | 41.354      | 45.059
São Fidélis                 | 35.143     | 34.973      | 34.581      | 36.789      | 37.543      | 38.961
São João da Barra           | 55.619     | 54.588      | 59.561      | 27.682      | 32.747      | 36.573
Norte Fluminense            | 486.446    | 527.590     | 611.576     | 699.292     | 849.515     | 920.826
Rio de Janeiro              | 8.994.802  | 11.291.631  | 12.807.706  | 14.392.106  | 15.989.929  | 16.055.174
Brasil                      | 93.134.846 | 119.011.052 | 146.825.475 | 169.872.856 | 190.755.799 | 203.080.756
"""
# Published annual growth rates for the five intercensal periods.
GROWTH_TABLE = """
Carapebus                   | ...    | ...    | ...    | 4,33%  | 0,30%
Campos dos Goytacazes       | 0,89%  | 1,00%  | 0,51%  | 1,30%  | 0,35%
Cardoso Moreira             | ...    | ...    | ...    | 0,00%  | 0,23%
Conceição de Macabu         | 1,64%  | 1,99%  | 1,14%  | 1,22%  | -0,04%
Macaé                       | 1,50%  | 2,59%  | 3,05%  | 4,45%  | 1,46%
Quissamã                    | ...    | ...    | 3,00%  | 3,92%  | 0,84%
São Francisco de Itabapoana | ...    | ...    | ...    | -0,03% | 0,72%
São Fidélis                 | -0,05% | -0,10% | 0,69%  | 0,20%  | 0,31%
São João da Barra           | -0,19% | 0,79%  | -8,59% | 1,68%  | 0,92%
Norte Fluminense            | 0,81%  | 1,34%  | 1,50%  | 1,95%  | 0,67%
Rio de Janeiro              | 2,27%  | 1,15%  | 1,31%  | 1,05%  | 0,03%
Brasil                      | 2,45%  | 1,91%  | 1,64%  | 1,16%  | 0,52%
"""
# Each municipality's published share of the regional population.
PARTICIPATION_TABLE = """
Carapebus                   | ...    | ...    | ...    | 1,2%   | 1,6%   | 1,5%
Campos dos Goytacazes       | 65,5%  | 66,1%  | 63,6%  | 58,2%  | 54,6%  | 52,5%
Cardoso Moreira             | ...    | ...    | ...    | 1,8%   | 1,5%   | 1,4%
Conceição de Macabu         | 2,4%   | 2,6%   | 2,8%   | 2,7%   | 2,5%   | 2,3%
Macaé                       | 13,4%  | 14,4%  | 16,5%  | 18,9%  | 24,3%  | 26,8%
Quissamã                    | ...    | ...    | 1,7%   | 2,0%   | 2,4%   | 2,4%
São Francisco de Itabapoana | ...    | ...    | ...    | 5,9%   | 4,9%   | 4,9%
São Fidélis                 | 7,2%   | 6,6%   | 5,7%   | 5,3%   | 4,4%   | 4,2%
São João da Barra           | 11,4%  | 10,3%  | 9,7%   | 4,0%   | 3,9%   | 4,0%
Total                       | 100,0% | 100,0% | 100,0% | 100,0% | 100,0% | 100,0%
"""
REGION_CODE = 3302


def _parse_table(table):
    return [
        [cell.strip() for cell in line.split("|")]
        for line in table.strip().splitlines()
    ]


def _sources():
    """Return the territory hierarchy rows and the rows used for both census count tables."""
    *municipalities, region, state, country = (
        (
            name,
            [None if cell == "..." else int(cell.replace(".", "")) for cell in cells],
        )
        for name, *cells in _parse_table(POPULATION_TABLE)
    )
    # The codes are synthetic and only preserve the published row order.
    units = [
        (3_300_001 + index, "MU", *unit) for index, unit in enumerate(municipalities)
    ]
    territory = [
        {
            "munic_co": code,
            "munic_no": name,
            "meso_co": REGION_CODE,
            "meso_no": region[0],
            "uf_co": 33,
        }
        for code, _, name, _ in units
    ]
    # Model the rest of the state as one unlisted municipality with the state's name. The state's own history is deliberately wrong.
    units.append(
        (
            3_399_999,
            "MU",
            state[0],
            [
                state_pop - region_pop
                for state_pop, region_pop in zip(state[1], region[1], strict=True)
            ],
        )
    )
    units += [(33, "UF", state[0], [1] * 5 + state[1][5:]), (1, "BR", *country)]
    rows = [
        {"ut_co": code, "ut_level": level, "ut_no": name}
        | {
            f"total{year}": total
            for year, total in zip(CALENDAR.years, totals, strict=True)
        }
        for code, level, name, totals in units
    ]
    return territory, rows


@pytest.fixture(scope="module")
def report(spark):
    territory, rows = _sources()
    hierarchy = source(spark, "territory", territory)
    counts = build_unit_counts(
        hierarchy,
        source(spark, "census_history", rows),
        source(spark, "census_latest", rows),
    )
    return RegionalReport.from_counts(hierarchy, counts)


@pytest.mark.parametrize(
    ("table", "printed"),
    [
        ("population_table", POPULATION_TABLE),
        ("growth_table", GROWTH_TABLE),
        ("participation_table", PARTICIPATION_TABLE),
    ],
    ids=["population", "growth", "participation"],
)
@pytest.mark.parametrize(
    "max_window_rows", [1000, 3], ids=["small region", "region too large for a task"]
)
def test_report_matches_published_table(
    report, monkeypatch, table, printed, max_window_rows
):
    monkeypatch.setattr("censario.operators.ordering.MAX_WINDOW_ROWS", max_window_rows)
    expected = [
        (REGION_CODE, row_no, *cells)
        for row_no, cells in enumerate(_parse_table(printed), start=1)
    ]
    assert collect_sorted_rows(getattr(report, table)()) == expected


def test_growth_comparison_transposes_last_three_rows(report):
    expected = list(zip(*_parse_table(GROWTH_TABLE)[-3:], strict=True))[1:]
    assert [
        row[3:] for row in collect_sorted_rows(report.growth_comparison())
    ] == expected


def test_headline_figures_match_published_values(report):
    figures = report.headline_figures().first()
    assert (figures.change_1970_2022, figures.change_2010_2022) == ("434.380", "71.311")
    assert (figures.focus_pop_2000, figures.focus_pop_2010, figures.focus_change) == (
        "132.461",
        "206.728",
        "74.267",
    )
    assert (figures.region_rate, figures.state_rate, figures.country_rate) == (
        "0,67%",
        "0,03%",
        "0,52%",
    )


def test_leading_shares_match_published_values(report):
    shares = {
        row[1]: [round(100 * share, 2) for share in row[4:]]
        for row in collect_sorted_rows(report.leading_shares())
    }
    assert shares[1970][:2] == [65.54, 13.43]
    assert shares[2022] == [52.51, 26.76, 79.27]


def test_delivered_workbooks_reproduce_published_tables(spark, tmp_path):
    territory, units = _sources()
    for name in LAYOUTS:
        (tmp_path / name).mkdir()
        (tmp_path / name / "empty").touch()
    for name, layout in WORKBOOK_LAYOUTS.items():
        rows = territory if name == "sheet_territory" else units
        # Corrupt the national history to verify that the state panel takes precedence.
        rows = (
            [row | {"total2010": 1} for row in rows]
            if name == "sheet_history"
            else rows
        )
        cells = ([row.get(column) for column in layout.columns] for row in rows)
        (tmp_path / name / "a.xlsx").write_bytes(
            make_workbook(dict(enumerate(cells, layout.bounds()[0].start)))
        )
    result = collect_sorted_rows(
        files.deliveries_to_report(spark, "", landing_dir=str(tmp_path))
    )
    for name, published in {
        "population_table": POPULATION_TABLE,
        "growth_table": GROWTH_TABLE,
    }.items():
        expected = [
            (label, cell) for label, *cells in _parse_table(published) for cell in cells
        ]
        assert [row[4:] for row in result if row[1] == name] == expected
