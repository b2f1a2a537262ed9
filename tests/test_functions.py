"""Edge-case tests for row-level functions. Malformed values are synthetic."""

from datetime import date, timedelta

import pytest

from censario.ages import bands
from censario.functions import (
    categories,
    columns,
    dates,
    delimited,
    formatting,
    geometry,
    numbers,
    text,
)
from censario.functions.sql import literal
from censario.maps.density import density_class
from censario.population.calendar import CALENDAR, Calendar, years_between
from censario.schools.register import remove_address_noise
from tests.support import make_df

NAN, INF = float("nan"), float("inf")

FUNCTION_CASES = {
    "strip_space": (
        text.strip_space("x"),
        "string",
        [("\u00a0\t a b\u2003\n", "a b"), ("  ", ""), (None, None)],
    ),
    "replace_first": (
        text.replace_first("x", "_", "$-"),
        "string",
        [("a_b_c", "a$-b_c"), ("abc", "abc"), ("_", "$-")],
    ),
    "zero_pad": (text.zero_pad("x", 2), "int", [(5, "05"), (100, "100"), (None, None)]),
    "fold": (
        text.fold("x"),
        "string",
        [("Praça 1º, ñ", "PRACA1N"), ("A\u0301gua", "AGUA"), ("ệ-ø", "E"), ("", "")],
    ),
    "null_tokens": (
        numbers.nullify_tokens("x"),
        "string",
        [("...", None), ("-", None), ("", None), ("-5", "-5")],
    ),
    "whole_number": (
        numbers.whole_number("x", "int"),
        "string",
        [
            ("-5", -5),
            ("007", 7),
            ("2147483648", None),
            ("+1", None),
            ("1.0", None),
            (" 1", None),
            ("1\n", None),
        ],
    ),
    "unsigned_number": (
        numbers.whole_number("x", signed=False),
        "string",
        [("-5", None), ("", None), ("٣", None)],
    ),
    "printed_count": (
        bands.printed_count("x"),
        "string",
        [("9" * 12, 10**12 - 1), ("-" + "9" * 12, 1 - 10**12)]
        + [(malformed, 0) for malformed in ("1" * 13, "-", "--1", "1-", None)],
    ),
    "is_finite": (
        numbers.is_finite("x"),
        "double",
        [(0.0, True), (NAN, False), (-INF, False)],
    ),
    "sentinel": (
        numbers.sum_without_sentinel(["x", "2"], 88888),
        "int",
        [(88888, 2), (None, None), (2**31 - 1, 2**31 + 1)],
    ),
    "growth_rate": (
        numbers.growth_rate("x", "5", "2"),
        "int",
        [(5, 0.0), (0, None), (-1, None), (None, None)],
    ),
    "number_text": (
        formatting.number_text("x"),
        "bigint",
        [
            (1234567, "1.234.567"),
            (-12345, "-12.345"),
            (0, "0"),
            (None, "..."),
            (2**53 + 1, "9.007.199.254.740.993"),
        ],
    ),
    "rate_text": (
        formatting.rate_text("x"),
        "double",
        [(0.0433, "4,33%"), (-0.00001, "0,00%"), (12.5, "1.250,00%")],
    ),
    "ties_to_even": (
        formatting.format_percent(numbers.percent("x", "2000"), 1),
        "int",
        [(247, "12,4%"), (249, "12,4%")],
    ),
    "day_month_year": (
        dates.day_month_year("x"),
        "string",
        [("1-8-2022", date(2022, 8, 1)), ("31-2-2022", None)],
    ),
    "position_in": (
        categories.position_in("x", bands.BANDS),
        "string",
        [("5-9", 2), ("80+", 17), ("Total", None)],
    ),
    "not_among": (
        categories.not_among("x", ["a"]),
        "string",
        [("a", False), ("b", True), (None, True)],
    ),
    "either": (
        categories.either("x > 0", "1", "2"),
        "int",
        [(1, 1), (0, 2), (None, None)],
    ),
    "density_class": (
        density_class("x"),
        "double",
        [
            (0.0, 1),
            (1.0, 2),
            (149.9, 7),
            (150.0, 8),
            (INF, 8),
            (-1.0, None),
            (NAN, None),
            (None, None),
        ],
    ),
    "top_coded": (
        bands.top_coded("x", open_age=70),
        "string",
        [
            ("65 a 69 anos", "65-69"),
            ("70 a 74 anos", "70+"),
            ("80 anos ou mais", "70+"),
            ("100 anos ou mais", "70+"),
        ],
    ),
    "padded_label": (
        bands.padded_label(bands.lower_bound("x")),
        "string",
        [
            ("5 a 9 anos", "05-09"),
            ("100 anos ou mais", "80+"),
            ("95 a 99 anos", "80+"),
            ("Idade ignorada", None),
        ],
    ),
    "address_noise": (
        remove_address_noise("x"),
        "string",
        [("A, S/N", "A, "), ("1º, S/NO", "1, "), ("ASNO s/n", "AO s/n")],
    ),
    "fields": (
        f"transform({delimited.split_fields('x', ',')}, raw -> {delimited.unquote_field('raw')})",
        "string",
        [
            ('1,"a, ""b""", c ,,""', ["1", 'a, "b"', "c", "", ""]),
            (",", ["", ""]),
            ('a""b,"cut, off', ['a""b', "cut, off"]),
            ('"' + 'x""' * 20_000 + '"', ['x"' * 20_000]),
        ],
    ),
}


@pytest.mark.parametrize("name", FUNCTION_CASES)
def test_function_edge_cases(spark, name):
    expression, data_type, cases = FUNCTION_CASES[name]
    result_df = make_df(
        spark, f"x {data_type}", [(value,) for value, _ in cases]
    ).selectExpr(expression)
    assert [actual for (actual,) in result_df.collect()] == [
        expected for _, expected in cases
    ]


def test_sql_literals_round_trip(spark):
    values = [
        "it's",
        "back\\slash\\",
        "${java.version}",
        "a\nb%_",
        "ç",
        "",
        -1.5,
        INF,
        10**15,
        True,
        date(2020, 2, 29),
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_year_fraction_matches_years_between(spark):
    assert [period.span_years for period in CALENDAR.periods] == [
        10,
        11,
        8 + 335 / 366,
        10,
        12,
    ]
    starts = [
        date(1991, 9, 1),
        date(2020, 2, 29),
        date(2019, 2, 28),
        date(2023, 12, 31),
    ]
    pairs = [
        (start, start + timedelta(days=days))
        for start in starts
        for days in (*range(360, 370), 0, 1, 1461, 3257)
    ]
    actual = (
        make_df(spark, "a date, b date", pairs)
        .selectExpr(dates.year_fraction("a", "b"))
        .collect()
    )
    assert [years for (years,) in actual] == pytest.approx(
        [years_between(*pair) for pair in pairs], abs=1e-12
    )


def test_calendar_rejects_two_censuses_in_one_year():
    with pytest.raises(ValueError, match="different, ascending years"):
        Calendar.from_text(["1-1-2000", "1-8-2000"])


def test_great_circle_distances(spark):
    pairs = [
        ("0", "0", "0", "90"),
        ("179.5", "0", "-179.5", "0"),
        ("10", "20", "-170", "-20"),
    ]
    actual = (
        spark.range(1)
        .selectExpr(*(geometry.great_circle_m(*pair) for pair in pairs))
        .first()
    )
    assert list(actual) == pytest.approx(
        [10_007_543.4, 111_194.93, 20_015_086.8], rel=1e-7
    )


def test_column_selection():
    names = ["code", "total1970", "urb1970", "Total1980"]
    assert columns.find_matching_columns(names, "^urb", "^total", "70$") == [
        "urb1970",
        "total1970",
        "Total1980",
    ]
    assert columns.span(names, "urb1970", 1) == ["urb1970", "total1970", "code"]
    assert columns.renamed(names, r"^total(\d+)", r"\1") == [
        "code",
        "1970",
        "urb1970",
        "Total1980",
    ]
    with pytest.raises(ValueError, match="same name"):
        columns.renamed(names, r"^\D+", "")
