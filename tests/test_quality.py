"""Test name mismatches that require full Unicode case mapping, using synthetic names."""

from censario.quality.keys import find_name_mismatches
from tests.support import make_df, collect_sorted_rows


def test_mismatch_is_classified_by_minimal_normalisation_needed(spark):
    expected = {
        "\u00a0Paço Groß\t": "spacing",
        " Pac\u0327o Groß": "encoding",
        "PAC\u0327O GROSS": "case",
        "paco gross": "accents",
        "Paço  Groß": "other",
        None: "missing",
    }
    schema = "munic_co bigint, munic_no string"
    df = make_df(
        spark,
        schema,
        [(1, "Paço Groß"), (2, "unlisted"), *((1, name) for name in expected)],
    )
    result = find_name_mismatches(df, make_df(spark, schema, [(1, "Paço Groß")]))
    assert (
        dict(collect_sorted_rows(result.select("found_name", "difference"))) == expected
    )
