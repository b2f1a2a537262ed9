"""Use the school census data dictionary to select columns, document the register and decode categories."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType

from censario.functions.sql import unpivot_records, exprs, literal, literals
from censario.functions.text import strip_space
from censario.operators.joins import join_null_safe
from censario.operators.ordering import first_per_key
from censario.schools.register import RECORD_KEY
from censario.sources.schemas import SchemaError
from censario.sources.tables import SCHEMAS

# Data dictionary ordinals of the 66 variables used to build the register.
REGISTER_ORDINALS = (
    *(1, 3, 4, 6, 7, 8, 9, 10, *range(12, 28)),
    *(
        64,
        80,
        104,
        105,
        106,
        110,
        111,
        116,
        119,
        147,
        148,
        149,
        181,
        183,
        185,
        188,
        193,
        194,
    ),
    *(299, 300, 303, 306, 309, 312, 313, 314),
    *(339, 340, 343, 346, 349, 352, 353, 354),
    *(355, 356, 359, 362, 365, 368, 369, 370),
)
# The same variables by name. This is the published schema, which must not change if the dictionary is renumbered.
REGISTER_VARIABLES = tuple(
    name
    for name in SCHEMAS["schools"]
    if not name.startswith("in_item_") and name != "no_microrregiao"
)

# Description and type of the register's derived columns.
DERIVED_ENTRIES = {
    "prop_salas_climatizadas": ("Proporção de salas climatizadas (%)", "Num"),
    "prop_salas_acessiveis": ("Proporção de salas acessíveis (%)", "Num"),
    "qt_comp_tablet": (
        "Quantidade de computadores ou tablets para uso dos alunos",
        "Num",
    ),
    "lat": ("Latitude", "Num"),
    "lon": ("Longitude", "Num"),
    "endereco": ("Endereço", "Char"),
    "match_level": ("Precisão da geocodificação", "Char"),
}

_ENTRY_COLUMNS = ("var_name", "var_no", "descricao", "tipo", "tam", "categorias")
_CATEGORY_COUNTS_SCHEMA = """
    var_name string, nu_ano_censo int, code_value bigint, label string, n_schools bigint, allowed boolean
"""


def _select_variable_rows(dictionary: DataFrame) -> DataFrame:
    """Drop the dictionary's heading rows and lowercase the variable names."""
    return dictionary.filter("var_name IS NOT NULL").selectExpr(
        "lower(var_name) AS var_name", "* EXCEPT (var_name)"
    )


def get_variables_by_ordinal(
    dictionary: DataFrame,
    available_columns: Sequence[str],
    ordinals: Iterable[int] = REGISTER_ORDINALS,
) -> list[str]:
    """Return the variable names for ``ordinals`` in dictionary order. Raise if any is not in ``available_columns``."""
    selected = _select_variable_rows(dictionary).filter(
        f"var_no IN ({literals(ordinals)})"
    )
    entries = first_per_key(
        selected.selectExpr("sheet_row", "var_no", "var_name"),
        ["var_no"],
        ["sheet_row"],
    ).collect()
    names = list(dict.fromkeys(entry.var_name for entry in sorted(entries)))
    if missing := [name for name in names if name not in available_columns]:
        raise SchemaError(
            f"the dictionary chooses variables that the table lacks: {', '.join(missing)}"
        )
    return names


def describe_columns(dictionary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one entry per column: its first dictionary entry, or a generated one for a derived column.

    A column missing from the dictionary gets an entry containing only its name.
    """
    column_metadata = {
        name: DERIVED_ENTRIES.get(name, (None, None)) for name in columns
    }
    defaults = unpivot_records(
        {
            "var_name": literal(name),
            "descricao": f"string({literal(description)})",
            "tipo": f"string({literal(data_type)})",
        }
        for name, (description, data_type) in column_metadata.items()
    )
    entries = (
        _select_variable_rows(dictionary)
        .filter(
            f"var_name IN ({literals(columns)}) AND var_name NOT IN ({literals(DERIVED_ENTRIES)})"
        )
        .unionByName(
            dictionary.sparkSession.sql(f"SELECT {defaults}"), allowMissingColumns=True
        )
    )
    return first_per_key(
        entries, ["var_name"], ["sheet_row IS NULL", "sheet_row"]
    ).selectExpr(*_ENTRY_COLUMNS)


def with_column_comments(df: DataFrame, entries: DataFrame) -> DataFrame:
    """Attach each entry's description to ``df`` as a column comment, which Parquet preserves.

    Raises :class:`SchemaError` unless there is exactly one entry for every column.
    """
    descriptions = (
        entries.selectExpr("var_name", "descricao").limit(len(df.columns) + 1).collect()
    )
    if sorted(name for name, _ in descriptions) != sorted(df.columns):
        mismatched = set(df.columns).symmetric_difference(
            name for name, _ in descriptions
        )
        raise SchemaError(
            f"the dictionary does not match the table's columns: {', '.join(sorted(mismatched)) or 'repeats'}"
        )
    comments = {
        name: {"comment": text} for name, text in descriptions if text is not None
    }
    return df.select(
        *(expr(name).alias(name, metadata=comments.get(name)) for name in df.columns)
    )


def parse_category_labels(dictionary: DataFrame) -> DataFrame:
    """Parse lines like ``1 - Urbana`` into ``var_name``, ``code_value`` and ``label``, keeping each code's first label."""
    pattern = r"r'(?s)^([0-9]+) - (.*)'"
    labels = (
        _select_variable_rows(dictionary)
        .selectExpr(
            "var_name",
            "sheet_row",
            r"posexplode(split(categorias, '\n')) AS (line_no, line)",
        )
        .selectExpr(
            "var_name", "sheet_row", "line_no", f"{strip_space('line')} AS line"
        )
        .filter(f"line RLIKE {pattern}")
        .selectExpr(
            "* EXCEPT (line)",
            f"try_cast(regexp_extract(line, {pattern}, 1) AS bigint) AS code_value",
            f"regexp_extract(line, {pattern}, 2) AS label",
        )
        .filter("code_value IS NOT NULL")
    )
    return first_per_key(
        labels, ["var_name", "code_value"], ["sheet_row", "line_no"]
    ).drop("sheet_row", "line_no")


def count_categories(schools: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count records per categorical variable, year and value, adding its label and whether the dictionary allows it."""
    integer_columns = [
        column.name
        for column in schools.schema
        if isinstance(column.dataType, IntegralType)
    ]
    labels = parse_category_labels(dictionary).filter(
        f"var_name IN ({literals(integer_columns)})"
    )
    # Safe to collect: there is at most one name per table column.
    categorical_columns = sorted(labels.selectExpr("collect_set(var_name)").first()[0])
    if not categorical_columns:
        return schools.sparkSession.createDataFrame([], _CATEGORY_COUNTS_SCHEMA)
    unpivot_expr = unpivot_records(
        {"var_name": literal(name), "code_value": f"bigint({name})"}
        for name in categorical_columns
    )
    records = schools.selectExpr(
        *RECORD_KEY, *(name for name in categorical_columns if name not in RECORD_KEY)
    ).distinct()
    counts = (
        records.selectExpr("nu_ano_censo", unpivot_expr)
        .groupBy("var_name", "nu_ano_censo", "code_value")
        .agg(*exprs("count(*) AS n_schools"))
    )
    return join_null_safe(
        counts, labels, ["var_name", "code_value"], "left"
    ).selectExpr(
        "var_name",
        "nu_ano_censo",
        "code_value",
        "label",
        "n_schools",
        "code_value IS NULL OR label IS NOT NULL AS allowed",
    )
