"""Read school returns: semicolon-delimited Latin-1 text whose columns vary from file to file."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from censario.functions.categories import level_at
from censario.functions.delimited import unquote_field, split_fields
from censario.functions.numbers import nullify_tokens, whole_number
from censario.functions.sql import exprs, literals
from censario.sources.lines import MAX_WHOLE_FILE_BYTES, MarkerLine, read_lines
from censario.sources.tables import SCHEMAS

LAYOUT = "school_csv"
ENCODING = "ISO-8859-1"
SEPARATOR = ";"
NULL_TOKENS = ("", "NA")

_COLUMNS = """
    nu_ano_censo co_entidade no_entidade no_uf no_mesorregiao co_municipio no_municipio
    ds_endereco nu_endereco ds_complemento no_bairro co_cep tp_situacao_funcionamento
    qt_salas_utilizadas qt_salas_utiliza_climatizadas qt_salas_utilizadas_acessiveis
    qt_desktop_aluno qt_comp_portatil_aluno qt_tablet_aluno
"""
SCHEMA = {name: SCHEMAS["schools"][name] for name in _COLUMNS.split()}


def _header_names_expr(line: str) -> str:
    return f"transform({split_fields(line, SEPARATOR)}, raw -> lower({unquote_field('raw')}))"


def _is_header(line: str, line_no: str) -> str:
    return f"{line_no} = 1 AND {line} != ''"


def read_returns(
    files: DataFrame,
    schema: Mapping[str, str] = SCHEMA,
    *,
    keep_spaces: bool = False,
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Parse each non-empty record after the header into a typed row with its ``file_path`` and first ``line_no``.

    Column positions are resolved from each file's header; a column missing from the file or record is null. Quoted
    fields may contain line breaks. With ``keep_spaces``, string columns keep their leading and trailing spaces.
    """

    def column_indices_expr(line: str, line_no: str) -> str:
        return f"transform(array({literals(schema)}), name -> int(array_position({_header_names_expr(line)}, name)) - 1)"

    raw_columns = [
        f"{unquote_field(f'get(fields, landmark[{i}])', keep_spaces and schema[name] == 'string')} AS {name}"
        for i, name in enumerate(schema)
    ]
    typed_columns = [
        f"{nullify_tokens(name, NULL_TOKENS) if data_type == 'string' else whole_number(name, data_type)} AS {name}"
        for name, data_type in schema.items()
    ]
    return (
        read_lines(
            files,
            ENCODING,
            MarkerLine(_is_header, column_indices_expr),
            max_whole_file_bytes,
            SEPARATOR,
        )
        .filter("line_no > 1 AND line != ''")
        .selectExpr("*", f"{split_fields('line', SEPARATOR)} AS fields")
        .selectExpr("file_path", "line_no", *raw_columns)
        .selectExpr("file_path", "line_no", *typed_columns)
    )


def lacking_columns(files: DataFrame, required_columns: Iterable[str]) -> DataFrame:
    """Return ``file_path`` and ``col_name`` for each required column missing from a file's header."""

    def missing_names_expr(line: str, line_no: str) -> str:
        return f"array_except(array({literals(required_columns)}), {_header_names_expr(line)})"

    lines = read_lines(
        files,
        ENCODING,
        MarkerLine(lambda _, line_no: f"{line_no} = 1", missing_names_expr),
        separator=SEPARATOR,
    )
    return lines.filter("line_no = 1").selectExpr(
        "file_path", "explode(landmark) AS col_name"
    )


def infer_schema(files: DataFrame) -> DataFrame:
    """Profile each header column across all files: file, value and null counts, maximum length and narrowest type.

    A number with a leading zero is treated as a code, so its column is inferred as text.
    """
    type_rank = r"""CASE
        WHEN value IS NULL THEN 1
        WHEN value RLIKE r'^-?(0|[1-9][0-9]*)\z' THEN 2
        WHEN value RLIKE r'^-?(0|[1-9][0-9]*)\.[0-9]+\z' THEN 3
        ELSE 4
    END"""

    def deduplicated_header_expr(line: str, line_no: str) -> str:
        header = _header_names_expr(line)
        return f"transform({header}, (name, i) -> if(array_position({header}, name) = i + 1, name, NULL))"

    return (
        read_lines(
            files,
            ENCODING,
            MarkerLine(_is_header, deduplicated_header_expr),
            separator=SEPARATOR,
        )
        .filter("line != ''")
        .selectExpr(
            "line_no > 1 AS is_data",
            "landmark",
            f"{split_fields('line', SEPARATOR)} AS fields",
        )
        .selectExpr(
            "is_data", "fields", "posexplode_outer(landmark) AS (place, col_name)"
        )
        .filter("col_name IS NOT NULL")
        .selectExpr(
            "col_name",
            "is_data",
            f"if(is_data, {unquote_field('get(fields, place)')}, NULL) AS value",
        )
        .selectExpr(
            "col_name", "is_data", f"{nullify_tokens('value', NULL_TOKENS)} AS value"
        )
        .groupBy("col_name")
        .agg(
            *exprs(
                "count_if(NOT is_data) AS n_files",
                "count(value) AS n_values",
                "count_if(is_data) - count(value) AS n_missing",
                "max(length(value)) AS max_length",
                f"{level_at(f'max({type_rank})', ('empty', 'whole', 'decimal', 'text'))} AS inferred_type",
            )
        )
    )
