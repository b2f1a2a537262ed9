"""Helpers for safely building Spark SQL expression strings."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

Value = str | int | float | bool | date | None


def literal(value: Value) -> str:
    """Render ``value`` as an escaped SQL literal of the matching type."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"cannot write a {type(value).__name__} as a SQL literal")


def literals(values: Iterable[Value]) -> str:
    """Render values as comma-separated literals for ``IN (...)`` and ``array(...)``."""
    return listed(map(literal, values))


def listed(expressions: Iterable[str]) -> str:
    """Join expressions with commas."""
    return ", ".join(expressions)


def quoted(name: str) -> str:
    """Backtick-quote a column name so it can contain spaces, dots or hyphens."""
    return "`" + name.replace("`", "``") + "`"


def record(fields: Mapping[str, str | int]) -> str:
    """Build a ``named_struct`` from a mapping of field names to expressions."""
    return f"named_struct({listed(f'{literal(name)}, {value}' for name, value in fields.items())})"


def unpivot_records(records: Iterable[Mapping[str, str | int]]) -> str:
    """Build a generator expression that unpivots each input row into one row per record, preserving nulls."""
    return f"inline(array({listed(map(record, records))}))"


def exprs(*expressions: str) -> list[Column]:
    """Convert expression strings to Columns for methods that don't accept SQL strings, such as ``agg``."""
    return [expr(expression) for expression in expressions]
