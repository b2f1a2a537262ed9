"""Validate a table's schema against the schema a job expects."""

from collections.abc import Mapping


class SchemaError(ValueError):
    """Raised when a table is missing or does not have the expected columns and types."""


def find_schema_mismatches(
    actual: Mapping[str, str], expected: Mapping[str, str]
) -> list[str]:
    """Return an error message for each expected column that is missing or has the wrong type."""
    return [
        f"column {column} is {actual.get(column, 'missing')}, expected {data_type}"
        for column, data_type in expected.items()
        if actual.get(column) != data_type
    ]
