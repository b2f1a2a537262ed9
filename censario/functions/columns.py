"""Column selection and renaming for wide tables whose column names encode a measure and a year."""

import re
from collections.abc import Sequence


def find_matching_columns(columns: Sequence[str], *patterns: str) -> list[str]:
    """Return the columns containing a case-insensitive regex match, deduplicated and in pattern order."""
    matches = (
        name
        for pattern in patterns
        for name in columns
        if re.search(pattern, name, re.IGNORECASE)
    )
    return list(dict.fromkeys(matches))


def span(columns: Sequence[str], first: str | int, last: str | int) -> list[str]:
    """Return an inclusive range of columns by name or 1-based position, reversed if ``last`` precedes ``first``."""
    start, end = (
        columns.index(bound) if isinstance(bound, str) else bound - 1
        for bound in (first, last)
    )
    if not (0 <= start < len(columns) and 0 <= end < len(columns)):
        raise ValueError(f"positions must lie between 1 and {len(columns)}")
    return list(
        columns[start : end + 1] if start <= end else reversed(columns[end : start + 1])
    )


def renamed(columns: Sequence[str], pattern: str, replacement: str) -> list[str]:
    """Replace the first regex match in each column name. The replacement may reference capture groups."""
    new_names = [re.sub(pattern, replacement, name, count=1) for name in columns]
    if len(set(new_names)) < len(new_names):
        raise ValueError(
            f"renaming by {pattern!r} would give two columns the same name"
        )
    return new_names
