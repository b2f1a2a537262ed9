"""SQL expressions for ordered categories, recoding and binning."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import pairwise

from censario.functions.sql import Value, literal, literals


def recode(value: str, labels: Mapping[Value, Value], otherwise: str = "NULL") -> str:
    """Map a code to its label, falling back to the ``otherwise`` expression for null or unmapped codes."""
    branches = " ".join(
        f"WHEN {literal(code)} THEN {literal(label)}" for code, label in labels.items()
    )
    return f"CASE {value} {branches} ELSE {otherwise} END" if labels else otherwise


def position_in(value: str, levels: Iterable[Value]) -> str:
    """Return the 1-based position of a value in ``levels``, or null if it is not found."""
    map_args = (
        item
        for position, level in enumerate(levels, start=1)
        for item in (level, position)
    )
    return f"try_element_at(map({literals(map_args)}), {value})"


def level_at(position: str, levels: Iterable[Value]) -> str:
    """Return the level at a 1-based position; the inverse of :func:`position_in`."""
    return f"get(array({literals(levels)}), {position} - 1)"


def not_among(value: str, values: Iterable[Value]) -> str:
    """Build a null-safe ``NOT IN`` predicate that is also true when ``value`` is null."""
    return f"(({value} IN ({literals(values)})) IS NOT TRUE)"


def either(condition: str, if_true: str, if_false: str) -> str:
    """Build an if/else expression that returns null when the condition is null."""
    return f"CASE ({condition}) WHEN true THEN {if_true} WHEN false THEN {if_false} END"


def bin_number(value: str, breaks: Sequence[float]) -> str:
    """Return a value's 1-based bin number. Bins include their lower edge; the last also includes its upper edge.

    Returns null for out-of-range values, NaN and null.
    """
    if len(breaks) < 2 or any(lower >= upper for lower, upper in pairwise(breaks)):
        raise ValueError(
            f"class breaks must be two or more ascending numbers, not {list(breaks)}"
        )
    branches = (
        f"WHEN {value} < {literal(upper)} THEN {number}"
        for number, upper in enumerate(breaks[1:-1], start=1)
    )
    last_branch = f"WHEN {value} <= {literal(breaks[-1])} THEN {len(breaks) - 1}"
    return f"CASE WHEN {value} < {literal(breaks[0])} THEN NULL {' '.join(branches)} {last_branch} END"
