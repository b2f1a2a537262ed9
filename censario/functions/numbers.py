"""SQL expressions for parsing and arithmetic on nullable counts."""

from collections.abc import Iterable

from censario.functions.sql import literal, literals

# Placeholders for missing values in statistical extracts.
NULL_TOKENS = ("", "NA", "...", "-")


def nullify_tokens(text: str, tokens: Iterable[str] = NULL_TOKENS) -> str:
    """Replace text that exactly matches one of ``tokens`` with null."""
    return f"CASE WHEN {text} NOT IN ({literals(tokens)}) THEN {text} END"


def whole_number(
    text: str,
    data_type: str = "bigint",
    *,
    signed: bool = True,
    max_digits: int | None = None,
) -> str:
    """Parse ``text`` as a plain integer; null if it is malformed or overflows ``data_type``."""
    pattern = rf"^{'-?' if signed else ''}[0-9]{{1,{max_digits or ''}}}\z"
    return f"CASE WHEN {text} RLIKE {literal(pattern)} THEN try_cast({text} AS {data_type}) END"


def is_finite(value: str) -> str:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity, so one comparison suffices."""
    return f"abs({value}) < double('inf')"


def ratio(numerator: str, denominator: str) -> str:
    """Compute ``numerator / denominator``; null if the denominator is 0."""
    return f"try_divide(double({numerator}), {denominator})"


def percent(numerator: str, denominator: str) -> str:
    """Compute a percentage; null if the denominator is 0. Dividing last preserves exact ties for display rounding."""
    return ratio(f"100D * ({numerator})", denominator)


def sum_or_zero(value: str, where: str | None = None) -> str:
    """Sum the non-null values, optionally filtered by ``where``; 0 if there are none."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return f"coalesce(sum({value}){filter_clause}, 0)"


def sum_without_sentinel(values: Iterable[str], sentinel: int) -> str:
    """Sum columns row-wise, treating ``sentinel`` as 0; null if any column is null."""
    return " + ".join(
        f"bigint(if({value} = {literal(sentinel)}, 0, {value}))" for value in values
    )


def growth_rate(start_count: str, end_count: str, years: str) -> str:
    """Compute the continuous annual rate ``ln(end_count / start_count) / years``; null unless both counts are positive."""
    return f"CASE WHEN {start_count} > 0 AND {end_count} > 0 THEN ln({end_count} / {start_count}) / ({years}) END"
