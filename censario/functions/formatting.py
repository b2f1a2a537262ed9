"""Brazilian number formatting for reports, such as ``1.234.567`` and ``4,33%``."""

from censario.functions.sql import literal

MISSING_PLACEHOLDER = "..."


def fill_missing_text(text: str, placeholder: str = MISSING_PLACEHOLDER) -> str:
    """Replace null text with a placeholder."""
    return f"coalesce({text}, {literal(placeholder)})"


def _format_decimal(value: str, decimals: int) -> str:
    # Apply bround first to round half to even and keep tiny negatives from formatting as "-0,00".
    return (
        f"translate(format_number(bround({value}, {decimals}), {decimals}), ',.', '.,')"
    )


def number_text(value: str, decimals: int = 0) -> str:
    """Format a number with dots as thousands separators and a decimal comma; ``...`` if null."""
    return fill_missing_text(_format_decimal(value, decimals))


def format_percent(percentage: str, decimals: int) -> str:
    """Format a value on the 0-100 scale with a percent sign; ``...`` if null."""
    return fill_missing_text(f"concat({_format_decimal(percentage, decimals)}, '%')")


def rate_text(fraction: str) -> str:
    """Format a growth rate as a percentage with two decimal places."""
    return format_percent(f"100 * {fraction}", 2)
