"""SQL expressions for date parsing and arithmetic."""


def day_month_year(text: str) -> str:
    """Parse a day-month-year date such as ``1-8-2022``, with optional zero padding; null if invalid."""
    return f"try_to_date({text}, 'd-M-yyyy')"


def year_fraction(start: str, end: str) -> str:
    """Return the full years from ``start`` to ``end``, plus the fraction of a year since the last anniversary."""
    year_diff = f"(year({end}) - year({start}))"
    full_years = f"({year_diff} - int(add_months({start}, 12 * {year_diff}) > {end}))"
    last_anniversary = f"add_months({start}, 12 * {full_years})"
    next_anniversary = f"add_months({start}, 12 * ({full_years} + 1))"
    return f"({full_years} + datediff({end}, {last_anniversary}) / datediff({next_anniversary}, {last_anniversary}))"


def week_start(timestamp: str) -> str:
    """Return the Monday on or before a timezone-naive timestamp."""
    return f"date_sub(date({timestamp}), weekday(date({timestamp})))"
