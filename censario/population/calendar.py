"""Census reference dates and intercensal periods."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime
from itertools import pairwise

from dateutil.relativedelta import relativedelta

# Official reference dates of the six censuses, in day-month-year format.
CENSUS_DATES = ("1-9-1970", "1-9-1980", "1-9-1991", "1-8-2000", "1-8-2010", "1-8-2022")

# Residence categories ("situations"): total, urban and rural.
SITUATIONS = ("total", "urb", "rur")


def get_count_columns(years: Iterable[int]) -> list[str]:
    """Return the count column names for ``years``, e.g. ``total1970``, ``urb1970``, ``rur1970``."""
    return [f"{situation}{year}" for year in years for situation in SITUATIONS]


def years_between(start: date, end: date) -> float:
    """Return the fractional calendar years between two dates.

    See :func:`censario.functions.dates.year_fraction` for the column equivalent.
    """
    full_years = relativedelta(end, start).years
    anniversary = start + relativedelta(years=full_years)
    next_anniversary = start + relativedelta(years=full_years + 1)
    return full_years + (end - anniversary).days / (next_anniversary - anniversary).days


@dataclass(frozen=True)
class Period:
    """The interval between two consecutive censuses."""

    start: date
    end: date

    @property
    def ano_from(self) -> int:
        return self.start.year

    @property
    def ano_to(self) -> int:
        return self.end.year

    @property
    def span_years(self) -> float:
        return years_between(self.start, self.end)

    @property
    def label(self) -> str:
        return f"{self.ano_from}-{self.ano_to}"

    @property
    def column(self) -> str:
        """The name of this period's column in a wide table."""
        return f"p{self.ano_from}_{self.ano_to}"


@dataclass(frozen=True)
class Calendar:
    """Census dates in chronological order. The latest census is published separately from the historical ones."""

    dates: tuple[date, ...]

    def __post_init__(self) -> None:
        if len(self.dates) < 2 or any(
            earlier.year >= later.year for earlier, later in pairwise(self.dates)
        ):
            raise ValueError(
                "a calendar needs two or more censuses in different, ascending years"
            )

    @classmethod
    def from_text(cls, dates: Iterable[str]) -> "Calendar":
        """Parse a calendar from day-month-year strings such as ``1-8-2022``, given in any order."""
        return cls(
            tuple(sorted(datetime.strptime(text, "%d-%m-%Y").date() for text in dates))
        )

    @property
    def years(self) -> list[int]:
        return [census_date.year for census_date in self.dates]

    @property
    def history_years(self) -> list[int]:
        return self.years[:-1]

    @property
    def latest_year(self) -> int:
        return self.years[-1]

    @property
    def periods(self) -> list[Period]:
        return [Period(start, end) for start, end in pairwise(self.dates)]


CALENDAR = Calendar.from_text(CENSUS_DATES)
