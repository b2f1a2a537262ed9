"""Constants and SQL expressions for the age tables: sexes, five-year bands and census labels."""

from censario.functions.categories import position_in, recode
from censario.functions.numbers import whole_number
from censario.functions.sql import literal, literals
from censario.functions.text import replace_in_order, strip_space, zero_pad

# Labels as they appear in the census tables.
MEN = "Homens"
WOMEN = "Mulheres"
ALL_AGES = "Total"
UNKNOWN_AGE = "Idade ignorada"
CENTENARIANS = "100 anos ou mais"
# Replacements, applied in order, that shorten "0 a 4 anos" to "0-4" and "100 anos ou mais" to "100+".
LABEL_REPLACEMENTS = ((" a ", "-"), (" anos", ""), (" ou mais", "+"))

SEXES = (MEN, WOMEN)
BAND_YEARS = 5
OPEN_AGE = 80


def _closed_bands(start: int, stop: int) -> list[str]:
    return [f"{age}-{age + BAND_YEARS - 1}" for age in range(start, stop, BAND_YEARS)]


BANDS = (*_closed_bands(0, OPEN_AGE), f"{OPEN_AGE}+")
BAND_NUMBERS = range(1, len(BANDS) + 1)
# Lower age bound of each standard label. This lookup covers nearly all rows and avoids string parsing.
STANDARD_LABELS = {
    f"{age} a {age + BAND_YEARS - 1} anos": age for age in range(0, 100, BAND_YEARS)
} | {CENTENARIANS: 100}


def band_of_age(age: int) -> int:
    """Return the 1-based number of the standard band containing ``age``."""
    return min(age, OPEN_AGE) // BAND_YEARS + 1


def printed_count(text: str) -> str:
    """Parse a count from text, treating missing, suppressed and malformed values as 0."""
    return f"coalesce({whole_number(text, max_digits=12)}, 0)"


def shorten_label(label: str) -> str:
    """Convert a raw age label to its short form. Labels in other formats pass through."""
    return replace_in_order(label, LABEL_REPLACEMENTS)


def top_coded(label: str, open_age: int = OPEN_AGE) -> str:
    """Shorten a raw label, merging all bands at or above ``open_age`` into one open-ended band."""
    if open_age not in range(0, 101, BAND_YEARS):
        raise ValueError(
            f"the open band must start at a multiple of {BAND_YEARS} up to 100, not at {open_age}"
        )
    short_label = shorten_label(label)
    output_bands = [*_closed_bands(0, open_age), f"{open_age}+"]
    # Early censuses end at "80+", later ones at "100+".
    merged_bands = [
        *_closed_bands(open_age, 100),
        *(f"{age}+" for age in (80, 100) if age >= open_age),
    ]
    lookup = {
        text: output_bands[min(age, open_age) // BAND_YEARS]
        for text, age in STANDARD_LABELS.items()
    }
    return recode(
        label,
        lookup,
        otherwise=f"if({short_label} IN ({literals(merged_bands)}), {literal(output_bands[-1])}, {short_label})",
    )


def band_number(label: str) -> str:
    """Map a raw label to its standard band number: ``len(BANDS) + 1`` for unknown age, null if unrecognised."""
    lookup = {text: band_of_age(age) for text, age in STANDARD_LABELS.items()}
    return recode(
        label, lookup, otherwise=position_in(top_coded(label), (*BANDS, UNKNOWN_AGE))
    )


def lower_bound(label: str) -> str:
    """Extract a raw label's lower age bound, capped at ``OPEN_AGE``; null if it has no leading number."""
    start_age = whole_number(strip_space(f"left({label}, 2)"), "int", signed=False)
    lookup = {text: min(age, OPEN_AGE) for text, age in STANDARD_LABELS.items()}
    return recode(
        label,
        lookup,
        otherwise=f"if({start_age} > {OPEN_AGE}, {OPEN_AGE}, {start_age})",
    )


def padded_label(age_from: str) -> str:
    """Build a zero-padded label such as ``05-09``, which sorts by age."""
    closed_label = f"concat({zero_pad(age_from, 2)}, '-', {zero_pad(f'{age_from} + {BAND_YEARS - 1}', 2)})"
    return f"if({age_from} = {OPEN_AGE}, '{OPEN_AGE}+', {closed_label})"
