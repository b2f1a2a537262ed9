"""SQL expressions for cleaning and normalising names and labels."""

import string
import unicodedata
from collections.abc import Iterable

from censario.functions.sql import literal

_TRIM_PATTERN = r"(?U)^\s+|(?<!\s)\s++\z"


def _build_accent_map() -> dict[str, str]:
    """Map accented uppercase letters to their A-Z base letters using NFD decomposition."""
    letters = (chr(code_point) for code_point in range(0x80, 0x2200))
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0] for letter in letters
    }
    return {
        letter: base
        for letter, base in base_letters.items()
        if base in string.ascii_uppercase
    }


_ACCENT_MAP = _build_accent_map()


def strip_space(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return f"regexp_replace({text}, {literal(_TRIM_PATTERN)}, '')"


def replace_in_order(text: str, rules: Iterable[tuple[str, str]]) -> str:
    """Replace all occurrences of each literal substring, applying each rule to the previous rule's output."""
    for old, new in rules:
        text = f"replace({text}, {literal(old)}, {literal(new)})"
    return text


def replace_first(text: str, pattern: str, replacement: str) -> str:
    """Replace the first regex match with a literal string."""
    return f"array_join(split({text}, {literal(pattern)}, 2), {literal(replacement)})"


def zero_pad(number: str, width: int) -> str:
    """Left-pad a number with zeros to ``width``. Unlike ``lpad``, this never truncates longer values."""
    return f"lpad(string({number}), greatest({width}, length(string({number}))), '0')"


def _upper_without_composed_accents(text: str) -> str:
    accented = literal("".join(_ACCENT_MAP))
    unaccented = literal("".join(_ACCENT_MAP.values()))
    return f"translate(upper({text}), {accented}, {unaccented})"


def upper_without_accents(text: str) -> str:
    """Convert text to uppercase and strip both precomposed and combining accents."""
    return rf"regexp_replace({_upper_without_composed_accents(text)}, r'\p{{M}}+', '')"


def fold(text: str) -> str:
    """Normalise text into a match key: uppercase it, strip accents and keep only A-Z and 0-9."""
    return f"regexp_replace({_upper_without_composed_accents(text)}, '[^A-Z0-9]+', '')"
