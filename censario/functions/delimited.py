"""SQL expressions for parsing delimited text into records and fields.

Spark's CSV reader pads or truncates rows to a fixed schema, and reads a file with quoted line breaks in a single task.
These expressions preserve each record's actual fields, so they can be counted or matched to a header that
varies between files. A quote is special only at the start of a field; elsewhere it is a literal character.
"""

import re

from censario.functions.sql import literal

# Matches a quoted field from its opening quote up to, but excluding, the closing quote.
_OPEN_FIELD = '"[^"]*+(?:""[^"]*+)*+'


def split_records(text: str, separator: str) -> str:
    """Split text into an array with one element per line: the record starting there, or null for a continuation line.

    Strips each record's trailing LF or CRLF but preserves quoted line breaks. An unclosed quote does not join lines.
    """
    escaped_sep = re.escape(separator)
    field_pattern = rf'(?: *+{_OPEN_FIELD}")?+[^{escaped_sep}\n]*+'
    records = f"regexp_extract_all({text}, {literal(rf'(?!\z){field_pattern}(?:{escaped_sep}{field_pattern})*+\n?')}, 0)"
    stripped_record = r"left(record, length(record) - int(endswith(record, '\n')) - int(endswith(record, '\r\n')))"
    newline_count = r"octet_length(record) - octet_length(replace(record, '\n', ''))"
    padded_record = (
        f"array_prepend(array_repeat(string(NULL), {newline_count}), record)"
    )
    return f"flatten(transform(transform({records}, record -> {stripped_record}), record -> {padded_record}))"


def ends_in_quotes(line: str, separator: str, starts_in_quotes: bool) -> str:
    """Check whether a line ends inside a quoted field, given whether it starts inside one."""
    escaped_sep = re.escape(separator)
    pattern = rf'^(?: *+(?:{_OPEN_FIELD}"|(?!"))[^{escaped_sep}]*+{escaped_sep})*+ *+{_OPEN_FIELD}\z'
    prefixed_line = f"""concat('"', {line})""" if starts_in_quotes else line
    return f"""if(contains({line}, '"'), {prefixed_line} RLIKE {literal(pattern)}, {starts_in_quotes})"""


def split_fields(line: str, separator: str) -> str:
    """Split a record into an array of raw fields for :func:`unquote_field`, ignoring separators inside quotes."""
    escaped_sep = re.escape(separator)
    pattern = f'{escaped_sep}(?: ++(?="))?+({_OPEN_FIELD}|[^{escaped_sep}]*+)[^{escaped_sep}]*+'
    return f"regexp_extract_all(concat({literal(separator)}, {line}), {literal(pattern)}, 1)"


def unquote_field(raw_field: str, keep_spaces: bool = False) -> str:
    """Unquote a raw field, unescape doubled quotes and trim spaces unless ``keep_spaces`` is set."""
    text = f"""if(startswith({raw_field}, '"'), replace(substr({raw_field}, 2), '""', '"'), {raw_field})"""
    return text if keep_spaces else f"trim({text})"
