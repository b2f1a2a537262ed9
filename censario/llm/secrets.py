"""Secret detection and redaction.

Matches of three basic patterns are always reported. Any other base64 or hex string is only a candidate: it is
reported if it decodes to a private key, a signed token, Basic auth credentials, or text that itself contains a secret.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, length, struct
from pyspark.sql.pandas.types import from_arrow_type

from censario.llm.key_formats import (
    from_base64,
    is_signed_token,
    detect_private_key_kind,
)

PATTERN_KINDS = ("assign", "access", "hex")
CONFIRMED_KINDS = (
    *(
        "rsa_key",
        "dsa_key",
        "ec_key",
        "pkcs8_key",
        "encrypted_key",
        "openssh_key",
        "pgp_key",
    ),
    *("signed_token", "basic_login", "encoded"),
)
KINDS = PATTERN_KINDS + CONFIRMED_KINDS
PLACEHOLDER = "[REDACTED]"
MIN_ASSIGNED_CHARS = 6

_SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"
_ASSIGNMENT = re.compile(
    rf"""({_SECRET_KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("[0-9a-f]{24,}")
_ARMOUR = re.compile(
    r"-----BEGIN ([A-Z0-9 ]{1,40})-----((?:(?!-----[BE]).)*+)-----END \1-----",
    re.DOTALL,
)
_QUOTE = re.compile(r"""\\?["'`]""")
_LINE_BREAK = re.compile(r"\n|\\{1,2}[rn]|<br ?/?>")
_JWT = re.compile(r"(?<![\w-])e[wy][\w-]{8,}+\.[\w-]++\.[\w-]++", re.ASCII)
_BASIC_AUTH = re.compile(r"(?<=Basic )[A-Za-z0-9+/]{8,}={0,2}")
_WRAPPED_BASE64 = re.compile(
    r"(?<![A-Za-z0-9+/])((?:[A-Za-z0-9+/]{60,}+\r?\n)++)[A-Za-z0-9+/]*={0,2}"
)
_ENCODED = re.compile(r"[\w+/-]{20,}={0,2}", re.ASCII)
# Every secret matches this prefilter, so Arrow's linear-time regex rules out most texts before they reach Python.
_ANY_CANDIDATE = rf"""(?i:{_SECRET_KEYWORDS})["']? *[:=]|[\w+/-]{{20}}|-----BEGIN |Basic [A-Za-z0-9+/]{{8}}"""

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value_start": pa.int64(),
        }
    )
)

Span = tuple[str, int, int, int]


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its secret ``spans``: ``kind``, ``start``, ``end`` and ``value_start``.

    Offsets are zero-based code point indices, and ``end`` is exclusive. An assignment's span includes the key name,
    and its value begins at ``value_start``. Spans of different kinds may overlap; they are sorted by start offset,
    then in ``KINDS`` order.

    Returns one row per input row regardless of its id, so empty input gives empty output. Null and empty texts have
    no spans, and long texts are scanned without truncation. Other columns are ignored.
    """

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                find_secret_spans(text) if text else []
                for text in _prefilter_texts(texts)
            ],
            _SPANS_TYPE,
        )

    return docs.select("doc_id", find_spans_udf("text").alias("spans"))


def redact_secrets(
    docs: DataFrame, placeholder: str = PLACEHOLDER, length_column: str | None = None
) -> DataFrame:
    """Replace each secret value in ``text`` with ``placeholder``, merging overlapping values.

    No rows are dropped. Rows without secrets, including those with null text, are unchanged. For redacted rows,
    ``length_column`` is updated to the new character count if that column exists.
    """

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and _redact(text, placeholder) for text in _prefilter_texts(texts)],
            pa.string(),
        )

    redacted_df = docs.select(
        struct("*").alias("row"), redact_udf("text").alias("changed")
    )
    columns = {name: redacted_df["row"][name] for name in docs.columns}
    columns["text"] = coalesce("changed", columns["text"])
    if length_column in columns:
        columns[length_column] = coalesce(length("changed"), columns[length_column])
    return redacted_df.select(*(column.alias(name) for name, column in columns.items()))


def find_secret_spans(text: str) -> list[Span]:
    """Return the secret spans in a text, sorted by start offset, then in ``KINDS`` order."""
    spans = [
        ("assign", *match.span(), match.start(2))
        for match in _ASSIGNMENT.finditer(text)
        if len(match[2]) >= MIN_ASSIGNED_CHARS
    ]
    spans += [
        ("access", *match.span(), match.start()) for match in _ACCESS_KEY.finditer(text)
    ]
    spans += [("hex", *match.span(), match.start()) for match in _HEX.finditer(text)]
    max_end = 0
    for start, end, kind in sorted(
        _find_confirmed_secrets(text), key=lambda span: (span[0], -span[1])
    ):
        if end > max_end:
            spans.append((kind, start, end, start))
            max_end = end
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Return the texts as a list, replacing those that cannot contain a secret with None."""
    return pc.if_else(
        pc.match_substring_regex(texts, _ANY_CANDIDATE), texts, None
    ).to_pylist()


def _find_confirmed_secrets(text: str) -> Iterator[tuple[int, int, str]]:
    for match in _ARMOUR.finditer(text):
        if kind := next(
            filter(
                None, map(_detect_armoured_kind, _generate_armour_variants(match[2]))
            ),
            None,
        ):
            yield *match.span(), kind
    for match in _JWT.finditer(text):
        if is_signed_token(match[0]):
            yield *match.span(), "signed_token"
    for match in _BASIC_AUTH.finditer(text):
        if re.fullmatch(rb"[\w.@+-]+:[ -~]+", from_base64(match[0])):
            yield *match.span(), "basic_login"
    for match in _WRAPPED_BASE64.finditer(text):
        # The text after the last full line may be the rest of the base64 or an unrelated word, so try both.
        for candidate in (match[0].rstrip(), match[1].rstrip()):
            if kind := _detect_decoded_kind(from_base64(candidate)):
                yield match.start(), match.start() + len(candidate), kind
    for match in _ENCODED.finditer(text):
        hex_match = re.fullmatch("(?:0x)?((?:[0-9a-fA-F]{2})++)", match[0])
        if kind := _detect_decoded_kind(
            bytes.fromhex(hex_match[1]) if hex_match else from_base64(match[0])
        ):
            yield *match.span(), kind


def _generate_armour_variants(body: str) -> Iterator[list[str]]:
    """Yield the lines between BEGIN and END, with and without quotes and prefixes added by code, email or logs.

    A key that starts in a string literal continues in every other quote-delimited segment. Whatever precedes END on
    its line is treated as the comment, email quote or diff prefix.
    """
    for variant in dict.fromkeys([body, "\n".join(_QUOTE.split(body)[::2])]):
        lines = [line.strip(" \t\r\\>") for line in _LINE_BREAK.split(variant)]
        yield lines
        if lines[-1]:
            yield [line.removeprefix(lines[-1]).strip() for line in lines]


def _detect_armoured_kind(lines: list[str]) -> str | None:
    """Detect the kind of private key in an ASCII-armoured block, which may include headers and a checksum."""
    payload = from_base64(
        "".join(line for line in lines if ":" not in line and not line.startswith("="))
    )
    if "Proc-Type: 4,ENCRYPTED" in lines and payload and len(payload) % 8 == 0:
        return "encrypted_key"
    return detect_private_key_kind(payload)


def _detect_decoded_kind(payload: bytes) -> str | None:
    """Detect the kind of secret in decoded bytes, if any.

    Recursion into nested encodings terminates because each decoding shortens the candidate.
    """
    if kind := detect_private_key_kind(payload):
        return kind
    nested_spans = (
        find_secret_spans(payload.decode()) if payload and payload.isascii() else []
    )
    return "encoded" if any(kind != "hex" for kind, *_ in nested_spans) else None


def _redact(text: str, placeholder: str) -> str | None:
    """Return the redacted text, or None if it contains no secrets."""
    parts, max_end = [], 0
    for start, end in sorted(
        (value_start, end) for _, _, end, value_start in find_secret_spans(text)
    ):
        if start >= max_end:
            parts += [text[max_end:start], placeholder]
        max_end = max(max_end, end)
    return "".join(parts) + text[max_end:] if parts else None
