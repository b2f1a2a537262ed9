"""All keys, tokens and passwords in this module are synthetic test data, not real credentials."""

import base64
import hashlib
import random
import re
import struct

import pytest

from censario.llm.queries import secret_spans
from censario.llm.secrets import (
    PATTERN_KINDS,
    find_secrets,
    redact_secrets,
    find_secret_spans,
)
from tests.llm.corpora import make_edge_case_rows, documents, prose, sample
from tests.support import assert_rows


def random_bytes(size):
    return random.Random(size).randbytes(size)


def encode_der(tag, *parts):
    body = b"".join(parts)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def b64(content):
    return base64.b64encode(content).decode()


def encode_pem(content, headers=""):
    return f"-----BEGIN PRIVATE KEY-----\n{headers}{base64.encodebytes(content).decode()}-----END PRIVATE KEY-----"


def make_jwt(header, signature_size):
    parts = (header, b'{"sub":"nobody"}', random_bytes(signature_size))
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def encode_ssh_strings(*parts):
    return b"".join(struct.pack(">I", len(part)) + part for part in parts)


RSA_KEY = encode_der(
    0x30,
    encode_der(2, b"\0"),
    *(encode_der(2, random_bytes(size)) for size in (128, 3, 127, 64, 63, 62, 61, 60)),
)
EC_KEY = encode_der(0x30, encode_der(2, b"\1"), encode_der(4, random_bytes(32)))
ALGORITHM_IDENTIFIER = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
PKCS8_KEY = encode_der(
    0x30,
    encode_der(2, b"\0"),
    ALGORITHM_IDENTIFIER,
    encode_der(4, encode_der(4, random_bytes(32))),
)
PUBLIC_KEY = encode_der(0x30, ALGORITHM_IDENTIFIER, encode_der(3, random_bytes(33)))
OPENSSH_KEY = (
    b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_strings(random_bytes(51), random_bytes(136))
)

CONFIRMED_SECRETS = {
    encode_pem(RSA_KEY): "rsa_key",
    encode_pem(PKCS8_KEY).replace("\n", "\\n"): "pkcs8_key",
    encode_pem(OPENSSH_KEY): "openssh_key",
    encode_pem(
        random_bytes(96), "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00\n\n"
    ): "encrypted_key",
    encode_pem(b"\x94\x58\x04" + random_bytes(87) + b"\xcd\x02me"): "pgp_key",
    b64(
        encode_der(
            0x30,
            encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
            encode_der(4, random_bytes(48)),
        )
    ): "encrypted_key",
    base64.encodebytes(RSA_KEY).decode().strip(): "rsa_key",
    b64(EC_KEY): "ec_key",
    EC_KEY.hex().upper(): "ec_key",
    make_jwt(b'{"alg":"HS256"}', 32): "signed_token",
    b64(b64(encode_pem(EC_KEY).encode()).encode()): "encoded",
    b64(b"password=made-up-value"): "encoded",
}
FALSE_POSITIVES = [
    encode_pem(PUBLIC_KEY),
    encode_pem(RSA_KEY[:-1]),
    encode_pem(
        encode_der(
            0x30,
            encode_der(2, b"\0"),
            ALGORITHM_IDENTIFIER,
            encode_der(4, b"\4\x7f" + random_bytes(32)),
        )
    ),
    b64(OPENSSH_KEY + b"\0"),
    b64(random_bytes(300)),
    b64(b"an ordinary sentence, encoded"),
    make_jwt(b'{"alg":"HS256"}', 31),
    make_jwt(b'{"alg":["HS256"]}', 32),
    make_jwt(b'{"alg":"HS256"', 32),
]


def find_spans_by_regex(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_detects_structurally_valid_secrets(spark):
    rows = [
        (doc_id, f"é😀 {secret} and so on")
        for doc_id, secret in enumerate(CONFIRMED_SECRETS)
    ]
    rows.append((99, f"Authorization: Basic {b64(b'me:nothing')}"))
    actual = find_secrets(documents(spark, rows)).orderBy("doc_id").collect()
    expected = [
        [(kind, 3, 3 + len(secret))] for secret, kind in CONFIRMED_SECRETS.items()
    ] + [[("basic_login", 21, 37)]]
    assert [[span[:3] for span in row.spans] for row in actual] == expected


LINE_TEMPLATES = [
    "# {}",
    "> > {}",
    "//{}",
    " * {}",
    "+{}",
    "-{}",
    "' {}",
    "INFO: {}",
    "{}\\",
    "{}<br>",
]
LINE_TEMPLATES += ['"{}\\n" +', "  b'{}\\n'", 'key.append("{}");', '# "{}",']


@pytest.mark.parametrize("form", LINE_TEMPLATES)
def test_detects_keys_in_comments_quotations_and_string_literals(form):
    def apply_line_template(key):
        return "\n".join(map(form.format, key.split("\n")))

    for key, kind in CONFIRMED_SECRETS.items():
        if key.startswith("-----BEGIN PRIVATE KEY-----\n"):
            text = apply_line_template(key)
            start = text.index("-----BEGIN")
            end = text.rindex("KEY-----") + 8
            assert find_secret_spans(text) == [(kind, start, end, start)]
    assert not any(
        find_secret_spans(apply_line_template(text)) for text in FALSE_POSITIVES
    )


@pytest.mark.parametrize("text", FALSE_POSITIVES, ids=range(len(FALSE_POSITIVES)))
def test_reports_no_false_positives(text):
    assert find_secret_spans(text) == []


def test_pattern_spans_match_regex_reference(spark):
    rng = random.Random(5)
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "=",
        " : ",
        '"',
        " ",
        "abc",
        "AKIA",
        "Z9" * 4,
        "0a" * 6,
        "😀",
        "e",
    ]
    rows = make_edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=25))) for n in range(800)
    ]
    rows.append((999, prose(1, 50_000) + " passwd='made.up'"))
    actual = [
        (doc_id, [span[:3] for span in spans if span.kind in PATTERN_KINDS])
        for doc_id, spans in find_secrets(documents(spark, rows)).collect()
    ]
    assert_rows(
        actual, [(doc_id, find_spans_by_regex(text or "")) for doc_id, text in rows]
    )
    assert find_secrets(documents(spark, [])).collect() == []


def test_redaction_masks_secrets_and_preserves_other_data(spark):
    clean_df = documents(spark, make_edge_case_rows()).selectExpr("*", "7L AS n")
    secrets_df = documents(
        spark, [(1, f'a token = "{"0a" * 20}" b\n{encode_pem(RSA_KEY)}\nc')]
    ).selectExpr("*", "7L AS n")
    redacted_df = redact_secrets(clean_df.union(secrets_df), "#", length_column="n")
    assert redacted_df.dtypes == clean_df.dtypes
    assert_rows(
        redacted_df,
        [
            *clean_df.collect(),
            (1, 'a token = "#" b\n#\nc', *secrets_df.first()[2:-1], 19),
        ],
    )


def test_sample_digests_match_regex_reference(spark, data_dir):
    expected = []
    for doc_id, text in sample(data_dir, "documents", "doc_id", "text"):
        spans = find_spans_by_regex(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_rows(secret_spans(spark, data_dir), expected)
