"""Structural validation of private keys and signed JSON Web Tokens (JWTs)."""

import base64
import binascii
import json

_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
# OID prefixes of the password-based encryption schemes: PKCS #5 and PKCS #12.
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
_PGP_SECRET_KEY = 5
# Valid JWS signature sizes in bytes, by algorithm (RFC 7518 and 8037). An RSA signature is as long as its key.
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **dict.fromkeys(
        ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), range(128, 1025)
    ),
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding. Return empty bytes for invalid input."""
    unpadded = "".join(text.split()).rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars=b"-_", validate=True
        )
    except (binascii.Error, ValueError):
        return b""


def detect_private_key_kind(content: bytes) -> str | None:
    """Return the private key type, or None. Public keys and certificates are not secrets, so they return None."""
    if content.startswith(_OPENSSH_MAGIC):
        return "openssh_key" if _is_openssh_key(content) else None
    if content.startswith(bytes([_SEQUENCE])):
        return _detect_der_key_kind(content)
    return "pgp_key" if _is_pgp_key(content) else None


def is_signed_token(token: str) -> bool:
    """Return whether a three-part JWT has a JSON header, a payload and a valid signature size for its algorithm."""
    header, payload, signature = map(from_base64, token.split("."))
    try:
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return False
    algorithm = fields.get("alg") if isinstance(fields, dict) else None
    return (
        isinstance(algorithm, str)
        and bool(payload)
        and len(signature) in _SIGNATURE_BYTES.get(algorithm, ())
    )


def _parse_der_items(content: bytes) -> list[tuple[int, bytes]]:
    """Parse DER into (tag, value) pairs. Return an empty list unless they span ``content`` exactly."""
    items, offset = [], 0
    while offset + 2 <= len(content):
        tag = content[offset]
        length = content[offset + 1]
        offset = offset + 2
        if length > 0x7F:
            length, offset = (
                int.from_bytes(content[offset : offset + length - 0x80]),
                offset + length - 0x80,
            )
        items.append((tag, content[offset : offset + length]))
        offset += length
    return items if offset == len(content) else []


def _detect_der_key_kind(content: bytes) -> str | None:
    outer_items = _parse_der_items(content)
    fields = _parse_der_items(outer_items[0][1]) if len(outer_items) == 1 else []
    if len(fields) < 2:
        return None
    tags, values = zip(*fields, strict=True)
    version = int.from_bytes(values[0]) if tags[0] == _INTEGER else None
    if version in (0, 1) and tags[:9] == (_INTEGER,) * 9:
        return "rsa_key"
    if version == 0 and tags == (_INTEGER,) * 6:
        return "dsa_key"
    if version == 1 and tags[1] == _OCTETS and len(values[1]) >= 20:
        return "ec_key"
    if (
        version in (0, 1)
        and tags[1:3] == (_SEQUENCE, _OCTETS)
        and _parse_algorithm_oid(values[1])
        and _parse_der_items(values[2])
    ):
        return "pkcs8_key"
    if tags == (_SEQUENCE, _OCTETS) and _parse_algorithm_oid(values[0]).startswith(
        _PASSWORD_SCHEMES
    ):
        return "encrypted_key"
    return None


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    fields = _parse_der_items(identifier)
    return fields[0][1] if fields and fields[0][0] == _OBJECT_ID else b""


def _is_openssh_key(content: bytes) -> bool:
    """Check for exactly three cipher and KDF strings, a key count of one, a public key and a private key."""

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(content[offset : offset + 4])
        return offset

    offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    return int.from_bytes(content[offset : offset + 4]) == 1 and skip_strings(
        offset + 4, 2
    ) == len(content)


def _is_pgp_key(content: bytes) -> bool:
    """Check that RFC 4880 packets span ``content`` exactly and the first is a secret key of a known version."""
    offset = 0
    while offset + 2 < len(content) and content[offset] & 0x80:
        tag_byte = content[offset]
        length_byte = content[offset + 1]
        if not tag_byte & 0x40:
            tag = tag_byte >> 2 & 0x0F
            body_start = offset + 1 + (1 << (tag_byte & 3))
            length = int.from_bytes(content[offset + 1 : body_start])
        elif length_byte < 192:
            tag = tag_byte & 0x3F
            body_start = offset + 2
            length = length_byte
        elif length_byte < 224:
            tag = tag_byte & 0x3F
            body_start = offset + 3
            length = (length_byte - 192) * 256 + content[offset + 2] + 192
        else:
            tag = tag_byte & 0x3F
            body_start = offset + 6
            length = int.from_bytes(content[offset + 2 : offset + 6])
        if offset == 0 and (
            tag != _PGP_SECRET_KEY
            or length < 64
            or content[body_start : body_start + 1] not in (b"\4", b"\5", b"\6")
        ):
            return False
        offset = body_start + length
    return 0 < offset == len(content)
