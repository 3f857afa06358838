"""Tests for secret detection and redaction. All credentials and account numbers are synthetic."""

import string
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df
from tests.compare import collect_rows
from tests.llm import plain
from timebraid.llm import redact_secrets
from timebraid.llm.secret_scan import scan

FRAGMENTS = [
    *(
        "token",
        "ToKeN",
        "toKen",
        "secret",
        "passwd",
        "password",
        "API_KEY",
        "apikey",
        "oken",
        "AKIA",
        "akia",
    ),
    *(
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "é",
        "\U0001f600",
        "ab",
        "Z9Z9Z9Z9",
        "0123456789ab",
        "-._/+",
    ),
]


def make_token_with_checksum(prefix: str) -> str:
    body = "MadeUp" * 5
    alphabet = string.digits + string.ascii_uppercase + string.ascii_lowercase
    return (
        prefix
        + body
        + "".join(
            alphabet[zlib.crc32(body.encode()) // 62**power % 62]
            for power in reversed(range(6))
        )
    )


@settings(max_examples=1_000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, "token=", "0123456789ab" * 2, "AKIAZ9Z9Z9Z9"]),
        max_size=25,
    ).map("".join)
)
def test_prefiltered_scan_matches_reference(text):
    assert [finding[:3] for finding in scan(text)] == plain.find_generic_secrets(text)


def test_match_below_min_length_still_consumes_input():
    assert scan("token=token =abcdefgh") == []


@pytest.mark.parametrize(
    "kind, text",
    [
        ("github", make_token_with_checksum("ghp_")),
        ("npm", make_token_with_checksum("npm_")),
        ("card", "Card number: 4111 1111 1111 1111"),
        ("iban", "IBAN: GB82 WEST 1234 5698 7654 32"),
    ],
)
def test_detection_requires_valid_checksum(kind, text):
    assert [finding[:3] for finding in scan(f"é {text}.")] == [(kind, 2, 2 + len(text))]
    assert scan(text[:-1] + "7") == []


@pytest.mark.parametrize(
    "kind, secret, after",
    [
        ("card", "card 4111 1111 1111 1111", " 12/25"),
        ("card", "visa 4111111111111111", " 123"),
        ("iban", "IBAN BE68 5390 0754 7034", " BANK EUR"),
    ],
)
def test_checksum_determines_end_of_space_separated_number(kind, secret, after):
    assert [finding[:3] for finding in scan(secret + after)] == [(kind, 0, len(secret))]


@pytest.mark.parametrize(
    "label, body",
    [
        ("PRIVATE KEY", r"\nbWFkZSB1cA==\n"),
        (
            "RSA PRIVATE KEY",
            "\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\nbWFkZSB1cA==\n",
        ),
        ("PGP PRIVATE KEY BLOCK", "\nVersion: 1.0\n\nbWFkZSB1cA==\n"),
    ],
)
def test_detects_private_keys_with_headers_and_inside_json(label, body):
    key = f"-----BEGIN {label}-----{body}-----END {label}-----"
    assert [finding[:3] for finding in scan(f'"{key}"')] == [
        ("private_key", 1, 1 + len(key))
    ]
    assert scan(key.replace("PRIVATE", "PUBLIC")) == []


def test_redacts_secrets_and_preserves_surrounding_text(spark):
    key = "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    cases = [
        (
            f'\U0001f600 token = "{"ab12" * 10}" and AKIA{"X" * 16}.',
            '\U0001f600 token = "[SECRET]" and [SECRET].',
        ),
        (f"key:\n{key}\n", "key:\n[SECRET]\n"),
        ("f" * 1_000_000, "[SECRET]"),
        ("a token of thanks", "a token of thanks"),
        (None, None),
    ]
    redacted_df = redact_secrets(make_df(spark, cases, "text string, redacted string"))
    assert collect_rows(redacted_df.drop("secrets")) == [
        (expected, expected) for _, expected in cases
    ]
    assert not any(scan(expected or "") for _, expected in cases)
