"""Detect and redact secrets in text.

A single Aho-Corasick pass finds the keywords of all rules. Each rule's regex is evaluated only at
its keyword hits, and a match is reported only if it passes the rule's validation: the checksum
embedded in the credential, or a minimum length for formats without one.
"""

import re
import string
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from timebraid.llm.batches import with_computed_columns
from timebraid.llm.columns import to_valid_text, unique_column_name
from timebraid.llm.words import as_list

_MIN_HEX_LENGTH = 24
_KEY_LABEL = "[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?"
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_IS_HEX = bytes(character in b"0123456789abcdef" for character in range(256))


class Rule(NamedTuple):
    """A detection rule whose matches start with one of ``keywords`` (case-insensitive).

    The secret is the last capture group, or the whole match if there are no groups. ``in_blocks`` marks
    space-separated formats, whose end is ambiguous because trailing text can look like another block.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    check: Callable[[str], bool] = bool
    in_blocks: bool = False


class Finding(NamedTuple):
    """A match spanning code points ``[start, end)``. The secret itself begins at ``secret_start``."""

    kind: str
    start: int
    end: int
    secret_start: int


def _has_crc32(token: str) -> bool:
    """Check that the last 6 characters are the base62-encoded CRC-32 of the preceding 30."""
    checksum = sum(
        _BASE62.index(digit) * 62**exponent
        for exponent, digit in enumerate(reversed(token[-6:]))
    )
    return checksum == zlib.crc32(token[-36:-6].encode())


def _has_luhn_digit(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _has_mod97_digits(account: str) -> bool:
    compact = account.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _min_length_validator(min_length: int) -> Callable[[str], bool]:
    return lambda secret: len(secret) >= min_length


_HEX_RULE = Rule(
    "hex", (), re.compile("[0-9a-f]+"), _min_length_validator(_MIN_HEX_LENGTH)
)

# Generic secret patterns first, followed by the published formats of specific credentials.
RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(
            r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        _min_length_validator(6),
    ),
    Rule("access", ("akia",), re.compile("AKIA[A-Z0-9]+"), _min_length_validator(20)),
    _HEX_RULE,
    Rule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        re.compile(r"\bgh[pousr]_[A-Za-z0-9]{36}\b"),
        _has_crc32,
    ),
    Rule("npm", ("npm_",), re.compile(r"\bnpm_[A-Za-z0-9]{36}\b"), _has_crc32),
    Rule(
        "card",
        ("card", "visa", "amex"),
        re.compile(r"[A-Za-z]{4}\D{1,20}((?:\d[ -]?){12,18}\d)\b"),
        _has_luhn_digit,
        in_blocks=True,
    ),
    Rule(
        "iban",
        ("iban",),
        re.compile(
            r"\b[A-Za-z]{4}\W{1,5}([A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"
        ),
        _has_mod97_digits,
        in_blocks=True,
    ),
    Rule(
        "private_key",
        ("-----begin",),
        # The body may contain header lines, and escaped newlines when embedded in a JSON string.
        re.compile(
            rf"-----BEGIN {_KEY_LABEL}-----(?:[A-Za-z0-9+/=\s\\:,.]|-(?!-))++-----END {_KEY_LABEL}-----"
        ),
    ),
)

_RULE_ORDER = {rule.kind: index for index, rule in enumerate(RULES)}
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            name: pa.string() if name == "kind" else pa.int32()
            for name in Finding._fields
        }
    )
)
_FINDINGS_SCHEMA = (
    "secrets array<struct<kind: string, start: int, end: int, secret_start: int>>"
)


def scan(text: str) -> list[Finding]:
    """Return the secrets found in ``text``, sorted by start offset and then by order in ``RULES``."""
    # Replace each non-ASCII character with a single "?" to preserve offsets and ASCII case.
    ascii_bytes = text.encode("ascii", "replace")
    ascii_text = ascii_bytes.decode()
    findings = []
    resume_at = dict.fromkeys(_RULE_ORDER, 0)
    for rule, start in _find_keyword_hits(ascii_bytes):
        if start >= resume_at[rule.kind] and (
            match := rule.pattern.match(ascii_text, start)
        ):
            resume_at[rule.kind] = match.end()
            if valid_match := _validate_match(rule, match):
                findings.append(
                    Finding(
                        rule.kind,
                        start,
                        valid_match.end(),
                        valid_match.start(rule.pattern.groups),
                    )
                )
    return sorted(
        findings, key=lambda finding: (finding.start, _RULE_ORDER[finding.kind])
    )


def find_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add or replace the ``secrets`` column, an array of findings per row (empty for null text).

    Matches of the same kind are leftmost and never overlap each other or a match that failed validation.
    Matches of different kinds may overlap. Does not trigger a shuffle.
    """

    def scan_batch(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(map(scan, as_list(texts)), _FINDINGS_ARROW_TYPE)]

    return with_computed_columns(
        docs, to_valid_text(text_column), scan_batch, _FINDINGS_SCHEMA
    )


def redact_secrets(
    docs: DataFrame, marker: str = "[SECRET]", text_column: str = "text"
) -> DataFrame:
    """Like ``find_secrets``, but also replace each secret with ``marker``. Overlapping secrets share one marker.

    Offsets refer to the original text. Nulls and texts without secrets are left unchanged.
    """

    def scan_and_redact(texts: pa.Array) -> list[pa.Array]:
        originals = as_list(texts)
        findings = list(map(scan, originals))
        redacted = [
            _redact(text, secrets, marker) if secrets else None
            for text, secrets in zip(originals, findings)
        ]
        return [
            pa.array(findings, _FINDINGS_ARROW_TYPE),
            pa.array(redacted, pa.string()),
        ]

    temp_col = unique_column_name(docs, "redacted")
    scanned = with_computed_columns(
        docs,
        to_valid_text(text_column),
        scan_and_redact,
        f"{_FINDINGS_SCHEMA}, {temp_col} string",
    )
    return scanned.withColumn(text_column, coalesce(temp_col, text_column)).drop(
        temp_col
    )


def _validate_match(rule: Rule, match: re.Match | None) -> re.Match | None:
    """Return the match if it is valid, else None. For ``in_blocks`` rules, drop trailing blocks until it passes."""
    while match and not rule.check(match[rule.pattern.groups]):
        last_space = (
            match.string.rfind(" ", *match.span(rule.pattern.groups))
            if rule.in_blocks
            else -1
        )
        match = (
            rule.pattern.match(match.string, match.start(), last_space)
            if last_space >= 0
            else None
        )
    return match


def _redact(text: str, findings: list[Finding], marker: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted(
        (finding.secret_start, finding.end) for finding in findings
    ):
        if start >= cursor:
            parts += [text[cursor:start], marker]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _find_keyword_hits(ascii_bytes: bytes) -> Iterator[tuple[Rule, int]]:
    """Yield ``(rule, start)`` for each candidate match, in ascending offset order per rule."""
    for end_index, (rule, length) in _build_automaton().iter(
        ascii_bytes.lower().decode()
    ):
        yield rule, end_index + 1 - length
    # Hex strings have no keyword, so map every hex digit to the same byte and search for a run of it.
    hex_mask = ascii_bytes.translate(_IS_HEX) + b"\0"
    start = 0
    while (start := hex_mask.find(b"\1" * _MIN_HEX_LENGTH, start)) >= 0:
        yield _HEX_RULE, start
        start = hex_mask.index(0, start)


@cache
def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for rule in RULES:
        for keyword in rule.keywords:
            automaton.add_word(keyword, (rule, len(keyword)))
    automaton.make_automaton()
    return automaton
