"""PII detection and masking by anchor expansion.

A single Aho-Corasick pass finds the anchors in a text: at-signs, digits, URL schemes and keywords.
A small parser then expands each anchor to the boundaries of a value and validates it. Every parser
resumes where its last match ended, so the runtime stays linear in the text length.
"""

import ipaddress
from collections.abc import Callable
from functools import cached_property
from itertools import product
from string import ascii_lowercase, digits
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from shoalmesh.llm.batches import Columns, add_computed_columns

# Basic kinds are detected by format alone. The rest need context such as a URL scheme or keyword.
BASIC_PII_KINDS = ("email", "ip", "card", "phone")
PII_KINDS = (
    *BASIC_PII_KINDS,
    "login",
    "secret",
    "account",
    "phone_link",
    "ipv6",
    "street",
)

_ALPHANUMERIC = ascii_lowercase + digits
# Keywords that precede a secret, and the well-known prefixes of common access tokens.
_SECRET_KEYWORDS = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "api-key",
    "apikey",
)
_TOKEN_PREFIXES = ("akia", "ghp_", "gho_", "sk_live_", "xoxb-", "xoxp-")
# Keywords that precede an account or ID number, and labels allowed between keyword and number.
_ACCOUNT_KEYWORDS = ("account", "acct", "ssn", "social security", "passport")
_NUMBER_LABELS = ("number", "no", "id", "is")
_STREET_SUFFIXES = ("street", "avenue", "road", "lane", "drive", "boulevard")
_MAX_STREET_ADDRESS_LENGTH = 60

_PII_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long>>, masked_text string"
)


def detect_pii(docs: DataFrame) -> DataFrame:
    """Add the detected PII `spans` and the `masked_text` to each document.

    A span has a kind from `PII_KINDS`, a start and an exclusive end, in code points. Spans are
    sorted by start, then by kind. Spans of different kinds may overlap, in which case they are
    masked by a single placeholder such as `<EMAIL>`. A candidate that fails validation is discarded
    entirely.

    Rows are processed independently, so duplicate rows and empty tables need no special handling.
    Null or empty text has no spans and is returned unchanged as the masked text. Existing `spans`
    and `masked_text` columns are overwritten.
    """
    return add_computed_columns(docs, _PiiScanner(), _PII_SCHEMA)


def mask_pii(docs: DataFrame) -> DataFrame:
    """Replace `text` with the masked text from `detect_pii`, preserving all rows and columns."""
    scanner = _PiiScanner()
    return add_computed_columns(docs, lambda texts: scanner(texts)[1:], "text string")


class _Match(NamedTuple):
    """The span consumed by a parser, and whether it passed validation."""

    start: int
    end: int
    valid: bool


# Parser arguments: the normalized text, the anchor's start (`at`) and end (`after`), and the
# minimum start offset the parser may return (`floor`).
_Parser = Callable[[str, int, int, int], _Match | None]


class _PiiScanner:
    def __call__(self, texts: pa.Array) -> Columns:
        texts = texts.to_pylist()
        spans = [self._spans(text or "") for text in texts]
        return [spans, list(map(_mask_spans, texts, spans))]

    def _spans(self, text: str) -> list[tuple[str, int, int]]:
        # Replace each non-ASCII character with a single "?" to preserve offsets.
        normalized = text.encode("ascii", "replace").lower().decode()
        resume_offsets: dict[_Parser, int] = {}
        matches = set()
        for last_index, (length, kind, parse) in self._anchors.iter(normalized):
            start, floor = last_index + 1 - length, resume_offsets.get(parse, 0)
            if start >= floor and (
                match := parse(normalized, start, last_index + 1, floor)
            ):
                resume_offsets[parse] = match.end
                if match.valid:
                    matches.add((match.start, PII_KINDS.index(kind), match.end))
        return [(PII_KINDS[kind], start, end) for start, kind, end in sorted(matches)]

    @cached_property
    def _anchors(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for kind, parse, anchors in (
            ("email", _parse_email, ["@"]),
            ("ip", _parse_ipv4, map(".".join, product(digits, repeat=2))),
            ("card", _parse_card_number, digits),
            ("phone", _parse_phone, ("+" + digit for digit in digits)),
            ("login", _parse_url_credentials, ["://"]),
            ("secret", _parse_secret_assignment, _SECRET_KEYWORDS),
            ("secret", _parse_prefixed_token, _TOKEN_PREFIXES),
            ("account", _parse_account_number, _ACCOUNT_KEYWORDS),
            ("account", _parse_iban, ["iban"]),
            ("phone_link", _parse_phone_link, ["tel:", "sms:"]),
            ("ipv6", _parse_ipv6, ["::", *(digit + ":" for digit in digits)]),
            (
                "street",
                _parse_street_address,
                (" " + suffix for suffix in _STREET_SUFFIXES),
            ),
        ):
            for anchor in anchors:
                automaton.add_word(anchor, (len(anchor), kind, parse))
        automaton.make_automaton()
        return automaton


def _mask_spans(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    if not spans:
        return text
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _parse_email(text: str, at: int, after: int, floor: int) -> _Match | None:
    """Parse an email address: a local part and a domain of two or more labels."""
    start = _skip_chars_backward(text, at, _ALPHANUMERIC + "._%+-", floor)
    labels = _read_dotted_parts(text, after, _ALPHANUMERIC + "-", len(text))
    if start == at or len(labels) < 2:
        return None
    return _Match(start, after + len(".".join(labels)), True)


def _parse_ipv4(text: str, at: int, after: int, floor: int) -> _Match | None:
    """Parse an IPv4 address: four dot-separated octets of at most 255."""
    start = _skip_chars_backward(text, at, digits, floor)
    octets = _read_dotted_parts(text, start, digits, 4)
    if len(octets) < 4:
        return None
    in_range = all(
        not octet[:-3].strip("0") and int(octet[-3:]) <= 255 for octet in octets
    )
    return _Match(start, start + len(".".join(octets)), in_range)


def _parse_card_number(text: str, at: int, after: int, floor: int) -> _Match:
    """Parse 14 to 19 digits that pass the Luhn check, allowing single spaces or hyphens."""
    end = _skip_chars(text, at, digits)
    while _is_char_in(text, end, " -") and _is_char_in(text, end + 1, digits):
        end = _skip_chars(text, end + 1, digits)
    card_digits = _extract_digits(text[at:end])
    if not 14 <= len(card_digits) <= 19:
        return _Match(at, end, False)
    doubled = (sum(divmod(2 * digit, 10)) for digit in card_digits[-2::-2])
    return _Match(at, end, (sum(card_digits[::-2]) + sum(doubled)) % 10 == 0)


def _parse_phone(text: str, at: int, after: int, floor: int) -> _Match:
    """Parse an international phone number: a plus sign and 10 to 15 digits."""
    end = _find_number_end(text, after, " ().-")
    return _Match(at, end, 10 <= len(_extract_digits(text[at:end])) <= 15)


def _parse_phone_link(text: str, at: int, after: int, floor: int) -> _Match:
    """Parse the number in a tel: or sms: link that has no country code."""
    start = _skip_chars(text, after, " ")
    end = _find_number_end(text, start, " ().-")
    valid = (
        _is_word_start(text, at) and 7 <= len(_extract_digits(text[start:end])) <= 15
    )
    return _Match(start, end, valid)


def _parse_url_credentials(text: str, at: int, after: int, floor: int) -> _Match:
    """Parse the user:password between a URL's scheme and host."""
    end = _skip_chars(text, after, _ALPHANUMERIC + "-._~%!$&'()*+,;=:")
    return _Match(after, end, _is_char_in(text, end, "@") and ":" in text[after:end])


def _parse_secret_assignment(
    text: str, at: int, after: int, floor: int
) -> _Match | None:
    """Parse the value in `key = value` or `"key": "value"`, rejecting short or alphabetic ones."""
    operator_pos = _skip_chars(text, after, " \"'")
    if not _is_char_in(text, operator_pos, "=:"):
        return None
    start = _skip_chars(text, operator_pos + 1, " \"'")
    end = _skip_chars_backward(
        text, _skip_chars(text, start, _ALPHANUMERIC + "-._~+/=!@#$%^*"), ".", start
    )
    return _Match(start, end, end - start >= 8 and not text[start:end].isalpha())


def _parse_prefixed_token(text: str, at: int, after: int, floor: int) -> _Match | None:
    """Parse an access token: a known prefix followed by at least 16 characters."""
    if not _is_word_start(text, at):
        return None
    end = _skip_chars(text, after, _ALPHANUMERIC + "-_")
    return _Match(at, end, end - after >= 16)


def _parse_account_number(text: str, at: int, after: int, floor: int) -> _Match:
    """Parse 6 to 20 digits following a keyword such as "account no."."""
    start = _find_value_start(text, after)
    end = _find_number_end(text, start, " -")
    valid = (
        _is_word_start(text, at) and 6 <= len(_extract_digits(text[start:end])) <= 20
    )
    return _Match(start, end, valid)


def _parse_iban(text: str, at: int, after: int, floor: int) -> _Match | None:
    """Parse an IBAN: 15 to 34 alphanumerics, optionally grouped, that pass the ISO 7064 check."""
    start = end = _find_value_start(text, after)
    if not (
        text[start : start + 2].isalpha() and text[start + 2 : start + 4].isdigit()
    ):
        return None
    while (group_end := _skip_chars(text, end + 1, _ALPHANUMERIC)) > end + 1:
        end, iban = group_end, text[start:group_end].replace(" ", "")
        if len(iban) > 34 or not iban.isalnum():
            break
        number = "".join(str(int(char, 36)) for char in iban[4:] + iban[:4])
        if len(iban) >= 15 and int(number) % 97 == 1:
            return _Match(start, end, True)
    return _Match(start, _skip_chars(text, start, _ALPHANUMERIC), False)


def _parse_ipv6(text: str, at: int, after: int, floor: int) -> _Match:
    """Parse an IPv6 address, requiring three or more groups to exclude scope operators in code."""
    chars = digits + "abcdef:"
    start = _skip_chars_backward(text, at, chars, floor)
    end = _skip_chars(text, after, chars)
    groups = [group for group in text[start:end].split(":") if group]
    if (
        len(groups) < 3
        or not _is_word_start(text, start)
        or _is_char_in(text, end, _ALPHANUMERIC)
    ):
        return _Match(start, end, False)
    try:
        ipaddress.IPv6Address(text[start:end])
    except ValueError:
        return _Match(start, end, False)
    return _Match(start, end, True)


def _parse_street_address(text: str, at: int, after: int, floor: int) -> _Match | None:
    """Parse a house number, a street name of one or two words, and a street suffix."""
    if _is_char_in(text, after, _ALPHANUMERIC):
        return None
    floor = max(floor, at - _MAX_STREET_ADDRESS_LENGTH)
    space_pos = at
    for _ in range(2):
        name_start = _skip_chars_backward(text, space_pos, ascii_lowercase, floor)
        if (
            space_pos - name_start < 3
            or name_start == floor
            or text[name_start - 1] != " "
            or text[name_start:space_pos] == "the"
        ):
            return None
        space_pos = name_start - 1
        start = _skip_chars_backward(text, space_pos, digits, floor)
        if start < space_pos:
            return _Match(
                start, after, space_pos - start <= 5 and _is_word_start(text, start)
            )
    return None


def _skip_chars(text: str, pos: int, chars: str) -> int:
    """Return the end offset of the run of `chars` starting at `pos`."""
    while pos < len(text) and text[pos] in chars:
        pos += 1
    return pos


def _skip_chars_backward(text: str, pos: int, chars: str, floor: int) -> int:
    """Return the start offset of the run of `chars` ending at `pos`, bounded below by `floor`."""
    while pos > floor and text[pos - 1] in chars:
        pos -= 1
    return pos


def _is_char_in(text: str, pos: int, chars: str) -> bool:
    return 0 <= pos < len(text) and text[pos] in chars


def _is_word_start(text: str, pos: int) -> bool:
    return not _is_char_in(text, pos - 1, _ALPHANUMERIC)


def _read_dotted_parts(text: str, pos: int, chars: str, max_parts: int) -> list[str]:
    """Read up to `max_parts` runs of `chars` separated by single dots, starting at `pos`."""
    parts = []
    while len(parts) < max_parts and (end := _skip_chars(text, pos, chars)) > pos:
        parts.append(text[pos:end])
        if not _is_char_in(text, end, "."):
            break
        pos = end + 1
    return parts


def _find_number_end(text: str, pos: int, separators: str) -> int:
    """Return the offset after the last digit in the run of digits and separators at `pos`."""
    return _skip_chars_backward(
        text, _skip_chars(text, pos, digits + separators), separators, pos
    )


def _find_value_start(text: str, pos: int) -> int:
    """Return the start offset of the value, skipping punctuation and labels such as "number"."""
    pos = _skip_chars(text, pos, " :#.=")
    for label in _NUMBER_LABELS:
        if text.startswith(label, pos) and _is_char_in(text, pos + len(label), " :#.="):
            pos = _skip_chars(text, pos + len(label), " :#.=")
    return pos


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in digits]
