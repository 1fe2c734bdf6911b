"""Find PII spans in a single text: validated base spans, and candidate spans for the classifier.

Offsets are in code points, and end offsets are exclusive. Every search runs in linear time.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "secret", "address", "name")

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_CAPITAL = "[A-ZÀ-ÖØ-Þ]"
_SMALL = "[a-zß-öø-ÿ]"
_AT = r" ?[\[({]at[\])}] ?"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
_OBFUSCATED_AT = re.compile(r"at[\])}]|AT[\])}]")
_OBFUSCATED_EMAIL = re.compile(
    rf"(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)+", re.IGNORECASE
)
_NAME = re.compile(rf"{_CAPITAL}(?<!\w.){_SMALL}++ (?=({_CAPITAL}{_SMALL}++)\b)")
_DIGIT_CONTEXT = re.compile(r"[0-9](?:[^0-9\n]{0,80}+[0-9])*+[^0-9\n]{0,80}+\S*+")
_LOOKBEHIND_CHARS = 80
_NUMERIC_PATTERNS = {
    "ip": r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
    "card": r"(?<![\w.-])(?:[0-9]{13,15}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})(?![\w-])",
    "phone": r"(?<![\w.+-])(?<![0-9] )(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-]?)"
    r"(?:[0-9]{2,4}[ .-]?){1,3}[0-9]{2,4}(?![\w-]|[ .][0-9])",
    "national_id": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
    "secret": r"(?<![\w/+-])(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]{8,}+",
    "address": rf"\b[0-9]{{1,5}}(?: {_CAPITAL}{_SMALL}++){{2,4}}\b",
}
_NUMERIC_CANDIDATES = {
    kind: re.compile(pattern) for kind, pattern in _NUMERIC_PATTERNS.items()
}


class Span(NamedTuple):
    """A character range in a text and its confirmed or candidate PII kind."""

    kind: str
    start: int
    end: int


def find_base_spans(text: str) -> Iterator[Span]:
    """Yield well-formed emails, IPv4 addresses, card numbers and international phone numbers.

    Each kind is matched left to right without overlaps. A match that fails validation is
    discarded, and its substrings are not retried.
    """
    yield from _find_emails(text)
    if first_digit := _DIGIT.search(text):
        rules = (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        )
        for kind, pattern, is_valid in rules:
            matches = pattern.finditer(text, max(first_digit.start() - 1, 0))
            yield from (
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            )


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield all spans that loosely match a PII pattern. Candidates may overlap."""
    for match in _NAME.finditer(text):
        if match[0][:-1] != match[1]:
            yield Span("name", match.start(), match.end(1))
    if any(bracket in text for bracket in "])}") and _OBFUSCATED_AT.search(text):
        yield from (
            Span("email", *match.span()) for match in _OBFUSCATED_EMAIL.finditer(text)
        )
    prev_end = 0
    for region in _DIGIT_CONTEXT.finditer(text):
        for kind, pattern in _NUMERIC_CANDIDATES.items():
            matches = pattern.finditer(
                text, max(region.start() - _LOOKBEHIND_CHARS, prev_end), region.end()
            )
            yield from (Span(kind, *match.span()) for match in matches)
        prev_end = region.end()


def extract_digits(value: str) -> str:
    """Return only the ASCII digits in `value`."""
    return "".join(_DIGIT.findall(value))


def passes_luhn(digits: str) -> bool:
    """Return whether the last digit is a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    # Scan backwards from each @ to avoid trying every character as a start position.
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = extract_digits(value)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 8 <= len(extract_digits(value)) <= 15
