"""Weak-supervision labeling functions and feature functions for candidate PII spans.

Each labeler votes 1 for PII, -1 for not PII, or 0 to abstain. No single labeler is authoritative.
"""

import ipaddress
import re
from typing import NamedTuple

from bedledger.llm.pii_spans import Span, extract_digits, passes_luhn

# Common given names and surnames in English, French, German and Spanish.
_GIVEN_NAMES = frozenset(
    "alice ana andrea andreas andrew anna anne antonio barbara bob carlos carmen charles claire "
    "daniel david elena elizabeth emily emma francisco george hans helen isabel jacques james jane "
    "javier jean jennifer jessica john jorge jose josé joseph juan julia jürgen karen karl klaus "
    "laura linda lisa lucas luis manuel maria maría marie mark martin mary matthew michael michel "
    "miguel monika nancy nicolas olivia pablo patricia paul pedro peter philippe pierre richard "
    "robert sabine sandra sarah sophie stefan susan thomas ursula william wolfgang".split()
)
_SURNAMES = frozenset(
    "anderson becker bernard brown davis doe dubois dupont durand fernández fischer garcia garcía "
    "gonzález hernández hoffmann jackson johnson jones lee lefebvre lópez martin martínez meyer "
    "miller moore moreau müller pérez petit rodríguez sánchez schmidt schneider schulz smith "
    "taylor thompson wagner weber williams wilson".split()
)
# Street suffixes, and words that indicate a name does not refer to a person.
_STREET_WORDS = frozenset(
    "alley ave avenue blvd boulevard court drive lane place rd road square st street way".split()
)
_INSTITUTION_WORDS = _STREET_WORDS | frozenset(
    "bank city college commons company corporation county foundation general group hospital inc "
    "institute license ltd national new public river school the united university version".split()
)
# Prefixes of 13- to 15-digit card numbers, access keys for well-known services, and IBANs,
# followed by common email top-level domains.
_CARD_PREFIXES = ("30", "34", "36", "37", "38", "4")
_KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xox",
)
_IBAN_COUNTRIES = tuple("AT BE CH CZ DE DK ES FI FR GB IE IT LU NL NO PL PT SE".split())
_TOP_LEVEL_DOMAINS = ("com", "de", "edu", "es", "fr", "gov", "io", "net", "org", "uk")
# Context keywords that precede each kind of PII, and those that precede non-PII identifiers.
_CUES = {
    "email": "contact correo courriel email mail write",
    "ip": "address client host ip ipv login server",
    "card": "amex card carte credit debit karte mastercard tarjeta visa",
    "phone": "call cell fax mobile móvil phone tel telefon teléfono telephone téléphone whatsapp",
    "national_id": "security social ssn taxpayer",
    "iban": "account bank compte cuenta iban konto transfer",
    "secret": "apikey auth bearer key passwd password passwort pwd secret token",
    "address": "address adresse deliver dirección live lives resides ship",
    "name": "dear dr frau herr madame monsieur mr mrs ms name named prof señor señora signed",
}
_CUE_WORDS = {kind: frozenset(words.split()) for kind, words in _CUES.items()}
_NON_PII_CUES = frozenset(
    "build checksum commit doi invoice isbn md model order patent ref revision serial sha sku "
    "ticket tracking version".split()
)

_WORD = re.compile(r"[^\W\d_]+")
_NATIONAL_PHONE = re.compile(
    r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|0\d(?:[ .]\d\d){4}|0\d{2,4}[ /-]\d{3,4} ?\d{3,4}"
)
_DATE_OR_YEARS = re.compile(
    r"(?:19|20)\d\d([ ./-]?)\d\d\1?\d\d|\d\d[./-]\d\d[./-](?:19|20)\d\d"
)
_NATIONAL_ID = re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}")
_CONTEXT_CHARACTERS, _CONTEXT_WORDS = 48, 3


class Candidate(NamedTuple):
    """A candidate span's kind, text and preceding context, plus the lowercased words of both."""

    kind: str
    value: str
    before: str
    words: list[str]
    words_before: list[str]

    @classmethod
    def at(cls, text: str, span: Span) -> "Candidate":
        """Extract a span and its preceding context from the text."""
        value = text[span.start : span.end]
        before = text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start]
        words_before = _WORD.findall(before.lower())[-_CONTEXT_WORDS:]
        return cls(span.kind, value, before, _WORD.findall(value.lower()), words_before)


def strict_format(candidate: Candidate) -> int:
    """Vote on whether the value passes the format and checksum validation for its kind."""
    value = candidate.value
    digits = extract_digits(candidate.value)
    match candidate.kind:
        case "email":
            return 1
        case "ip":
            return _vote(_is_ipv6(value))
        case "card":
            return _vote(passes_luhn(digits))
        case "phone" if _NATIONAL_PHONE.fullmatch(value):
            return 1
        case "phone":
            return -(not 7 <= len(digits) <= 12)
        case "national_id":
            return _vote(_NATIONAL_ID.fullmatch(value))
        case "iban":
            rotated = (value[4:] + value[:4]).replace(" ", "")
            return _vote(int("".join(str(int(char, 36)) for char in rotated)) % 97 == 1)
        case "secret":
            return int(len(value) >= 16 and _is_assigned(candidate))
    return 0


def rival_format(candidate: Candidate) -> int:
    """Vote against values that look like a date, a year range, a path or a placeholder."""
    value = candidate.value
    is_placeholder = len(set(filter(str.isalnum, value))) < 3
    return -bool(
        is_placeholder or _DATE_OR_YEARS.fullmatch(value) or value.count("/") > 2
    )


def known_beginning(candidate: Candidate) -> int:
    """Vote on whether the value starts with a known given name or prefix."""
    match candidate.kind:
        case "name":
            return int(candidate.words[0] in _GIVEN_NAMES)
        case "card":
            return _vote(candidate.value.startswith(_CARD_PREFIXES))
        case "iban":
            return int(candidate.value.startswith(_IBAN_COUNTRIES))
        case "secret":
            return int(
                len(candidate.value) >= 16 and candidate.value.startswith(_KEY_PREFIXES)
            )
    return 0


def known_ending(candidate: Candidate) -> int:
    """Vote on whether the value ends with a known surname, street suffix or top-level domain.

    Names containing an institution or place word get a negative vote.
    """
    match candidate.kind:
        case "name" if not _INSTITUTION_WORDS.isdisjoint(candidate.words):
            return -1
        case "name":
            return int(candidate.words[-1] in _SURNAMES)
        case "address":
            return _vote(candidate.words[-1] in _STREET_WORDS)
        case "email":
            return int(candidate.words[-1] in _TOP_LEVEL_DOMAINS)
    return 0


def announced(candidate: Candidate) -> int:
    """Vote for values preceded by a context keyword for their kind."""
    return int(not _CUE_WORDS[candidate.kind].isdisjoint(candidate.words_before))


def announced_otherwise(candidate: Candidate) -> int:
    """Vote against values preceded by a context keyword for a non-PII identifier."""
    return -(not _NON_PII_CUES.isdisjoint(candidate.words_before[-2:]))


LABELERS = (
    strict_format,
    rival_format,
    known_beginning,
    known_ending,
    announced,
    announced_otherwise,
)


def _is_assigned(candidate: Candidate) -> bool:
    return candidate.before.rstrip("\"' ").endswith(("=", ":"))


def _starts_sentence(candidate: Candidate) -> bool:
    return candidate.before.rstrip(" ")[-1:] in ".!?\n"


def _is_long(candidate: Candidate) -> bool:
    return len(candidate.value) >= 16


def _has_separators(candidate: Candidate) -> bool:
    return not candidate.value.isalnum()


FEATURE_FUNCTIONS = (_is_assigned, _starts_sentence, _is_long, _has_separators)


def _vote(passed: object) -> int:
    return 1 if passed else -1


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True
