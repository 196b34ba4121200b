"""Detect and mask personal data (PII), including credentials.

Patterns find candidate spans, validators confirm them, and context words adjust the score. Every pattern runs in linear
time, even on long runs of letters or digits. The input is processed in a single scan.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from sigsift.llm import credentials
from sigsift.llm.texts import with_text_metrics

CONTEXT_CHARACTERS = 40
CONTEXT_BONUS = 0.3
CONTEXT_PENALTY = 0.2
MIN_SCORE = 0.4

# Words suggesting that a number is a non-personal identifier or dummy data.
NON_PII_CONTEXT_WORDS = frozenset(
    "build dummy example invoice isbn order release sample serial sku test version".split()
)

# Country codes by IBAN length. Covers the Single Euro Payments Area and some other countries.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE VA",
    23: "AE GI IL",
    24: "AD CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}

SPAN_TYPE = "struct<kind: string, start: long, end: long, score: double>"

# Matches a digit, one of "@:=_", or an uppercase letter inside a word.
_PREFILTER_REGEX = re.compile(rb"[0-9@:=_A-Z](?<![^A-Za-z][A-Z])")
_CONTEXT_WORD_REGEX = re.compile(r"[^\W\d_]+")
_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_REGEX = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IBAN_CHECK_DIGITS_REGEX = re.compile(r"[0-9](?<=\b[A-Z]{2}[0-9])[0-9]")
_IBAN_ACCOUNT_REGEXES = {
    country: re.compile(rf"(?: ?[A-Z0-9]){{{length - 4}}}\b")
    for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
    for country in countries.split()
}


class Span(NamedTuple):
    """A detected text span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


def _extract_digits(candidate: str) -> str:
    return "".join(filter(str.isdigit, candidate))


def passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_card(candidate: str) -> bool:
    digits = _extract_digits(candidate)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(candidate: str) -> bool:
    return 9 <= len(_extract_digits(candidate)) <= 15


def _is_ipv4(candidate: str) -> bool:
    octets = (octet.lstrip("0") for octet in candidate.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(candidate: str) -> bool:
    try:
        ipaddress.IPv6Address(candidate)
    except ValueError:
        return False
    return sum(map(bool, candidate.split(":"))) >= 3


def _is_social_security_number(candidate: str) -> bool:
    area, group, serial = map(int, candidate.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _find_match_spans(pattern: re.Pattern, text: str) -> Iterator[tuple[int, int]]:
    return (match.span() for match in pattern.finditer(text))


def make_regex_finder(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    """Return a function that yields the spans of the leftmost non-overlapping matches of ``pattern``."""
    return partial(_find_match_spans, re.compile(pattern))


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield ``mailbox@domain`` spans. Matches the domain first, since searching for the mailbox would be quadratic."""
    min_start = 0
    for domain in _DOMAIN_REGEX.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield start, domain.end()


def _find_ibans(text: str) -> Iterator[tuple[int, int]]:
    """Yield candidate IBAN spans: a country code, two check digits and an account number of that country's length."""
    for check_digits in _IBAN_CHECK_DIGITS_REGEX.finditer(text):
        start = check_digits.start() - 2
        pattern = _IBAN_ACCOUNT_REGEXES.get(text[start : start + 2])
        if pattern and (account := pattern.match(text, check_digits.end())):
            yield start, account.end()


@dataclass(frozen=True)
class Recognizer:
    """Detector for one kind of personal data.

    ``score`` is the base score of a validated span, and ``context`` lists the words that boost it. A ``fallback``
    recognizer only reports spans that earlier recognizers have not fully covered.
    """

    kind: str
    propose: Callable[[str], Iterable[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    context: str
    fallback: bool = False

    def spans(self, text: str) -> Iterator[Span]:
        for start, end in self.propose(text):
            if self.confirm(text[start:end]):
                context_text = f"{text[max(start - CONTEXT_CHARACTERS, 0) : start]} {text[end : end + CONTEXT_CHARACTERS]}"
                words = set(_CONTEXT_WORD_REGEX.findall(context_text.lower()))
                bonus = CONTEXT_BONUS * (not words.isdisjoint(self.context.split()))
                penalty = CONTEXT_PENALTY * (
                    not words.isdisjoint(NON_PII_CONTEXT_WORDS)
                )
                yield Span(
                    self.kind,
                    start,
                    end,
                    round(min(max(self.score + bonus - penalty, 0.0), 1.0), 6),
                )


_CARD_CONTEXT_WORDS = "amex card carte credit cvv debit expires karte kreditkarte mastercard payment tarjeta visa"
_PHONE_CONTEXT_WORDS = "call cell fax handy mobile móvil phone portable tel telefon telephone teléfono téléphone"
_IP_CONTEXT_WORDS = "address adresse client dirección host ip ipv login server"
_SECRET_CONTEXT_WORDS = (
    "accesstoken apikey auth authorization bearer clave clientsecret clé contraseña credential credentials key passwd "
    "password passwort pwd schlüssel secret secretkey token"
)

# The first four base scores are high enough that the context penalty cannot drop them below MIN_SCORE. Lookbehinds
# come after a pattern's first character, so the regex engine can skip ahead to that character.
RECOGNIZERS = (
    Recognizer(
        "email",
        _find_emails,
        bool,
        0.8,
        "contact correo courriel email mail mailto reply write",
    ),
    Recognizer(
        "ip",
        make_regex_finder(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        _is_ipv4,
        0.6,
        _IP_CONTEXT_WORDS,
    ),
    Recognizer(
        "card",
        make_regex_finder(r"[0-9](?:[ -]?[0-9])++"),
        _is_card,
        0.7,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone,
        0.6,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        _find_ibans,
        passes_mod_97,
        0.8,
        "account bank compte cuenta iban konto transfer",
    ),
    Recognizer(
        "ssn",
        make_regex_finder(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_social_security_number,
        0.4,
        "security social ssn taxpayer",
        fallback=True,
    ),
    Recognizer(
        "ipv6",
        make_regex_finder(
            r"[23fF](?<![\w:].)[0-9A-Fa-f]{3}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"
        ),
        _is_ipv6,
        0.6,
        _IP_CONTEXT_WORDS,
    ),
    # Card numbers from the major networks that are adjacent to other digits, such as an expiry date.
    Recognizer(
        "card_in_digits",
        make_regex_finder(
            r"[3-6](?<!\w.)[0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{3,4}\b"
        ),
        _is_card,
        0.5,
        _CARD_CONTEXT_WORDS,
        fallback=True,
    ),
    Recognizer(
        "local_phone",
        make_regex_finder(
            r"[(0-9](?<![\w+-].)[0-9]{1,4}\)?(?:[ ./-][0-9]{2,8}){1,4}\b"
        ),
        _is_phone,
        0.2,
        _PHONE_CONTEXT_WORDS,
        fallback=True,
    ),
    Recognizer(
        "private_key",
        make_regex_finder(credentials.PRIVATE_KEY_PATTERN),
        bool,
        0.9,
        _SECRET_CONTEXT_WORDS,
    ),
    Recognizer(
        "access_token",
        credentials.access_tokens,
        credentials.is_varied,
        0.7,
        _SECRET_CONTEXT_WORDS,
    ),
    Recognizer(
        "web_token",
        make_regex_finder(credentials.JWT_PATTERN),
        credentials.is_web_token,
        0.7,
        _SECRET_CONTEXT_WORDS,
    ),
    Recognizer(
        "password",
        credentials.url_passwords,
        credentials.is_no_placeholder,
        0.7,
        _SECRET_CONTEXT_WORDS,
    ),
    # Checksums also have high entropy, so these values are only reported near a secret-related context word.
    Recognizer(
        "secret",
        credentials.assigned_values,
        credentials.looks_random,
        0.3,
        _SECRET_CONTEXT_WORDS,
        fallback=True,
    ),
)


def find_spans(
    text: str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> list[Span]:
    """Return the spans detected in ``text``, ordered by recognizer and then by start offset."""
    spans, covered = [], bytearray(len(text))
    for recognizer in recognizers:
        for span in recognizer.spans(text):
            if span.score >= min_score and not (
                recognizer.fallback and all(covered[span.start : span.end])
            ):
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
                spans.append(span)
    return spans


def mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a placeholder such as ``<EMAIL>``. Overlapping spans merge and use the first's kind."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    mask: bool = False,
    text: str = "text",
) -> DataFrame:
    """Add a ``personal_data`` column of detected spans and, if ``mask`` is set, a redacted ``masked_text`` column.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``score`` of at least
    ``min_score``. Spans are ordered by recognizer and then by start offset, and spans of different kinds may overlap.
    Candidates that fail validation are dropped, not truncated.

    Null text is treated as empty and has no spans. Texts are scanned in full regardless of length. All rows are kept,
    including duplicates, and empty input produces empty output. Existing columns with the output names are overwritten;
    all other columns pass through unchanged, including nulls.
    """
    # Every built-in recognizer requires one of a few characters, so texts without any are skipped after one search.
    prefilter = (
        _PREFILTER_REGEX if set(recognizers) <= set(RECOGNIZERS) else re.compile(b"")
    )

    def scan_batch(texts: pa.Array) -> tuple[list, ...]:
        contents = texts.to_pylist()
        spans = [
            (
                find_spans(content.decode(errors="replace"), recognizers, min_score)
                if prefilter.search(content)
                else []
            )
            for content in contents
        ]
        masked = (
            mask_spans(content.decode(errors="replace"), doc_spans)
            for content, doc_spans in zip(contents, spans)
        )
        return (spans, list(masked)) if mask else (spans,)

    return with_text_metrics(
        docs,
        text,
        scan_batch,
        f"personal_data array<{SPAN_TYPE}>" + ", masked_text string" * mask,
    )
