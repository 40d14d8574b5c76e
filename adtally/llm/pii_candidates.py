"""Rule-based PII detection, candidate span generation and feature extraction for the PII classifier.

Every scan runs in time linear in the text length, even on long runs of letters or digits.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Iterator

from adtally.llm.spans import Span

STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STRICT_KINDS, "ssn", "iban")

# Keywords that typically precede each kind of PII. Those under "other" precede numbers that are not PII.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "correo", "courriel"),
    "ip": ("ip", "ipv6", "host", "server", "client", "address"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "karte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "other": (
        "order",
        "invoice",
        "isbn",
        "version",
        "serial",
        "tracking",
        "ref",
        "total",
        "date",
        "build",
        "sku",
    ),
}

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IPV4_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGIT_SEQUENCE_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTL_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_NUMERIC_RUN_PATTERN = re.compile(r"[+(0-9][ ().0-9-]*+")
_DIGIT_GROUP_PATTERN = re.compile(r"[+(]?[0-9]++")
_MAX_DIGIT_GROUPS = 7
_AT_PATTERN = re.compile(r" ?(?:@|[\[({](?:at|AT)[\])}]) ?| (?:at|AT) ")
_LOCAL_PART_PATTERN = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}\Z")
_DOT_PATTERN = r"(?:\.| ?[\[({](?:dot|DOT)[\])}] ?| (?:dot|DOT) )"
_FIRST_LABEL = re.compile(r"[\w-]{1,63}+")
_NEXT_LABEL = re.compile(_DOT_PATTERN + r"[\w-]{1,63}+")
_IPV6_PATTERN = re.compile(
    r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
)
_IBAN_START = re.compile(r"\b[A-Z]{2}[0-9]{2}")
_IBAN_GROUP = re.compile(r" ?[A-Z0-9]{1,4}")
_KEYWORD_PATTERNS = [
    re.compile(rf"\b(?:{'|'.join(keywords)})\b")
    for keywords in CONTEXT_KEYWORDS.values()
]
_DATE_PATTERN = re.compile(
    r"(?:19|20)\d\d[-.][01]\d[-.][0-3]\d|[0-3]\d[-.][01]\d[-.](?:19|20)\d\d\b|[12]\d{3}-[12]\d{3}\b"
)
_SSN_PATTERN = re.compile(r"\d{3}([- ])\d\d\1\d{4}")
_DIGIT_BEFORE = re.compile(r"(?:\d[ ().,:/-]{0,2}|[+(])\Z")
_DIGIT_AFTER = re.compile(r"[ ().,:/-]{0,2}\d")
_CONTEXT_CHARS = 32

# Matches every text that contains a strict or candidate span, so non-matching texts can be skipped.
PII_PREFILTER_PATTERN = r"[0-9@]|[\[({](at|AT)[\])}]| (at|AT) \S+(\.\S| [\[({]?(dot|DOT)|[\[({](dot|DOT))|:[A-Fa-f]{0,4}:"


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the IBAN's mod-97 checksum, which is 1 when the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def find_strict_spans(text: str) -> Iterator[Span]:
    """Yield PII spans found by rules alone: for each kind, the leftmost non-overlapping matches that pass validation.

    Covers plain email addresses, IPv4 addresses with octets up to 255, card numbers of 16 to 19 digits that pass
    the Luhn check, and phone numbers of 8 to 15 digits with a leading plus sign.
    """
    cursor = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARS))
        cursor = domain.end() if start < domain.start() else domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
    for numeric_run in _NUMERIC_RUN_PATTERN.finditer(text):
        for match in _IPV4_PATTERN.finditer(text, *numeric_run.span()):
            if all(
                len(octet := raw.lstrip("0")) <= 3 and int(octet or 0) <= 255
                for raw in match[0].split(".")
            ):
                yield Span("ip", *match.span())
        for match in _DIGIT_SEQUENCE_PATTERN.finditer(text, *numeric_run.span()):
            if 16 <= len(digits := _extract_digits(match[0])) <= 19 and passes_luhn(
                digits
            ):
                yield Span("card", *match.span())
        for match in _INTL_PHONE_PATTERN.finditer(text, *numeric_run.span()):
            if 8 <= len(_extract_digits(match[0])) <= 15:
                yield Span("phone", *match.span())


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield every span that loosely matches a PII format. Candidates may overlap, and most are false positives."""
    yield from _find_email_candidates(text)
    yield from _find_number_candidates(text)
    if ":" in text:
        yield from (Span("ip", *match.span()) for match in _IPV6_PATTERN.finditer(text))


def features(text: str, span: Span) -> list[float]:
    """Return the feature vector for a candidate span, describing its format and surrounding context."""
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start].lower()
    after = text[span.end : span.end + _CONTEXT_CHARS]
    group_lengths = [len(group) for group in re.findall("[0-9]+", value)] or [0]
    digits = _extract_digits(value)
    last_token = re.split(r"\W", value)[-1]
    return [
        *(span.kind == kind for kind in KINDS),
        len(value),
        len(digits),
        int(digits[:1] or -1),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        *(value.count(separator) for separator in " -.:+@"),
        abs(value.count("(") - value.count(")")),
        sum(map(value.count, "([{")),
        "dot" in value.lower(),
        len(last_token) * last_token.isalpha(),
        last_token.istitle(),
        _is_well_formed(span.kind, value, digits),
        bool(_DATE_PATTERN.match(value)),
        *(
            max(
                (match.end() - len(before) for match in pattern.finditer(before)),
                default=-_CONTEXT_CHARS,
            )
            for pattern in _KEYWORD_PATTERNS
        ),
        bool(_DIGIT_BEFORE.search(before[-3:])),
        bool(_DIGIT_AFTER.match(after)),
        bool(_NEXT_LABEL.match(after)),
        before.rstrip().endswith(("$", "€", "£", "#")),
    ]


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_well_formed(kind: str, value: str, digits: str) -> bool:
    if kind == "card":
        return passes_luhn(digits)
    if kind == "ssn":
        return bool(_SSN_PATTERN.fullmatch(value))
    if kind == "iban":
        return iban_remainder(value.replace(" ", "")) == 1
    if kind == "ip":
        try:
            ipaddress.ip_address(value)
        except ValueError:
            return False
    return True


def _find_email_candidates(text: str) -> Iterator[Span]:
    """Yield email candidates, including those obfuscated with spaces or a spelled-out "at" or "dot".

    One candidate ends at each domain label after the first.
    """
    for at_match in _AT_PATTERN.finditer(text):
        label = _FIRST_LABEL.match(text, at_match.end())
        while label and (
            label := _NEXT_LABEL.match(text, label.end(), at_match.end() + 255)
        ):
            if local_part := _LOCAL_PART_PATTERN.search(
                text, max(at_match.start() - 64, 0), at_match.start()
            ):
                yield Span("email", local_part.start(), label.end())


def _find_number_candidates(text: str) -> Iterator[Span]:
    """Yield IBAN candidates and each sequence of adjacent digit groups, once per kind whose length it matches."""
    for numeric_run in _NUMERIC_RUN_PATTERN.finditer(text):
        yield from _find_iban_candidates(text, max(numeric_run.start() - 2, 0))
        groups = list(_DIGIT_GROUP_PATTERN.finditer(text, *numeric_run.span()))
        for index, first_group in enumerate(groups):
            start, n_digits = first_group.start(), 0
            if start and text[start - 1].isalpha() and text[start - 1].isascii():
                continue
            for n_groups, last_group in enumerate(
                groups[index : index + _MAX_DIGIT_GROUPS], 1
            ):
                end, n_digits = last_group.end(), n_digits + len(
                    last_group[0].lstrip("+(")
                )
                if (
                    n_digits > 19
                    or end - start > 40
                    or (text[end : end + 1].isalpha() and text[end].isascii())
                ):
                    break
                matches_kind = {
                    "ip": n_groups == 4 and text.count(".", start, end) == 3,
                    "card": n_digits >= 13,
                    "phone": 7 <= n_digits <= 15,
                    "ssn": n_digits == 9,
                }
                yield from (
                    Span(kind, start, end)
                    for kind, is_match in matches_kind.items()
                    if is_match
                )


def _find_iban_candidates(text: str, start: int) -> Iterator[Span]:
    match = _IBAN_START.match(text, start)
    while match and (match := _IBAN_GROUP.match(text, match.end(), start + 42)):
        if (
            match.end() - start >= 15
            and not text[match.end() : match.end() + 1].isalnum()
        ):
            yield Span("iban", start, match.end())
