"""Pattern-based detection of PII spans and candidate identifiers in text."""

import re
from collections.abc import Iterator
from string import ascii_letters, digits

RULE_KINDS = ("email", "ip", "card", "phone")

Span = tuple[str | None, int, int]

_EMAIL_LOCAL_CHARS = ascii_letters + digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# The lookbehind doesn't change the matches, but avoids rescanning a long run of digits.
_IP_ADDRESS = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

# An identifier is a run of letters, digits and separators with at least three digits or an "@".
_SEPARATOR_CHARS = "./+-"
_IDENTIFIER = re.compile(r"(?<![\w@./+-])(?:[^\W0-9]|[./+-])*+[0-9@][\w@./+-]*")
_MIN_IDENTIFIER_LENGTH = 5
_MIN_IDENTIFIER_DIGITS = 3


def find_rule_spans(text: str) -> list[Span]:
    """Find email, IP address, card and phone number spans, ordered by kind and then start offset.

    For each kind, takes the leftmost non-overlapping matches and drops those that fail validation.
    """
    rules = [
        ("ip", _IP_ADDRESS, _is_ip_address),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ]
    spans: list[Span] = list(_find_email_spans(text))
    for kind, pattern, is_valid in rules:
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def find_candidate_spans(text: str, known_spans: list[Span]) -> list[Span]:
    """Find candidate identifier spans that don't overlap ``known_spans``. Their kind is None."""
    known_mask = bytearray(len(text))
    for _, start, end in known_spans:
        known_mask[start:end] = b"\1" * (end - start)

    spans: list[Span] = []
    for match in _IDENTIFIER.finditer(text):
        value = match[0].strip(_SEPARATOR_CHARS)
        start = match.end() - len(match[0].lstrip(_SEPARATOR_CHARS))
        end = start + len(value)
        is_id_like = (
            "@" in value or len(_NOT_DIGITS.sub("", value)) >= _MIN_IDENTIFIER_DIGITS
        )
        if (
            len(value) >= _MIN_IDENTIFIER_LENGTH
            and is_id_like
            and known_mask.find(1, start, end) < 0
        ):
            spans.append((None, start, end))
    return spans


def _find_email_spans(text: str) -> Iterator[Span]:
    """Find emails by matching the domain first and extending left, keeping the search linear."""
    min_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(value: str) -> bool:
    number = _NOT_DIGITS.sub("", value)
    if not 13 <= len(number) <= 19:
        return False
    luhn_doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (luhn_doubled_sum + sum(map(int, number[::-2]))) % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_NOT_DIGITS.sub("", value)) <= 15
