"""Regex detection of structured PII: email and IP addresses, card and phone numbers."""

import re

PII_KINDS = ("email", "ip", "card", "phone")

# The email and IP patterns consume the prefix even when the rest does not match. Otherwise the
# search would retry and fail at every character of that prefix, taking quadratic time.
_EMAIL_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
)
_IP_PATTERN = re.compile(r"[0-9][0-9]*+((?:\.[0-9]++){3})?")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = "0123456789"


def find_matches(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each pattern's valid leftmost non-overlapping matches."""
    spans = []
    if "@" in text:
        spans += [
            ("email", *match.span())
            for match in _EMAIL_PATTERN.finditer(text)
            if match[1]
        ]
    if any(digit in text for digit in _DIGITS):
        spans += [
            ("ip", *m.span())
            for m in _IP_PATTERN.finditer(text)
            if m[1] and _is_valid_ipv4(m[0])
        ]
        spans += [
            ("card", *m.span())
            for m in _CARD_PATTERN.finditer(text)
            if _is_valid_card(_extract_digits(m[0]))
        ]
        spans += [
            ("phone", *m.span())
            for m in _PHONE_PATTERN.finditer(text)
            if _is_valid_phone(_extract_digits(m[0]))
        ]
    return spans


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in _DIGITS]


def _is_valid_ipv4(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_valid_card(digits: list[int]) -> bool:
    """Return whether the number has 12 to 19 digits and passes the Luhn check."""
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _is_valid_phone(digits: list[int]) -> bool:
    return 9 <= len(digits) <= 15
