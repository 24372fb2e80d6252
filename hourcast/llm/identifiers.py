"""Rule-based detection of personal identifiers (PII), and of candidates that need context to confirm.

Every search runs in time linear in the length of the text, for any input.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

# Length bounds for a candidate identifier.
MIN_CHARS, MAX_CHARS = 6, 128

# Only card and phone numbers contain spaces, and neither has more digits than this.
_MAX_SPACED_DIGITS = 19

_MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Matches groups of digits, or a word containing a digit or an @.
_CANDIDATE = re.compile(
    r"(?<![\w.@%+-])(?:(?P<number>\+?\(?[0-9](?:[ ()./-]{0,2}[0-9])+(?![\w@]))"
    r"|(?P<code>(?=[\w.%+-]*?[0-9@])\w(?:[\w.@%+-]*\w)?))"
)
_NEITHER_DIGIT_NOR_AT = bytes(set(range(256)) - set(b"0123456789@"))


class Span(NamedTuple):
    """A range of code points with an exclusive end."""

    kind: str
    start: int
    end: int


def may_contain_identifier(text: bytes) -> bool:
    """Check for a digit or an @. This cheap pre-filter lets most prose skip the regex searches."""
    return bool(text.translate(None, _NEITHER_DIGIT_NOR_AT))


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan backwards for its mailbox, which avoids trying every word as a mailbox."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_MAILBOX_CHARS))
        min_start = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()


def _extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def _is_ip(match: str) -> bool:
    return all(
        len(octet) <= 3 and int(octet or 0) <= 255
        for octet in (octet.lstrip("0") for octet in match.split("."))
    )


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= len(_extract_digits(match)) <= 15


_NUMERIC_MATCHERS = (
    ("ip", _IP, _is_ip),
    ("card", _CARD, _is_card),
    ("phone", _PHONE, _is_phone),
)


def find_rule_based_spans(text: str) -> list[Span]:
    """Find e-mail addresses, IPv4 addresses, card numbers and international phone numbers.

    Spans are sorted by start, then in ``IDENTIFIER_KINDS`` order. Matches of the same kind are leftmost and
    non-overlapping. A match that fails validation is not retried in a shorter form.
    """
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in _NUMERIC_MATCHERS:
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span.start)


def _classify_identifier(value: str) -> str | None:
    """Return the identifier kind whose rule matches the entire string, or None."""
    if "@" in value:
        return "email" if Span("email", 0, len(value)) in _find_emails(value) else None
    return next(
        (
            kind
            for kind, pattern, is_valid in _NUMERIC_MATCHERS
            if pattern.fullmatch(value) and is_valid(value)
        ),
        None,
    )


def _leading_identifiers(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield the identifiers that begin at ``start`` and stop at a space or at ``end``, shortest first."""
    for prefix_end in range(start + MIN_CHARS, min(start + MAX_CHARS, end) + 1):
        if prefix_end == end or text[prefix_end] == " ":
            prefix = text[start:prefix_end]
            if kind := _classify_identifier(prefix):
                yield Span(kind, start, prefix_end)
            if sum(map(str.isdigit, prefix)) >= _MAX_SPACED_DIGITS:
                return


def split_adjacent_identifiers(text: str, start: int, end: int) -> list[Span]:
    """Split ``text[start:end]`` into identifiers separated by single spaces, or return an empty list if impossible.

    A phone number followed by a card number forms one overlong match, so the rules miss both. ``MAX_CHARS`` limits
    each identifier, not the whole range. If several splits are valid, the one with the earliest boundaries is used.
    """
    spans = []
    stack = [_leading_identifiers(text, start, end)]
    visited = set()
    while stack:
        span = next(stack[-1], None)
        if span is None:
            del stack[-1], spans[-1:]
        elif span.end == end:
            return [*spans, span]
        elif span.end not in visited:
            visited.add(span.end)
            spans.append(span)
            stack.append(_leading_identifiers(text, span.end + 1, end))
    return []


def get_candidate_form(kind: str) -> str:
    """Return the candidate form, ``code`` or ``number``, for an identifier kind."""
    return "code" if kind == "email" else "number"


def find_candidate_spans(text: str, rule_based_spans: list[Span]) -> Iterator[Span]:
    """Yield candidate identifiers between the rule-based spans, with ``kind`` set to ``number`` or ``code``.

    A match that is too long to be one identifier is split into its constituent identifiers.
    """
    start = 0
    for span in [*rule_based_spans, Span("end", len(text), len(text))]:
        for match in _CANDIDATE.finditer(text, start, span.start):
            if len(match[0]) > MAX_CHARS:
                yield from (
                    part._replace(kind=get_candidate_form(part.kind))
                    for part in split_adjacent_identifiers(text, *match.span())
                )
            elif len(match[0]) >= MIN_CHARS:
                yield Span(match.lastgroup, *match.span())
        start = max(start, span.end)


def mask(text: str, spans: list[Span]) -> str:
    """Replace each span with a tag such as ``<EMAIL>``. Overlapping spans are merged under the first span's tag."""
    pieces, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            pieces += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join(pieces) + text[cursor:]
