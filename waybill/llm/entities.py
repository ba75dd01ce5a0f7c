"""Detection of personally identifiable information (PII) in text.

Each mention includes the entity's normalized ``value``, which is independent of formatting, so
all mentions of an entity map to the same surrogate.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from waybill.llm.names import GENDERED_ENDINGS, GIVEN_NAMES, TITLES

GIVEN_NAME = "given_name"
FAMILY_NAME = "family_name"

# Identify phone numbers by this many trailing digits, so they match with or without a country code or trunk prefix.
_PHONE_DIGITS = 9


class Mention(NamedTuple):
    """An entity mention at ``text[start:end]``."""

    start: int
    end: int
    kind: str
    value: str


class Pattern(NamedTuple):
    """A detection rule for one entity type.

    The candidate is the last capture group of ``regex``, or the full match if it has no groups.
    ``value`` normalizes the candidate, or returns None to reject it.
    """

    kind: str
    regex: re.Pattern
    value: Callable[[str], str | None]


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the ISO 7064 checksum, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _strip_non_alphanumeric(written: str) -> str:
    return "".join(filter(str.isalnum, written))


def _parse_card(written: str) -> str | None:
    """Return the digits of a card number, or None if it is rejected.

    Any 16-digit number is accepted, to allow for typos. Other lengths are prone to false positives, so they
    require a valid leading digit and checksum.
    """
    digits = _strip_non_alphanumeric(written)
    return (
        digits
        if len(digits) == 16 or (digits[0] in "23456" and luhn_remainder(digits) == 0)
        else None
    )


def _parse_iban(written: str) -> str | None:
    return (
        _strip_non_alphanumeric(written)
        if iban_remainder(_strip_non_alphanumeric(written)) == 1
        else None
    )


def _parse_phone(written: str) -> str | None:
    return (
        _strip_non_alphanumeric(written)[-_PHONE_DIGITS:]
        if 10 <= len(_strip_non_alphanumeric(written)) <= 15
        else None
    )


def _parse_ip_address(written: str) -> str | None:
    try:
        return ipaddress.ip_address(written).compressed
    except ValueError:
        return None


def _compile_pattern(
    kind: str, regex: str, normalize: Callable[[str], str | None]
) -> Pattern:
    return Pattern(kind, re.compile(rf"(?<![^\W_])(?:{regex})(?![^\W_])"), normalize)


# Overlapping mentions are resolved by earliest start, then longest match, then pattern order.
PATTERNS = (
    _compile_pattern(
        "email", r"[^\W_][\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24}", str.lower
    ),
    _compile_pattern(
        "secret",
        r"""(?i:token|secret|password|api[_-]?key)["']? ?[=:] ?["']?([A-Za-z0-9_/+-]{16,})""",
        str,
    ),
    _compile_pattern(
        "secret", r"(?:AKIA|gh[opsu]_|sk_live_|xox[bp]-)([A-Za-z0-9-]{16,})", str
    ),
    _compile_pattern(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
        _parse_iban,
    ),
    _compile_pattern(
        "card",
        r"(?<![0-9]\.)[0-9]{13,19}|[0-9]{4}(?:(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5})",
        _parse_card,
    ),
    _compile_pattern("ssn", r"[0-9]{3}-[0-9]{2}-[0-9]{4}", _strip_non_alphanumeric),
    _compile_pattern(
        "ipv4",
        r"(?<![0-9]\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.[0-9])",
        _parse_ip_address,
    ),
    _compile_pattern(
        "ipv6",
        r"(?<!:)[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}",
        _parse_ip_address,
    ),
    _compile_pattern(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
        _parse_phone,
    ),
    _compile_pattern(
        "phone", r"\+1[0-9]{10}|\+[2-9](?:[ .()-]{0,2}[0-9]){9,12}", _parse_phone
    ),
    _compile_pattern(
        "phone", r"0[1-9](?:[0-9]{0,3}[ /-][0-9]{2,8}){1,4}", _parse_phone
    ),
)

_LOWERCASE_GIVEN_NAMES = frozenset(
    name.lower() for names in GIVEN_NAMES.values() for name in names
)
_GIVEN_NAME_REGEX = "|".join(
    f"{name}|{name.upper()}" for names in GIVEN_NAMES.values() for name in names
)
_NAME_WORD_REGEX = r"[A-ZÀ-ÖØ-ÞČŁŠŚŽŻΆ-ΩЁ-Я](?:['’][A-Z])?[^\W\d_]{1,30}"
_NAME_PATTERN = re.compile(
    rf"\b(?:(?:{'|'.join(TITLES)})\.? (?P<titled>)|(?:{_GIVEN_NAME_REGEX}) (?:[A-Z]\. )?){_NAME_WORD_REGEX}(?:[ -]{_NAME_WORD_REGEX})?\b"
)
_WORD_PATTERN = re.compile(r"(?:\b[A-Z]['’])?[^\W\d_]{2,}")
_STEM_PATTERN = re.compile(
    rf"(.{{3,}}?)(?:{'|'.join(GENDERED_ENDINGS)})|(.+)", re.IGNORECASE
)

# Matches every text that contains a mention. Avoids lookarounds so an automaton-based regex engine can run it.
PREFILTER_REGEX = "|".join(
    [
        r"@|[0-9]{2}|[0-9][ .()-]+[0-9]|[0-9A-Fa-f]{4}:|AKIA|gh[opsu]_|sk_live_|xox[bp]-",
        r"(?i:token|secret|password|api[_-]?key)",
        rf"(?:{'|'.join(TITLES)})\.? |(?:{_GIVEN_NAME_REGEX}) ",
    ]
)


def find_mentions(text: str) -> list[Mention]:
    """Return the non-overlapping mentions in ``text``, ordered by position."""
    mentions, last_end = [], 0
    for mention in sorted(
        [*_find_structured_mentions(text), *_find_name_mentions(text)],
        key=lambda m: (m.start, -m.end),
    ):
        if mention.start >= last_end:
            mentions.append(mention)
            last_end = mention.end
    return mentions


def _find_structured_mentions(text: str) -> Iterator[Mention]:
    for kind, regex, normalize in PATTERNS:
        for match in regex.finditer(text):
            if value := normalize(match[regex.groups]):
                yield Mention(*match.span(regex.groups), kind, value)


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Detect names that start with a title or known given name, and yield every capitalized occurrence of their words."""
    detected_names = (
        text[max(match.start(), match.start("titled")) : match.end()]
        for match in _NAME_PATTERN.finditer(text)
    )
    name_words = {
        word.lower()
        for name in detected_names
        for word in _WORD_PATTERN.findall(name)
        if word not in TITLES
    }
    for word in _WORD_PATTERN.finditer(text) if name_words else ():
        if word[0][0].isupper() and (value := word[0].lower()) in name_words:
            if value in _LOWERCASE_GIVEN_NAMES:
                yield Mention(*word.span(), GIVEN_NAME, value)
            else:
                stem = next(filter(None, _STEM_PATTERN.fullmatch(word[0]).groups()))
                yield Mention(
                    word.start(), word.start() + len(stem), FAMILY_NAME, stem.lower()
                )
