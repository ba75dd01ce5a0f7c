"""Format-preserving surrogate generation, deterministic for a given secret and entity."""

from __future__ import annotations

import hmac
import ipaddress
import string
import unicodedata
from random import Random

from waybill.llm.entities import FAMILY_NAME, GIVEN_NAME, iban_remainder, luhn_remainder
from waybill.llm.names import ALPHABETS, GIVEN_NAMES

# After this many collisions, assume the format has few unused values and lengthen the surrogate by one character.
ATTEMPTS_PER_SHAPE = 16


def generate_candidate(secret: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate this attempt's candidate surrogate, in the same normalised form as ``value``."""
    return _GENERATORS_BY_KIND[kind](
        value,
        Random(_hmac_digest(secret, kind, attempt, value)),
        attempt // ATTEMPTS_PER_SHAPE,
    )


def build_given_name_surrogates(secret: bytes) -> dict[str, str]:
    """Map each given name to another of the same script and gender. A keyed cyclic permutation avoids collisions."""
    surrogates = {}
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            map(str.lower, names),
            key=lambda name: _hmac_digest(secret, GIVEN_NAME, 0, name),
        )
        surrogates.update(zip(cycle, cycle[1:] + cycle[:1]))
    return surrogates


def match_original_format(original: str, kind: str, surrogate: str) -> str:
    """Apply the original mention's separators, prefix and letter case to the surrogate."""
    if kind in ("phone", "card", "ssn", "iban"):
        positions = [i for i, char in enumerate(original) if char.isalnum()][
            -len(surrogate) :
        ]
        extra = len(surrogate) - len(positions)
        replacements = dict(
            zip(positions, [surrogate[: extra + 1], *surrogate[extra + 1 :]])
        )
        return "".join(replacements.get(i, char) for i, char in enumerate(original))
    if original.isupper():
        return surrogate.upper()
    return "".join(
        new.upper() if old.isupper() else new
        for old, new in zip(original.ljust(len(surrogate)), surrogate)
    )


def _hmac_digest(secret: bytes, kind: str, attempt: int, value: str) -> bytes:
    return hmac.digest(secret, f"{kind}:{attempt}:{value}".encode(), "sha256")


def _randomise_char(char: str, draw: Random) -> str:
    """Replace a digit with a random digit, or a letter with one of the same script. Leave anything else unchanged.

    For scripts in ``ALPHABETS``, letter case and the vowel/consonant class are also preserved.
    """
    if char.isdigit():
        return draw.choice(string.digits)
    if not char.isalpha():
        return char
    script = _get_unicode_script(char)
    if script not in ALPHABETS:
        nearby_chars = map(chr, range(ord(char) & ~0x7F, (ord(char) | 0x7F) + 1))
        return draw.choice(
            [
                c.lower()
                for c in nearby_chars
                if c.isalpha() and _get_unicode_script(c) == script
            ]
        )
    vowels, consonants = ALPHABETS[script]
    replacement = draw.choice(
        vowels
        if unicodedata.normalize("NFD", char.lower())[0] in vowels
        else consonants
    )
    return replacement.upper() if char.isupper() else replacement


def _get_unicode_script(letter: str) -> str:
    return unicodedata.name(letter, "LATIN").split()[0]


def _generate_same_shape(value: str, draw: Random, extra: int = 0) -> str:
    return "".join(_randomise_char(char, draw) for char in value[:1] * extra + value)


def _generate_email(value: str, draw: Random, extra: int) -> str:
    prefix, _, tld = value.rpartition(".")
    return f"{_generate_same_shape(prefix, draw, extra)}.{tld}"


def _generate_secret(value: str, draw: Random, extra: int) -> str:
    if not all(char in string.hexdigits for char in value):
        return _generate_same_shape(value, draw) + _generate_same_shape(
            "0" * extra, draw
        )
    digits = "".join(draw.choices("0123456789abcdef", k=len(value)))
    return digits.upper() if value.isupper() else digits


def _generate_card(value: str, draw: Random, extra: int) -> str:
    """Generate a card number with the same network digit and Luhn remainder, so a valid number stays valid."""
    body = value[0] + _generate_same_shape(value[1:-1], draw, extra)
    return f"{body}{(luhn_remainder(value) - luhn_remainder(body + '0')) % 10}"


def _generate_iban(value: str, draw: Random, extra: int) -> str:
    country = value[:2]
    account = _generate_same_shape(value[4:], draw, extra)
    return f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"


def _generate_ssn(value: str, draw: Random, extra: int) -> str:
    return (
        f"{draw.randint(1, 665):03}{draw.randint(1, 99):02}{draw.randint(1, 9999):04}"
    )


def _generate_ipv4(value: str, draw: Random, extra: int) -> str:
    ranges = {1: (1, 9), 2: (10, 99), 3: (100, 254)}
    return ".".join(
        str(draw.randint(*((1, 254) if extra else ranges[len(octet)])))
        for octet in value.split(".")
    )


def _generate_ipv6(value: str, draw: Random, extra: int) -> str:
    prefix, *groups = (ipaddress.ip_address(value).exploded if extra else value).split(
        ":"
    )
    new_groups = (
        f"{draw.randrange(16 ** (len(group) - 1), 16 ** len(group)):x}" if group else ""
        for group in groups
    )
    return ipaddress.ip_address(":".join([prefix, *new_groups])).compressed


_GENERATORS_BY_KIND = {
    "email": _generate_email,
    "secret": _generate_secret,
    "iban": _generate_iban,
    "card": _generate_card,
    "ssn": _generate_ssn,
    "ipv4": _generate_ipv4,
    "ipv6": _generate_ipv6,
    "phone": _generate_same_shape,
    FAMILY_NAME: _generate_same_shape,
}
