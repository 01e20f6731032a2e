"""Keyed, format-preserving surrogates for pseudonymizing entities."""

import hmac
import re
import string
import unicodedata
from functools import cache
from random import Random

from daybrief.llm.entities import NUMERIC_KINDS, STREET_WORDS, compute_luhn_digit
from daybrief.llm.names import FEMALE, GIVEN_NAMES, LISTED, MALE

# Vowels and consonants of each script. Substituting within a class keeps a word pronounceable.
_LETTER_CLASSES = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
)
# Suffixes for generated given names, by script and gender.
_NAME_ENDINGS = {
    "LATIN": {FEMALE: "a", MALE: "o"},
    "CYRILLIC": {FEMALE: "а", MALE: "ий"},
    "GREEK": {FEMALE: "α", MALE: "ος"},
}
_OCTETS_BY_WIDTH = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
_NAME_POOL_BY_NAME = {
    name.lower(): names for names in GIVEN_NAMES.values() for name in names
}

# After this many collisions, assume the exact format is exhausted and allow longer surrogates.
STRICT_ATTEMPTS = 6


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate an entity's candidate surrogate for an attempt. It is unpredictable without the key."""
    if kind == LISTED:
        return _permute_name(key, value)
    rng = Random(_hmac_digest(key, f"{kind} {attempt} {value}"))
    padding = max(0, attempt + 1 - STRICT_ATTEMPTS)
    if kind == "ipv4":
        choices = (
            range(256) if padding else _OCTETS_BY_WIDTH[len(o)]
            for o in value.split(".")
        )
        return ".".join(str(rng.choice(octets)) for octets in choices)
    if kind == "card":
        digits = value[0] + _scramble(rng, value[1:-1] + "0" * padding)
        return digits + compute_luhn_digit(digits)
    if kind == "iban":
        return _with_iban_check_digits(
            value[:2], _scramble(rng, value[4:] + "0" * padding)
        )
    if kind in NUMERIC_KINDS:
        return rng.choice("2345678") + _scramble(rng, value[1:] + "0" * padding)
    if kind == "email":
        return _scramble(rng, value.replace("@", "0" * padding + "@"))
    if kind == "address":
        return _generate_address(rng, value + value[-1] * padding)
    if kind in ("secret", "ipv6"):
        is_hex = all(char in string.hexdigits for char in value if char.isalnum())
        return _scramble(
            rng, value + "0" * padding, ("abcdef",) if is_hex else _LETTER_CLASSES
        )
    script = unicodedata.name(value[0], "").partition(" ")[0]
    suffix = _NAME_ENDINGS.get(script, {}).get(kind, "")
    stem = value[:-1] if suffix and len(value) > 2 else value
    return _scramble(rng, stem + stem[-2:] * padding) + suffix


def match_mention_format(mention: str, kind: str, surrogate: str) -> str:
    """Apply a mention's separators or capitalization to a surrogate, or shorten it to an initial."""
    if kind in (*NUMERIC_KINDS, "iban"):
        surrogate_chars = iter(surrogate)
        formatted = [
            next(surrogate_chars) if char.isalnum() else char for char in mention
        ]
        return "".join([*formatted, *surrogate_chars])
    if kind == "secret":
        return surrogate
    if len(mention) == 1:
        return surrogate[0].upper()
    if mention.isupper():
        return surrogate.upper()
    mention = unicodedata.normalize("NFC", mention)
    return "".join(
        char.upper() if mention[index : index + 1].isupper() else char
        for index, char in enumerate(surrogate)
    )


def _hmac_digest(key: bytes, message: str) -> bytes:
    return hmac.digest(key, message.encode(), "sha256")


def _permute_name(key: bytes, name: str) -> str:
    """Map a name to the next of the same script and gender in a keyed cycle, avoiding collisions."""
    cycle = sorted(
        (peer.lower() for peer in _NAME_POOL_BY_NAME[name]),
        key=lambda peer: _hmac_digest(key, peer),
    )
    return cycle[(cycle.index(name) + 1) % len(cycle)]


def _generate_address(rng: Random, address: str) -> str:
    """Randomize the street name and house number, preserving the street type."""
    parts = STREET_WORDS.split(address)
    parts[::2] = [_scramble(rng, part) for part in parts[::2]]
    return re.sub(r"\b0", rng.choice("123456789"), "".join(parts))


def _scramble(
    rng: Random, value: str, classes: tuple[str, ...] = _LETTER_CLASSES
) -> str:
    return "".join(rng.choice(_replacement_chars(char, classes)) for char in value)


@cache
def _replacement_chars(char: str, classes: tuple[str, ...]) -> str:
    """Return the possible replacements for ``char``: those of the same class, script and case."""
    if char in string.digits:
        return string.digits
    if not char.isalnum():
        return char
    base_char = unicodedata.normalize("NFD", char.lower())[0]
    for letters in classes:
        if base_char in letters:
            return letters.upper() if char.isupper() else letters

    def category_and_script(candidate: str) -> tuple[str, str]:
        return (
            unicodedata.category(candidate),
            unicodedata.name(candidate, "").partition(" ")[0],
        )

    block = map(chr, range(ord(char) & ~127, (ord(char) | 127) + 1))
    return "".join(
        candidate
        for candidate in block
        if category_and_script(candidate) == category_and_script(char)
    )


def _with_iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{country}{98 - number % 97:02}{account}"
