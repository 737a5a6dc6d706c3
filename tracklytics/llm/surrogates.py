"""Keyed PII surrogates that preserve an entity's type, gender, script and format."""

from __future__ import annotations

import hmac
import ipaddress
import string
import unicodedata
from collections.abc import Sequence
from functools import cache
from itertools import count

from tracklytics.llm.person_names import GIVEN_NAMES, NAME_PHONEMES, get_script
from tracklytics.llm.pii_detection import (
    ADDRESS_PATTERN,
    iban_check_digits,
    luhn_check_digit,
)

# A format can have fewer possible values than the corpus has entities, so a surrogate grows by one
# character after this many consecutive collisions.
_MAX_ATTEMPTS_PER_LENGTH = 6
_OCTET_RANGES_BY_LENGTH = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
_NUMERIC_PII_TYPES = ("card", "iban", "phone", "ssn")


class _KeyedRandom:
    """Deterministic HMAC-based random generator, seeded by a secret key and labels."""

    def __init__(self, key: bytes, *labels: object):
        self._seed = hmac.digest(key, "\0".join(map(str, labels)).encode(), "sha256")
        self._throws = count()

    def choose(self, options: Sequence):
        digest = hmac.digest(self._seed, next(self._throws).to_bytes(8), "sha256")
        return options[int.from_bytes(digest) % len(options)]

    def scramble(self, pattern: str, hexadecimal: bool = False) -> str:
        """Randomise each letter and digit within its class and script, keeping other characters."""
        return "".join(
            self.choose(_get_replacement_characters(character, hexadecimal))
            for character in pattern
        )


@cache
def _get_replacement_characters(character: str, hexadecimal: bool) -> str:
    letters = string.ascii_lowercase[: 6 if hexadecimal else 26]
    for alphabet in (string.digits, letters, letters.upper()):
        if character in alphabet:
            return alphabet
    if not character.isalnum():
        return character
    block_start = ord(character) // 128 * 128
    return "".join(
        candidate
        for candidate in map(chr, range(block_start, block_start + 128))
        if unicodedata.category(candidate) == unicodedata.category(character)
        and get_script(candidate) == get_script(character)
    )


def surrogate(key: bytes, pii_type: str, value: str, attempt: int) -> str:
    """Generate a surrogate in the format of ``value``. Each ``attempt`` samples a new candidate."""
    rng = _KeyedRandom(key, pii_type, value, attempt)
    extra_length = attempt // _MAX_ATTEMPTS_PER_LENGTH
    match pii_type:
        case "email":
            local_part, domain = value.rsplit("@", 1)
            host, tld = domain.rsplit(".", 1)
            # Seed by domain only, so addresses in the same domain share a surrogate domain.
            host = _KeyedRandom(key, "domain", domain).scramble(host)
            return f"{rng.scramble(local_part + 'a' * extra_length)}@{host}.{tld}"
        case "card":
            digits = value[0] + rng.scramble(value[1:-1] + "0" * extra_length)
            return digits + luhn_check_digit(digits)
        case "iban":
            country = value[:2]
            account = rng.scramble(value[4:] + "0" * extra_length)
            return country + iban_check_digits(country, account) + account
        case "ipv4":
            octet_ranges = [
                range(256) if extra_length else _OCTET_RANGES_BY_LENGTH[len(octet)]
                for octet in value.split(".")
            ]
            return ".".join(
                str(rng.choose(octet_range)) for octet_range in octet_ranges
            )
        case "ipv6":
            pattern = ipaddress.IPv6Address(value).exploded if extra_length else value
            return str(ipaddress.IPv6Address(rng.scramble(pattern, hexadecimal=True)))
        case "address":
            return _generate_address(key, rng, value, extra_length)
        case "phone" | "ssn" | "secret":
            return rng.scramble(
                value + "0" * extra_length, set(value) <= set(string.hexdigits + "-")
            )
    return _name(rng, pii_type.removesuffix("_name"), value, attempt)


def _generate_address(
    key: bytes, rng: _KeyedRandom, value: str, extra_length: int
) -> str:
    """Replace the house number and street name. Addresses on one street share a surrogate street."""
    parsed = ADDRESS_PATTERN.fullmatch(value)
    house_number = rng.choose(string.digits[1:]) + rng.scramble(
        parsed["house"][1:] + "0" * extra_length
    )
    replacements = {parsed.span("house"): house_number}
    for span, word in zip(parsed.spans("street"), parsed.captures("street")):
        replacements[span] = _name(_KeyedRandom(key, "street", word), "street", word, 0)
    for (start, end), replacement in sorted(replacements.items(), reverse=True):
        value = value[:start] + replacement + value[end:]
    return value


def _name(rng: _KeyedRandom, gender: str, value: str, attempt: int) -> str:
    """Generate a surrogate name, using `GIVEN_NAMES` on the first attempt where possible.

    The name lists are short, so retries generate a synthetic name instead.
    """
    script = get_script(value[0])
    if script not in NAME_PHONEMES:
        return rng.scramble(value + value[-1] * (attempt // _MAX_ATTEMPTS_PER_LENGTH))
    if attempt == 0 and (script, gender) in GIVEN_NAMES:
        return rng.choose(GIVEN_NAMES[script, gender])
    consonants, vowels, female_endings, male_endings = NAME_PHONEMES[script]
    n_syllables = max(2, len(value) // 3) + attempt // 2
    stem = "".join(
        rng.choose(consonants) + rng.choose(vowels) for _ in range(n_syllables)
    )
    endings = {"female": female_endings, "male": male_endings}.get(gender, consonants)
    return (stem + rng.choose(endings)).capitalize()


def format_surrogate(mention: str, pii_type: str, replacement: str) -> str:
    """Format ``replacement`` with the separators, prefix and case of the original ``mention``."""
    if pii_type not in _NUMERIC_PII_TYPES:
        return (
            replacement.upper()
            if pii_type.endswith("_name") and mention.isupper()
            else replacement
        )
    characters = list(mention)
    alnum_indices = [
        index for index, character in enumerate(mention) if character.isalnum()
    ]
    for index, character in zip(alnum_indices[-len(replacement) :], replacement):
        characters[index] = character
    return "".join(characters) + replacement[len(alnum_indices) :]
