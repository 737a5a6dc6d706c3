"""Detect PII and credentials in text using regular expressions, check digits and name lists."""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tracklytics.llm.person_names import (
    SURNAME_SUFFIXES,
    GIVEN_NAMES,
    TITLES,
    lookup_gender,
)

# Phone numbers are normalised to their last digits, so they match with or without a country code.
PHONE_DIGITS = 9


class Mention(NamedTuple):
    """A span of code points. ``kind`` and the normalised ``value`` identify the entity."""

    start: int
    end: int
    kind: str
    value: str


_EMAIL_PATTERN = regex.compile(
    r"(?<![\w.%+-])[\w.%+-]{1,64}+@(?:[\w-]{1,63}+\.){1,8}\p{L}{2,24}(?!\p{L})"
)
_IBAN_PATTERN = regex.compile(
    r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
)
_CARD_PATTERN = regex.compile(
    r"(?<!\w|[0-9][.,])[2-6][0-9]{3}"
    r"(?:[0-9]{9,15}|([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5}))(?!\w)"
)
_SSN_PATTERN = regex.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])")
_IPV4_PATTERN = regex.compile(
    r"(?<!\w|[0-9]\.)(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\w|\.[0-9])"
)
_IPV6_PATTERN = regex.compile(
    r"(?i)(?<![\w:])[0-9a-f]{4}(?::[0-9a-f]{0,4}){1,6}:[0-9a-f]{1,4}(?![\w:])"
)
_PHONE_PATTERN = regex.compile(
    r"(?<![\w+])(?:"
    r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\)[ .-]?[0-9]{3}[ .-]?|[0-9]{3}([.-])[0-9]{3}\1)[0-9]{4}"
    r"|\+[1-9](?:[ ./()-]{0,2}[0-9]){7,10}[0-9]{0,4}"
    r"|0[1-9](?:[ .][0-9]{2}){4}"
    r"|0[1-9][0-9]{1,3}[ /-][0-9]{3,4}[ -]?[0-9]{3,4}"
    r")(?!\w)"
)
# API key prefixes of widely used services, and names of config keys that hold secrets.
_KEY_PREFIXES = r"A[KS]IA|AIza|gh[opsru]_|github_pat_|glpat-|sk-|[rs]k_live_|xox[abps]-"
_SECRET_NAMES = r"passw(?:or)?[dt]|pwd|secret|token|(?:api|access|secret)[_-]?key"
_SECRET_PATTERN = regex.compile(
    rf"\b(?:{_KEY_PREFIXES})(?P<value>[A-Z0-9]{{16}}\b|(?=[\w-]{{0,64}}[0-9])[A-Za-z0-9_-]{{20,}})"
    rf"|(?i:{_SECRET_NAMES})[\"']? ?[=:] ?"
    r"(?:[\"'](?P<value>[^\s\"']{6,})[\"']"
    r"|(?P<value>(?<==)[^\s\"',;&]{6,}|(?=\S{0,64}[0-9])\w{6,}))"
    r"|\bBearer (?P<value>[\w.~+/-]{20,})"
)
_GIVEN_NAME_PATTERN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_TITLE_PATTERN = "|".join(title for titles in TITLES.values() for title in titles)
_NAME_WORD_PATTERN = (
    r"\p{Lu}(?:\p{Ll}{0,2}['’]?\p{Lu})?\p{Ll}{1,30}(?:-\p{Lu}\p{Ll}{1,30})?\b"
)
_PERSON_PATTERN = regex.compile(
    rf"\b(?:(?:(?P<title>{_TITLE_PATTERN})\.? ){{1,3}}(?:(?P<given>{_NAME_WORD_PATTERN}) )?"
    rf"|(?:(?P<given>{_GIVEN_NAME_PATTERN}) ){{1,3}})"
    rf"(?:\p{{Lu}}\. )?(?P<family>{_NAME_WORD_PATTERN})"
)
_CAPITALISED_WORD_PATTERN = regex.compile(
    rf"\b(?:{_NAME_WORD_PATTERN}|\p{{Lu}}{{2,31}}(?:-\p{{Lu}}{{2,31}})?\b)"
)
_SURNAME_SUFFIX_PATTERN = regex.compile(
    rf"(?<=\w{{3}})(?:{'|'.join(SURNAME_SUFFIXES)})$"
)
# Street addresses with a house number, in English, German, French and Spanish formats.
_STREET = rf"(?P<street>{_NAME_WORD_PATTERN})"
_HOUSE = r"(?P<house>[1-9][0-9]{0,4})[A-Za-z]?"
_ROMANCE_STREET_NAME_PATTERN = (
    rf"(?:(?:de|del|des|du|la) ){{0,2}}{_STREET}(?: {_STREET})?"
)
_ENGLISH_STREET_TYPES = "Avenue|Ave|Boulevard|Blvd|Lane|Road|Rd|Street"
_GERMAN_STREET_TYPES = r"Allee|Gasse|Straße|Strasse|Str\."
_FRENCH_WAYS = "avenue|boulevard|[Rr]ue"
_SPANISH_WAYS = "Avenida|[Cc]alle|Paseo"
ADDRESS_PATTERN = regex.compile(
    rf"\b(?:{_HOUSE} (?:{_STREET} ){{1,3}}(?:{_ENGLISH_STREET_TYPES})"
    rf"|(?:(?!(?:Der|Die|Diese|Eine) ){_STREET}[ -](?:{_GERMAN_STREET_TYPES})"
    rf"|(?P<street>\p{{Lu}}\p{{Ll}}{{2,30}})(?:{_GERMAN_STREET_TYPES.lower()})) {_HOUSE}"
    rf"|{_HOUSE},? (?:{_FRENCH_WAYS}) {_ROMANCE_STREET_NAME_PATTERN}"
    rf"|(?:{_SPANISH_WAYS}) {_ROMANCE_STREET_NAME_PATTERN},? {_HOUSE})\b"
)


def extract_digits(text: str) -> str:
    """Return the ASCII digits in ``text``."""
    return "".join(character for character in text if "0" <= character <= "9")


def luhn_check_digit(digits: str) -> str:
    """Compute the Luhn check digit to append to a payment card number."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[::-2])
    return str(-(doubled_sum + sum(map(int, digits[-2::-2]))) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two mod-97 check digits of an IBAN."""
    number = "".join(str(int(character, 36)) for character in f"{account}{country}00")
    return f"{98 - int(number) % 97:02}"


def _find_emails(text: str) -> Iterator[Mention]:
    return (
        Mention(*match.span(), "email", match[0].lower())
        for match in _EMAIL_PATTERN.finditer(text)
    )


def _find_secrets(text: str) -> Iterator[Mention]:
    for match in _SECRET_PATTERN.finditer(text):
        value = match["value"].rstrip(".)")
        start = match.start("value")
        if any(map(str.isalnum, value)):
            yield Mention(start, start + len(value), "secret", value)


def _find_ibans(text: str) -> Iterator[Mention]:
    for match in _IBAN_PATTERN.finditer(text):
        value = match[0].replace(" ", "")
        if value[2:4] == iban_check_digits(value[:2], value[4:]):
            yield Mention(*match.span(), "iban", value)


def _find_card_numbers(text: str) -> Iterator[Mention]:
    position = 0
    while match := _CARD_PATTERN.search(text, position):
        # If the Luhn check fails, a valid card number may still start at a later digit group.
        value = extract_digits(match[0])
        position = match.start() + 1
        if value[-1] == luhn_check_digit(value[:-1]):
            position = match.end()
            yield Mention(*match.span(), "card", value)


def _find_ssns(text: str) -> Iterator[Mention]:
    return (
        Mention(*match.span(), "ssn", extract_digits(match[0]))
        for match in _SSN_PATTERN.finditer(text)
    )


def _find_ipv4_addresses(text: str) -> Iterator[Mention]:
    for match in _IPV4_PATTERN.finditer(text):
        octets = list(map(int, match[0].split(".")))
        if max(octets) <= 255:
            yield Mention(*match.span(), "ipv4", ".".join(map(str, octets)))


def _find_phone_numbers(text: str) -> Iterator[Mention]:
    for match in _PHONE_PATTERN.finditer(text):
        yield Mention(*match.span(), "phone", extract_digits(match[0])[-PHONE_DIGITS:])


def _find_ipv6_addresses(text: str) -> Iterator[Mention]:
    for match in _IPV6_PATTERN.finditer(text):
        try:
            yield Mention(*match.span(), "ipv6", str(ipaddress.IPv6Address(match[0])))
        except ipaddress.AddressValueError:
            continue


def _find_street_addresses(text: str) -> Iterator[Mention]:
    return (
        Mention(*match.span(), "address", match[0])
        for match in ADDRESS_PATTERN.finditer(text)
    )


def _find_person_names(text: str) -> Iterator[Mention]:
    """Detect people by a title or known given name, then yield every mention of their names."""
    kind_by_given_name, surname_stems = {}, set()
    for match in _PERSON_PATTERN.finditer(text):
        title_gender = lookup_gender(next(iter(match.captures("title")), None))
        for given_name in match.captures("given"):
            kind_by_given_name.setdefault(
                given_name, f"{lookup_gender(given_name) or title_gender}_name"
            )
        surname_stems.add(_SURNAME_SUFFIX_PATTERN.sub("", match["family"]))
    for match in _CAPITALISED_WORD_PATTERN.finditer(text) if surname_stems else ():
        word = match[0].title() if match[0].isupper() else match[0]
        if word in kind_by_given_name:
            yield Mention(*match.span(), kind_by_given_name[word], word)
        elif (stem := _SURNAME_SUFFIX_PATTERN.sub("", word)) in surname_stems:
            yield Mention(match.start(), match.start() + len(stem), "family_name", stem)


# Detectors in order of precedence, keyed by a prefilter regex that must match for them to run.
# Arrow evaluates the prefilters in linear time, so most texts never reach the Python detectors.
_DETECTORS: dict[str, list[Callable[[str], Iterator[Mention]]]] = {
    "@": [_find_emails],
    rf"{_KEY_PREFIXES}|Bearer |(?i:{_SECRET_NAMES})[\"']? ?[=:]": [_find_secrets],
    "[0-9]": [
        _find_ibans,
        _find_ssns,
        _find_ipv4_addresses,
        _find_card_numbers,
        _find_phone_numbers,
    ],
    ":[0-9A-Fa-f]{0,4}:": [_find_ipv6_addresses],
    rf"\b(?:{_ENGLISH_STREET_TYPES}|{_FRENCH_WAYS}|{_SPANISH_WAYS})\b|(?i:{_GERMAN_STREET_TYPES}) [1-9]": [
        _find_street_addresses
    ],
    rf"(?:{_GIVEN_NAME_PATTERN}|{_TITLE_PATTERN})\.? \p{{Lu}}": [_find_person_names],
}


def find_mentions(texts: pa.Array) -> list[list[Mention]]:
    """Return the non-overlapping mentions in each text, sorted by position."""
    mentions: list[list[Mention]] = [[] for _ in range(len(texts))]
    for prefilter, detectors in _DETECTORS.items():
        is_candidate = pc.match_substring_regex(texts, prefilter).to_numpy(
            zero_copy_only=False
        )
        for row in np.flatnonzero(is_candidate):
            text = texts[row].as_py()
            for detect in detectors:
                mentions[row] = sorted(
                    [*mentions[row], *detect(_mask_mentions(text, mentions[row]))]
                )
    return mentions


def _mask_mentions(text: str, mentions: list[Mention]) -> str:
    """Mask the mentions in ``text`` with newlines, so that later matches cannot overlap them."""
    parts, prev_end = [], 0
    for start, end, _, _ in mentions:
        parts += [text[prev_end:start], "\n" * (end - start)]
        prev_end = end
    return "".join(parts) + text[prev_end:]
