"""Reference data for personal names: given names, titles and phonemes for synthetic names."""

from __future__ import annotations

import unicodedata

# Common given names by script and gender, excluding those that are also ordinary words.
GIVEN_NAMES = {
    (
        "LATIN",
        "female",
    ): """Alice Anna Barbara Camille Carmen Catherine Charlotte Claudia Elena
        Elizabeth Emily Emma Fatima Isabel Jane Jennifer Jessica Julia Katharina Laura Linda Lisa
        Lucía Margaret Maria María Marie Mary Monika Nathalie Olivia Patricia Priya Sabine Sarah
        Sofia Sophie Susan Ursula""".split(),
    (
        "LATIN",
        "male",
    ): """Ahmed Alexander Andreas Andrew Antonio Carlos Charles Christopher Daniel
        David François George Hans Jacques James Javier Jean John José Joseph Juan Jürgen Klaus
        Luis Matthew Michael Miguel Mohammed Nicolas Paul Pedro Peter Pierre Richard Robert Stefan
        Thomas William Wolfgang""".split(),
    (
        "CYRILLIC",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "CYRILLIC",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("GREEK", "female"): "Αγγελική Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("GREEK", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}

# Honorifics, keyed by the gender they indicate.
TITLES = {
    "female": "Frau Madame Miss Mme Mrs Ms Señora Sra г-жа госпожа κυρία".split(),
    "male": "Herr Herrn Monsieur Mr Señor Sr г-н господин κύριος".split(),
    "unknown": "Dr Prof".split(),
}

# Gendered surname suffixes. These are not replaced, so members of a family share one stem.
SURNAME_SUFFIXES = "ova ová ska ski ева ев ина ин ова ов ская ский ος ου".split()

# Per script: (consonants, vowels, female given-name suffixes, male given-name suffixes).
NAME_PHONEMES = {
    "LATIN": (
        "bdfgklmnprstv",
        "aeiou",
        ["la", "na", "ra", "sia"],
        ["n", "mir", "ro", "s"],
    ),
    "CYRILLIC": (
        "бвгдклмнпрст",
        "аеиоу",
        ["ла", "на", "ра", "сия"],
        ["н", "мир", "рий", "слав"],
    ),
    "GREEK": (
        "βγδκλμνπρτ",
        "αειο",
        ["λα", "νη", "ρα", "σία"],
        ["νος", "λης", "ρος", "τας"],
    ),
}

_GENDER_BY_NAME = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}
_GENDER_BY_NAME |= {
    title: gender for gender, titles in TITLES.items() for title in titles
}


def lookup_gender(word: str | None) -> str | None:
    """Return ``female``, ``male`` or ``unknown`` for a known given name or title, else None."""
    return _GENDER_BY_NAME.get(word)


def get_script(character: str) -> str:
    """Return the first word of the character's Unicode name, such as ``LATIN`` or ``CJK``."""
    return unicodedata.name(character, "UNNAMED").split()[0]
