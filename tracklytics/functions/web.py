"""Normalisation of browser-reported fields: referrers, UTM tags and device attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_AUTHORITY_PATTERN = r"\Ahttps?://([^/?#]*)"
_PORT_OR_WWW_PATTERN = r":\d+\z|\Awww\."
_BROWSER_VERSION_PATTERN = r"(?<! ) ++[\d.]++\z"
_SCREEN_SIZE_PATTERN = r"\A((?=\d*[1-9])\d{1,5}) *x *(?=\d*[1-9])\d{1,5}\z"
_MEDIUM_SCREEN_WIDTH = 768
_LARGE_SCREEN_WIDTH = 1440


def _normalize_text(text: Column) -> Column:
    return F.lower(F.trim(text))


def _default_if_empty(text: Column, default: str) -> Column:
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(default))


def normalize_utm_tag(text: Column) -> Column:
    """Trim and lowercase a UTM tag, returning ``(none)`` if it is null or blank."""
    return _default_if_empty(_normalize_text(text), "(none)")


def referrer_host(address: Column) -> Column:
    """Extract the host from a URL, stripping the user info, port and ``www.`` prefix.

    A null or blank URL maps to ``(direct)``; one that isn't HTTP(S) or has no host maps to
    ``(invalid)``.
    """
    authority = F.regexp_extract(_normalize_text(address), _AUTHORITY_PATTERN, 1)
    host = F.regexp_replace(
        F.substring_index(authority, "@", -1), _PORT_OR_WWW_PATTERN, ""
    )
    return F.when(
        F.trim(address) != "", _default_if_empty(host, "(invalid)")
    ).otherwise("(direct)")


def browser_name(text: Column) -> Column:
    """Return the browser name without its version number, or ``(unknown)`` if it is missing."""
    return _default_if_empty(
        F.regexp_replace(_normalize_text(text), _BROWSER_VERSION_PATTERN, ""),
        "(unknown)",
    )


def mobile_flag(text: Column) -> Column:
    """Parse ``true`` or ``false`` case-insensitively, returning null for any other string."""
    flag = _normalize_text(text)
    return F.when(flag == "true", True).when(flag == "false", False)


def screen_class(resolution: Column) -> Column:
    """Classify a resolution such as ``1440x900`` by its width.

    The result is ``small``, ``medium``, ``large`` or ``(unknown)``.
    """
    width = F.regexp_extract(
        _normalize_text(resolution), _SCREEN_SIZE_PATTERN, 1
    ).try_cast("int")
    return (
        F.when(width.isNull(), "(unknown)")
        .when(width < _MEDIUM_SCREEN_WIDTH, "small")
        .when(width < _LARGE_SCREEN_WIDTH, "medium")
        .otherwise("large")
    )
