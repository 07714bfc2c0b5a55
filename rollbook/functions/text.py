"""String normalization, parsing and truncation expressions."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    length,
    lower,
    octet_length,
    regexp_replace,
    substring,
    substring_index,
    translate,
    trim,
    try_validate_utf8,
    when,
)


def null_if_empty(text: Column) -> Column:
    return when(text != "", text)


def match_key(column: str) -> Column:
    """Trim and lowercase a column for matching. Blank strings become null, so they never match."""
    return when(trim(column) != "", lower(trim(column)))


def fold_case_and_accents(text: Column) -> Column:
    """Lowercase a string and strip both precomposed and combining accents."""
    unaccented = regexp_replace(
        translate(lower(text), *_build_accent_map()), r"\p{M}", ""
    )
    return when(length(text) == octet_length(text), lower(text)).otherwise(unaccented)


def postal_area(column: str) -> Column:
    """Return the trimmed postal code without its extension, or null if the result is empty."""
    return null_if_empty(trim(substring_index(column, "-", 1)))


def parse_unsigned_int(text: Column, max_digits: int, data_type: str) -> Column:
    """Parse ASCII digits as an integer. Signs, spaces and non-ASCII digits give null."""
    return when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast(data_type))


def truncate_to_bytes(text: Column, max_bytes: int) -> Column:
    """Truncate a string to at most ``max_bytes`` UTF-8 bytes without splitting a code point."""
    encoded = text.cast("binary")
    # A code point has at most four bytes, so one of the four longest prefixes ends on a boundary.
    prefixes = [
        substring(encoded, 1, max(max_bytes - offset, 0)).cast("string")
        for offset in range(4)
    ]
    return coalesce(*[try_validate_utf8(prefix) for prefix in prefixes])


def compute_once(value: Column) -> Column:
    """Wrap an expensive expression so downstream filters and projections do not re-evaluate it."""
    return explode(array(value))


@cache
def _build_accent_map() -> tuple[str, str]:
    """Build ``F.translate`` arguments that map precomposed lowercase letters to base letters."""
    base_letters = {"ς": "σ"}
    for letter in map(chr, range(0x10000)):
        base, *marks = unicodedata.normalize("NFD", letter)
        if (
            letter.isalpha()
            and letter == letter.lower()
            and any(map(unicodedata.combining, marks))
        ):
            base_letters[letter] = base
    return "".join(base_letters), "".join(base_letters.values())
