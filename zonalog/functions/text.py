"""String trimming, and normalization of user-entered text for matching."""

import string
import unicodedata
from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    octet_length,
    regexp_replace,
    substring,
    translate,
    try_element_at,
)

from zonalog.functions.basics import map_of

# Unicode whitespace plus the four ASCII separators, matching what Python's ``str.strip`` removes.
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
_LAST_COMPOSED_LATIN_LETTER = 0x212B


def trim_bytes(text: Column, leading: int, trailing: int) -> Column:
    """Remove the given number of bytes from each end. Unlike trimming characters, this avoids scanning the string."""
    length = octet_length(text) - (leading + trailing)
    return substring(text.cast("binary"), lit(leading + 1), length).cast("string")


def strip_whitespace(text: Column) -> Column:
    """Remove all leading and trailing whitespace; ``trim`` only removes spaces."""
    return regexp_replace(
        text, rf"\A{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+\z", ""
    )


@cache
def _build_ascii_folding_table() -> tuple[str, str]:
    """Return the ``translate`` arguments that map uppercase and accented forms of a-z to lowercase ASCII."""
    folding_map = {}
    for char in map(chr, range(_LAST_COMPOSED_LATIN_LETTER + 1)):
        base_char = unicodedata.normalize("NFD", char)[0]
        if base_char in string.ascii_letters and char not in string.ascii_lowercase:
            folding_map[char] = base_char.lower()
    return "".join(folding_map), "".join(folding_map.values())


def fold_to_ascii(text: Column) -> Column:
    """Fold Latin text to lowercase ASCII, removing whitespace and accents (precomposed or combining)."""
    return translate(
        regexp_replace(text, rf"{_WHITESPACE_PATTERN}|\p{{M}}", ""),
        *_build_ascii_folding_table(),
    )


def canonicalize_value(
    text: Column,
    canonical_values: Sequence[str],
    synonyms: Mapping[str, str] | None = None,
) -> Column:
    """Map text or a synonym to its canonical ASCII value, ignoring case, accents and whitespace; null if unmatched."""
    exact_lookup = {**dict(zip(canonical_values, canonical_values)), **(synonyms or {})}
    folded_lookup = {
        spelling.replace(" ", "").lower(): value
        for spelling, value in exact_lookup.items()
    }
    # Nearly all values match exactly and skip the more expensive folded lookup.
    return coalesce(
        try_element_at(map_of(exact_lookup), text),
        try_element_at(map_of(folded_lookup), fold_to_ascii(text)),
    )
