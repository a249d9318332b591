"""String expressions for metric display names, person name matching and file name sorting."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    initcap,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    transform,
    translate,
    when,
)

# ASCII equivalents of stroked and dotless Latin letters, which have no combining mark to strip.
_STROKED_LETTERS = {"ð": "d", "đ": "d", "ħ": "h", "ı": "i", "ł": "l", "ø": "o"}
# Latin letters that transliterate to two ASCII letters.
_LIGATURES = {"æ": "ae", "œ": "oe", "ß": "ss", "þ": "th"}

_NUMBER_WIDTH = 20


def display_name(slug: Column | str) -> Column:
    """Underscores become spaces and each run of letters is capitalised: `Passes 3Rd Zone`."""
    runs = regexp_extract_all(
        translate(slug, "_", " "), lit(r"\p{L}[\p{L}\p{M}]*|\P{L}+"), 0
    )
    capitalised = transform(
        runs, lambda run: when(run.rlike(r"^\p{L}"), initcap(run)).otherwise(run)
    )
    return array_join(capitalised, "")


def _build_accent_map() -> dict[str, str]:
    """Map each accented lowercase Latin letter to its ASCII base letter."""
    letters = filter(str.islower, map(chr, range(0xC0, 0x1F00)))
    bases = {letter: unicodedata.normalize("NFD", letter)[0] for letter in letters}
    return {
        letter: base for letter, base in bases.items() if base.isascii()
    } | _STROKED_LETTERS


def name_key(name: Column | str) -> Column:
    """Build a name match key ignoring case, accents, punctuation, quoted nicknames and word order.

    `Müller, Jörg` and `JORG "Jo" MULLER` both become `jorg muller`. Null if no words remain.
    """
    accent_map = _build_accent_map()
    text = translate(lower(name), "".join(accent_map), "".join(accent_map.values()))
    for ligature, replacement in _LIGATURES.items():
        text = replace(text, lit(ligature), lit(replacement))
    text = regexp_replace(text, r"""\p{M}|['’]|(?<=\s)"[^"]*"(?=\s)""", "")
    words = regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)
    return nullif(array_join(sort_array(words), " "), lit(""))


def natural_sort_key(text: Column | str) -> Column:
    """Build a natural sort key by zero-padding numbers, so that `day2` sorts before `day10`."""
    padded = regexp_replace(text, r"\d+", "0" * _NUMBER_WIDTH + "$0")
    return regexp_replace(padded, rf"0*(\d{{{_NUMBER_WIDTH},}})", "$1")
