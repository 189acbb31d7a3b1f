"""Normalising, tokenising and comparing text with native expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_remove,
    array_size,
    btrim,
    coalesce,
    col,
    concat,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    rint,
    sha2,
    split,
    sqrt,
    transform,
    trim,
    try_element_at,
    unhex,
    upper,
    when,
)

Unit = Literal["words", "trigrams"]

# Lower bounds of the similarity bands, best first. Anything lower is "dissimilar".
MATCH_BANDS = {"near_identical": 0.9, "strong": 0.7, "review": 0.5}

# What lies between two words, unless it is a single space already.
WORD_GAP = r"(?! \p{L})[^\p{L}\p{N}]+"

_UNIT_SEPARATOR = "\x1f"


def column(value: Column | str) -> Column:
    """Accept a column or its name."""
    return col(value) if isinstance(value, str) else value


def string_array(values: Iterable[str]) -> Column:
    """A constant array, built in one call to the JVM however many values it has."""
    values = list(values)
    if not values:
        return array().cast("array<string>")
    return split(lit(_UNIT_SEPARATOR.join(values)), _UNIT_SEPARATOR)


def map_values_with_default(
    value: Column | str, mapping: Mapping[str, str], default: str | None = None
) -> Column:
    """Look a string up in a constant mapping."""
    found = try_element_at(
        map_from_arrays(string_array(mapping), string_array(mapping.values())), value
    )
    return found if default is None else coalesce(found, lit(default))


def replace_each(text: Column | str, replacements: Mapping[str, str]) -> Column:
    """Apply literal replacements in turn. For a few characters this is far quicker than ``translate``."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return column(text)


def has_text(text: Column | str) -> Column:
    """Whether the text holds a letter or digit; false for null."""
    return coalesce(regexp_like(text, lit(r"[\p{L}\p{N}]")), lit(False))


def text_or_null(text: Column | str) -> Column:
    """The text, or null if it holds no letter or digit."""
    return when(has_text(text), column(text))


def strip(text: Column | str) -> Column:
    """Trim spaces, tabs, line breaks and no-break spaces."""
    return btrim(text, lit(" \t\r\n\u00a0"))


def normalise(text: Column | str) -> Column:
    """Lower-cased runs of letters and digits, joined by single spaces."""
    return trim(regexp_replace(lower(text), WORD_GAP, " "))


def fold(text: Column | str) -> Column:
    """Like :func:`normalise`, and also equal for case pairs such as "ß" and "SS"."""
    # Without a step between them, the optimiser would reduce lower(upper(text)) to lower(text).
    return normalise(trim(upper(text)))


def squash(text: Column | str) -> Column:
    """Only the lower-cased letters and digits."""
    return replace(normalise(text), lit(" "))


def tokens(normalised: Column | str, unit: Unit) -> Column:
    """The distinct words of a normalised text, or its distinct trigrams once padded with spaces."""
    if unit == "words":
        return array_remove(array_distinct(split(normalised, " ")), "")
    if unit == "trigrams":
        padded = concat(lit(" "), normalised, lit(" "))
        return array_distinct(regexp_extract_all(padded, lit("(?=(...)).")))
    raise ValueError(f"unit must be 'words' or 'trigrams', not {unit!r}")


def cosine(shared: Column, size: Column, other_size: Column) -> Column:
    """``shared / sqrt(size * other_size)``, and 0 if a set is empty.

    Mathematically equal scores come out as equal doubles, so ties and thresholds are exact: a
    rational score is a single division, and any other is the root of a single division.
    """
    product = size.cast("double") * other_size
    root = sqrt(product)
    return (
        when(product == 0, 0.0)
        .when(root == rint(root), shared / root)
        .otherwise(sqrt(F.pow(shared, 2) / product))
    )


def set_similarity(left: Column | str, right: Column | str) -> Column:
    """The cosine of two arrays of distinct tokens."""
    return cosine(
        array_size(array_intersect(left, right)), array_size(left), array_size(right)
    )


def similarity(
    left: Column | str, right: Column | str, unit: Unit = "trigrams"
) -> Column:
    """How alike two texts are, from 0 (nothing shared) to 1; null if either is null."""
    # The score mentions each set several times. As the argument of a lambda, a set is still built only once.
    pair = array(tokens(normalise(left), unit), tokens(normalise(right), unit))
    return transform(array(pair), lambda sets: set_similarity(sets[0], sets[1]))[0]


def match_band(score: Column | str) -> Column:
    """Name the band of a similarity score; null for null."""
    score = column(score)
    bands = [when(score >= floor, band) for band, floor in MATCH_BANDS.items()]
    return coalesce(*bands, when(score.isNotNull(), "dissimilar"))


def digest(text: Column | str) -> Column:
    """A 32-byte stand-in for a text, for grouping and joining without shuffling the text."""
    return unhex(sha2(text, 256))
