"""Parse numbers, dates and identifiers from dirty strings. Invalid input returns null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring,
    substring_index,
    translate,
    try_divide,
    when,
)

from siftline.functions.text import column, strip


def first_match(text: Column | str, pattern: str) -> Column:
    """Extract group 1 of the first match; null if missing or empty."""
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def whole_number(text: Column) -> Column:
    """Parse an amount such as "$12,500" as a 64-bit integer; null on overflow."""
    return translate(text, "$,", "").try_cast("bigint")


def finite_or_null(number: Column | str) -> Column:
    """Return the number, or null if it is NaN or infinite."""
    number = column(number)
    return when(F.abs(number) < float("inf"), number)


def two_decimals(amount: Column | str) -> Column:
    """Format a finite amount in fixed-point notation with two decimals, rounding half away from zero."""
    amount = finite_or_null(amount)
    overflow_fallback = when(amount.isNotNull(), format_string("%.2f", amount))
    return coalesce(amount.try_cast("decimal(38,2)").cast("string"), overflow_fallback)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``100 * part / total``, or null if ``total`` is zero."""
    return try_divide(column(part) * 100.0, total)


def parse_iso_date(text: Column | str) -> Column:
    """Parse a YYYY-MM-DD date; null if invalid."""
    return regexp_extract(text, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z", 0).try_cast(
        "date"
    )


def parse_date(text: Column | str) -> Column:
    """Parse a YYYY-MM-DD or MM/DD/YYYY date; null if invalid."""
    return parse_iso_date(
        regexp_replace(text, r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$1-$2")
    )


def calendar_month(text: Column | str) -> Column:
    """Extract YYYY-MM from a YYYY-MM-DD or MM/DD/YYYY date; null if invalid."""
    return substring(parse_date(text).cast("string"), 1, 7)


def web_host(website: Column | str) -> Column:
    """Extract the lower-cased host from a URL, without "www."; null if missing."""
    return first_match(lower(strip(website)), r"\A(?:https?://)?(?:www\.)?([^/]*)")


def file_name(path: Column | str) -> Column:
    """Return the last segment of a path."""
    return substring_index(path, "/", -1)


def top_folder(path: Column | str) -> Column:
    """Return the first segment of a relative path."""
    return substring_index(path, "/", 1)
