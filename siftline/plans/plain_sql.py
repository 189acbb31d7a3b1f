"""Shared SQL fragments for the ``*_sql`` reference modules.

Those modules define each job's expected output in simple DuckDB SQL, using all-pairs comparisons where
that is simplest. They serve as documentation and as test oracles; the jobs themselves never run them.
"""

from __future__ import annotations


def has_text(text: str) -> str:
    return rf"coalesce(regexp_matches({text}, '[\pL\pN]'), false)"


def words(text: str) -> str:
    return rf"list_distinct(regexp_extract_all(lower({text}), '[\pL\pN]+'))"


def trigrams(text: str) -> str:
    padded = (
        rf"(' ' || trim(regexp_replace(lower({text}), '[^\pL\pN]+', ' ', 'g')) || ' ')"
    )
    return f"list_distinct([substr({padded}, place, 3) FOR place IN range(1, length({padded}) - 1)])"


def score(left: str, right: str) -> str:
    return f"coalesce(len(list_intersect({left}, {right})) / sqrt(nullif(len({left}) * len({right}), 0)), 0)"


def score_sort_key(left: str, right: str) -> str:
    """Return a sort key that orders like ``score`` for a fixed ``left``, without rounding errors breaking ties."""
    return f"coalesce(len(list_intersect({left}, {right})) ** 2 / nullif(len({right}), 0), 0)"


def round_half_up(value: str) -> str:
    """Return SQL that rounds ``value`` half up to three decimal places."""
    return f"floor({value} * 1000 + 0.5 + 1e-9) / 1000"


def regex_capture(text: str, pattern: str) -> str:
    return f"nullif(trim(regexp_extract({text}, '(?is){pattern}', 1)), '')"


CURRENT_PROSPECTS = """(SELECT * FROM prospect_companies
    QUALIFY row_number() OVER (PARTITION BY prospect_id ORDER BY created_at DESC) = 1)"""
