"""Text builders for reference SQL (DuckDB dialect) that states what some queries return.

The reference SQL beside each query is an independent statement of its result, used by the
tests to check the Spark plans. These helpers spell the shared parsing rules once, in the same
terms as ``lodgeprep.functions.parsing``: trimmed plain decimal text, exact decimal rounding,
integer truncation that reads only the digits before the point.
"""

from __future__ import annotations

from collections.abc import Sequence


def q(c: str) -> str:
    return f'"{c}"'


def trimmed(e: str) -> str:
    return f"regexp_replace(CAST({e} AS VARCHAR), '^\\s+|\\s+$', '', 'g')"


def num_text(e: str, strip: str = "") -> str:
    s = f"CAST({e} AS VARCHAR)"
    if strip:
        s = f"translate({s}, '{strip}', '')"
    t = trimmed(s)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN {t} END)")


def dbl(e: str, strip: str = "") -> str:
    x = f"TRY_CAST({num_text(e, strip)} AS DOUBLE)"
    return f"(CASE WHEN isfinite({x}) THEN {x} END)"


def dec(e: str, strip: str = "") -> str:
    return f"TRY_CAST({num_text(e, strip)} AS DECIMAL(38,18))"


def whole(e: str, to: str = "INTEGER", strip: str = "") -> str:
    n = num_text(e, strip)
    w = f"regexp_extract({n}, '^[+-]?[0-9]*')"
    return (f"TRY_CAST(CASE WHEN {n} IS NULL THEN NULL WHEN regexp_matches({w}, '[0-9]') "
            f"THEN {w} ELSE '0' END AS {to})")


def rnd(e: str, to: str = "INTEGER", strip: str = "") -> str:
    return f"TRY_CAST(round({dec(e, strip)}) AS {to})"


def exact_mean(e: str) -> str:
    """Exact mean of a numeric expression: decimal sum over count, as double."""
    return (f"(CAST(sum(CAST({e} AS DECIMAL(38,18))) AS DOUBLE) / "
            f"nullif(count({e}), 0))")


def text_cols(cols: Sequence[str]) -> str:
    """Columns cast to text under their own names."""
    return ", ".join(f"CAST({q(c)} AS VARCHAR) AS {q(c)}" for c in cols)


def whole_id(e: str) -> str:
    """A listing id that is a whole number after trimming, as BIGINT, else NULL."""
    t = trimmed(e)
    return f"TRY_CAST(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN {t} END AS BIGINT)"
