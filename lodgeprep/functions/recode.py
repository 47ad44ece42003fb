"""Value recoding: flags, policies, months, ratings and dictionary lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgeprep.functions.parsing import (_col, number_text, text_to_double,
                                         text_to_integer)

# Control characters that never occur in feed text: key separator and NULL marker of draws.
KEY_SEPARATOR = "\u0001"
NULL_MARK = "\u0002"

# Lower-case English month names, January first; month number m is entry m.
MONTH_NAMES = ["january", "february", "march", "april", "may", "june", "july", "august",
               "september", "october", "november", "december"]


def rescale_score(c: Column | str, offset: float = 10, width: float = 9,
                  number: Column | None = None) -> Column:
    """100-point score to a 10-point bucket: ``floor((x - offset) / width)``; NULL stays.

    Not clamped: input on another scale (a five-point 4.8 gives -1) passes through the formula.
    ``number`` optionally gives the column's already validated number text.
    """
    x = text_to_double(number_text(c) if number is None else number)
    return F.floor((x - F.lit(float(offset))) / F.lit(float(width))).try_cast("int")


def flag_to_label(c: Column | str, missing: str | None = "yes",
                  true_label: str = "yes", false_label: str = "no") -> Column:
    """``t`` to yes, ``f`` to no; NULL or empty text to ``missing`` (kept when None); others kept."""
    x = _col(c)
    out = F.when(x == "t", F.lit(true_label)).when(x == "f", F.lit(false_label))
    if missing is not None:
        out = out.when(x.isNull() | (x == ""), F.lit(missing))
    return out.otherwise(x)


def recode(c: Column | str, mapping: Mapping[str, str], default: str | None) -> Column:
    """Map listed values; every other value, NULL included, becomes ``default``."""
    x = _col(c)
    out = None
    for k, v in mapping.items():
        cond = x == F.lit(k)
        out = F.when(cond, F.lit(v)) if out is None else out.when(cond, F.lit(v))
    dflt = F.lit(default).cast("string")
    return dflt if out is None else out.otherwise(dflt)


def replace_values(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Dictionary lookup that keeps unmapped values (and NULL)."""
    if not mapping:
        return _col(c)
    s = _col(c).cast("string")
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in (str(kv[0]), kv[1])])
    return F.coalesce(F.try_element_at(lookup, s), s)


def month_number(c: Column | str, number: Column | None = None) -> Column:
    """Month text to its number when it is a decimal number truncating to 1..12, else NULL."""
    m = text_to_integer(number_text(c) if number is None else number, "int")
    return F.when(m.between(1, 12), m)


def month_name(c: Column | str, number: Column | None = None) -> Column:
    """1..12 (also '4.0', ' 04') to a lower-case English month name; other values and NULL kept."""
    m = month_number(c, number)
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.when(m.isNotNull(), F.element_at(names, m)).otherwise(_col(c))


def month_title(c: Column | str, number: Column | None = None) -> Column:
    """1..12 to a capitalised English month name; everything else NULL."""
    m = month_number(c, number)
    names = F.array(*[F.lit(n.capitalize()) for n in MONTH_NAMES])
    return F.when(m.isNotNull(), F.element_at(names, m))


def draw_key(keys: Sequence[Column | str]) -> Column:
    """The text a row's draws hash: its key columns joined, NULL marked apart from empty text."""
    return F.concat_ws(KEY_SEPARATOR, *[F.coalesce(_col(k).cast("string"), F.lit(NULL_MARK))
                                        for k in keys])


def choose_by_key(values: Sequence, key: Column, seed: int, salt: str) -> Column:
    """Pick one entry of ``values`` from a hash of the seed, the salt and a row key text."""
    digest = F.md5(F.concat_ws(KEY_SEPARATOR, F.lit(str(seed)), F.lit(salt), key))
    h = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(h, F.lit(len(values))) + 1).cast("int"))


def choose_from(values: Sequence, keys: Sequence[Column | str], seed: int, salt: str) -> Column:
    """Pick one entry of ``values`` per row, uniformly over positions (repeats add weight).

    The draw is a hash of the seed, the salt (usually a column name) and the row's key columns,
    so equal rows get equal values under any partitioning, and reruns reproduce the draw. Key
    columns are joined with a separator that cannot appear in feed text, and NULL is encoded
    apart from empty text, so distinct rows hash distinct inputs.
    """
    return choose_by_key(values, draw_key(keys), seed, salt)
