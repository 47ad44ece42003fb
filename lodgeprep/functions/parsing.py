"""Session-independent parsing of the feeds' numeric text.

Raw listing feeds carry every number as text, often dirty: padded with blanks, written with a
currency sign and thousands separators, or holding junk. These helpers turn such text into typed
columns with built-in expressions only, so they stay inside whole-stage code generation. Every
conversion goes through ``try_cast`` and an explicit shape check, so the result is the same whether
the session runs in ANSI mode or not: text that is not a finite decimal number, or that overflows
the target type, becomes NULL instead of failing the job.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Largest finite double; anything beyond it (or NaN) is not a usable number.
_MAX_DOUBLE = 1.7976931348623157e308

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint", "byte", "short", "integer", "long"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove surrounding white space (blanks, tabs, line breaks), not just spaces."""
    return F.regexp_replace(_col(c).cast("string"), r"^\s+|\s+$", "")


def number_text(c: Column | str, strip: str = "") -> Column:
    """The trimmed text if it is a plain decimal number, else NULL.

    ``strip`` lists characters removed before the check, e.g. ``'$,'`` for money.
    """
    s = _col(c).cast("string")
    if strip:
        s = F.translate(s, strip, "")
    s = strip_blanks(s)
    return F.when(s.rlike(DECIMAL_PATTERN), s)


def _finite(d: Column) -> Column:
    return F.when(d.between(-_MAX_DOUBLE, _MAX_DOUBLE), d)


def text_to_double(n: Column | str) -> Column:
    """Already validated number text (see ``number_text``) to a finite double."""
    return _finite(_col(n).try_cast("double"))


def text_to_decimal(n: Column | str, precision: int = 38, scale: int = 18) -> Column:
    """Already validated number text to an exact decimal."""
    return _col(n).try_cast(f"decimal({precision},{scale})")


def text_to_integer(n: Column | str, to: str = "int") -> Column:
    """Already validated number text to an integer type, truncating toward zero.

    Only the digits before the decimal point are read, so 18-digit ids keep every digit
    ('2.9' gives 2, '-2.9' gives -2, '.5' gives 0). A value outside the target range is NULL.
    """
    s = _col(n)
    whole = F.regexp_extract(s, r"^([+-]?[0-9]*)", 1)
    whole = F.when(whole.rlike(r"[0-9]"), whole).otherwise(F.lit("0"))
    return F.when(s.isNotNull(), whole.try_cast(to))


def text_to_rounded(n: Column | str, to: str = "int") -> Column:
    """Already validated number text, rounded half away from zero on the exact decimal."""
    return F.round(text_to_decimal(n), 0).try_cast(to)


def parse_double(c: Column | str, strip: str = "") -> Column:
    """Text to a finite double; junk, NaN, infinity and overflow give NULL."""
    return text_to_double(number_text(c, strip))


def parse_decimal(c: Column | str, strip: str = "", precision: int = 38, scale: int = 18) -> Column:
    """Text to an exact decimal, for sums and means that must not depend on row order."""
    return text_to_decimal(number_text(c, strip), precision, scale)


def parse_integer(c: Column | str, to: str = "int", strip: str = "") -> Column:
    """Text to an integer type, truncating any fraction toward zero (see ``text_to_integer``)."""
    return text_to_integer(number_text(c, strip), to)


def parse_money(c: Column | str, strip: str = "$,") -> Column:
    """Currency text such as ``$1,234.50`` to a double. ``strip='$'`` keeps separators (narrow form)."""
    return parse_double(c, strip)


def round_half_up(c: Column | str, to: str = "int", strip: str = "") -> Column:
    """Parse text and round half away from zero to an integer type (2.5 gives 3, -2.5 gives -3).

    Rounding is done on the exact decimal, never on a binary double.
    """
    return text_to_rounded(number_text(c, strip), to)


def round_to_int(c: Column | str) -> Column:
    """Round an already numeric column half away from zero to int; overflow and NaN give NULL."""
    return F.round(_finite(_col(c).try_cast("double")), 0).try_cast("int")


def with_number_text(df, columns: dict[str, str], prefix: str = "_n_"):
    """Adds ``<prefix><col>``: the validated number text of each listed column.

    ``columns`` maps a column to the characters stripped before the check ('$,' for money).
    Parsing in two projections keeps the trim-and-check of each column computed once even when
    several typed expressions read it, and keeps the generated code of wide tables small.
    """
    return df.select("*", *[_named_number_text(c, strip, prefix)
                             for c, strip in columns.items()])


@lru_cache(maxsize=1024)
def _named_number_text(c: str, strip: str, prefix: str) -> Column:
    # Expressions of named columns are built once per process: building them is many JVM calls.
    return number_text(c, strip).alias(f"{prefix}{c}")


def is_numeric(data_type: str) -> bool:
    t = data_type.lower()
    return t in _INTEGER_TYPES or t in ("double", "float") or t.startswith("decimal")


def text_as(n: Column | str, data_type: str) -> Column:
    """Already validated number text to a numeric type: integers truncate, doubles keep fractions."""
    t = data_type.lower()
    if t in _INTEGER_TYPES:
        return text_to_integer(n, t)
    return _col(n).try_cast(t) if t.startswith("decimal") else text_to_double(n).cast(t)


def parse_as(c: Column | str, data_type: str, strip: str = "") -> Column:
    """Lenient typed parse: integers truncate, doubles keep fractions."""
    t = data_type.lower()
    if is_numeric(t):
        return text_as(number_text(c, strip), t)
    if t == "string":
        return _col(c).cast("string")
    return _col(c).try_cast(t)


def whole_number(c: Column | str, to: str = "bigint") -> Column:
    """Text that is a whole number after trimming white space, as ``to``; anything else NULL.

    Used for listing ids: broken rows whose id holds a text fragment get NULL.
    """
    s = strip_blanks(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s).try_cast(to)
