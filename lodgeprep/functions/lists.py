"""Parsing of the feeds' list-like text columns (amenities, host verifications)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgeprep.functions.parsing import _col

# One item: a double-quoted run (commas allowed inside) or a run without commas.
_ITEM = r'("[^"]*"|[^,"]+)+'


def amenity_items(c: Column | str) -> Column:
    """``{TV,"Air conditioning"}`` or ``[TV,Wifi]`` to a de-duplicated array of items.

    Strips the outer braces or brackets, splits on commas outside double quotes, removes the
    quotes, trims white space and drops empty items. Case is kept.
    """
    s = F.regexp_replace(_col(c), r"^\s*[\{\[]|[\}\]]\s*$", "")
    items = F.regexp_extract_all(s, F.lit(_ITEM), 0)
    cleaned = F.transform(items, lambda x: F.regexp_replace(F.regexp_replace(x, '"', ""),
                                                            r"^\s+|\s+$", ""))
    return F.array_distinct(F.filter(cleaned, lambda x: x != ""))


def verification_items(c: Column | str) -> Column:
    """``['email', 'phone']`` to a de-duplicated array; ``None`` and NULL give no items."""
    s = F.regexp_replace(_col(c), r"^\s*\[|\]\s*$", "")
    items = F.split(s, ",")
    cleaned = F.transform(items, lambda x: F.regexp_replace(x, r"^[\s']+|[\s']+$", ""))
    arr = F.array_distinct(F.filter(cleaned, lambda x: x != ""))
    return F.when(_col(c).isNull() | (F.trim(_col(c)) == "None"), F.array().cast("array<string>")) \
        .otherwise(arr)
