"""Column expressions for cleaning categorical export values and text-held numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"

# The export's two-character missing marker: a backslash followed by N.
MISSING_MARKER = "\\N"


def trim_spaces(col: Column) -> Column:
    """Strip leading and trailing space characters only; tabs and line breaks stay."""
    return F.trim(col)


def trim_whitespace(col: Column) -> Column:
    """Strip all leading and trailing white space: spaces, tabs and line breaks."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def normalize_category(col: Column, fill_null: bool = True, whitespace: bool = False, null_tokens=()) -> Column:
    """Trim a category; blank text becomes 'unknown'.

    NULL becomes 'unknown' when fill_null is set and stays NULL otherwise. Values listed in
    null_tokens (such as the missing marker) are folded into 'unknown' only on request.
    """
    trimmed = trim_whitespace(col) if whitespace else trim_spaces(col)
    cleaned = F.when(trimmed == "", F.lit(UNKNOWN)).otherwise(trimmed)
    if null_tokens:
        cleaned = F.when(cleaned.isin(*null_tokens), F.lit(UNKNOWN)).otherwise(cleaned)
    if fill_null:
        cleaned = F.coalesce(cleaned, F.lit(UNKNOWN))
    return cleaned


def text_number(col: Column, dtype: str = "double") -> Column:
    """A number held as text; the missing marker and anything unparsable become NULL."""
    return F.col(col).try_cast(dtype) if isinstance(col, str) else col.try_cast(dtype)


def text_integer(col: Column) -> Column:
    """An integer held as text, read through decimal so that '1.5' is not silently rounded."""
    c = F.col(col) if isinstance(col, str) else col
    dec = c.try_cast("decimal(38,10)")
    return F.when(dec == F.floor(dec), dec.try_cast("bigint"))


def text_boolean(col: Column) -> Column:
    """'true'/'false' text in any case; other values become NULL."""
    c = F.col(col) if isinstance(col, str) else col
    low = F.lower(F.trim(c))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def text_decimal(col: Column, precision: int = 38, scale: int = 10) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(f"decimal({precision},{scale})")
