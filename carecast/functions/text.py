"""Text cleaning and strict number parsing as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: ASCII blanks, information separators, NEL, no-break and
# typographic spaces, line/paragraph separators and the ideographic space.
SPACE_CLASS = (r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
               r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
_EDGE_SPACE = f"^{SPACE_CLASS}+|{SPACE_CLASS}+$"

# A decimal numeral: optional sign, digits with an optional point (digits on at
# least one side), optional exponent.  Words such as NaN or inf are rejected.
_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_NUMERAL = f"^{SPACE_CLASS}*({_NUMBER}){SPACE_CLASS}*$"
_INNER_TEXT = f"(?s)^{SPACE_CLASS}*(.*?){SPACE_CLASS}*$"
_HAS_TEXT = "[^" + SPACE_CLASS[1:]  # any character that is not white space
_COMPLETE = f"(?i)^{SPACE_CLASS}*complete{SPACE_CLASS}*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quoted(name: str) -> str:
    """A column name that may hold dots or back-quotes, as a reference to that column."""
    return "`" + name.replace("`", "``") + "`"


def strip_space(c) -> Column:
    """Remove Unicode white space at both ends; inner spaces and case are kept."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def clean_label(c, default: str = "Unknown") -> Column:
    """Stripped label; null or empty after stripping becomes ``default``.

    One anchored extraction strips and tests for emptiness in a single regex pass:
    group 1 is empty exactly when nothing but white space remains.
    """
    col = _col(c)
    inner = F.regexp_extract(col, _INNER_TEXT, 1)
    return F.when(col.isNull() | ~col.rlike(_HAS_TEXT), F.lit(default)).otherwise(inner)


def parse_decimal(c) -> Column:
    """Text to double when it is a plain decimal numeral after stripping, else null.

    A single anchored regex both strips the white space and validates the numeral;
    anything else extracts as the empty string, which parses as null.  Numeric
    input columns pass through with NaN turned into null, so that means skip them
    as missing values.
    """
    col = _col(c)
    return F.regexp_extract(col.cast("string"), _NUMERAL, 1).try_cast("double")


def is_complete_status(c) -> Column:
    """1 when the stripped, lower-cased status equals ``complete``; else 0 (null included)."""
    return F.coalesce(_col(c).rlike(_COMPLETE).cast("tinyint"), F.lit(0).cast("tinyint"))
