"""Strict parsing of payload values held as text.

Export payload values arrive as strings (``" 2"``, ``"n/a"``, ``"1e3"``,
``"$9.10"``).  These expressions accept only well-formed numbers after
trimming white space and give null for everything else, instead of letting
a lenient cast guess.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and digits.
INTEGER_SHAPE = r"^[+-]?[0-9]+$"
# An optional sign, digits with an optional fraction, and an optional exponent.
DECIMAL_SHAPE = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (space, tab, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def strict_int(c: Column | str) -> Column:
    """INT when the trimmed text is a sign and digits within INT range, else null."""
    text = trim_space(c)
    return F.when(text.rlike(INTEGER_SHAPE), text.try_cast("int"))


def strict_decimal(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """DECIMAL(precision, scale), rounded half up, when the trimmed text is a
    decimal number that fits; null for ``NaN``, currency signs, blanks and the like."""
    text = trim_space(c)
    return F.when(text.rlike(DECIMAL_SHAPE), text.try_cast(f"decimal({precision},{scale})"))


def serial_number(c: Column | str = "_serial") -> Column:
    """An event's position in its export response (``_serial``) as a number for ordering."""
    return _col(c).try_cast("decimal(38,0)")
