"""Column expressions shared by the jobs. All are built-in Spark expressions (no UDFs), so
they stay inside whole-stage code generation."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end with (?![\s\S]), since $ would also match before a final line break.
WHOLE_NUMBER = r"^[+-]?[0-9]+(?![\s\S])"
# A JSON-style number written as text: optional sign, digits, optional fraction and exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?(?![\s\S])"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?![\s\S])"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(text) -> Column:
    """Text read as a base-10 whole number (BIGINT), or NULL when it is not one.

    Stricter than a cast: no surrounding spaces, fractions or exponents are accepted.
    """
    t = col_(text)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("bigint"))


def decimal_number(text) -> Column:
    """Text read as a DOUBLE when it is written as a plain number, else NULL."""
    t = col_(text)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))


def iso_date(text) -> Column:
    """Text read as a DATE when it is a valid yyyy-mm-dd date, else NULL."""
    t = col_(text)
    return F.when(t.rlike(ISO_DATE), t.try_cast("date"))


def read_as(text, type_name: str) -> Column:
    """Text read as one of the column types used by the record tables."""
    if type_name == "bigint":
        return whole_number(text)
    if type_name == "double":
        return decimal_number(text)
    if type_name == "date":
        return iso_date(text)
    if type_name == "string":
        return col_(text)
    raise ValueError(f"unsupported column type {type_name}")


def present(c) -> Column:
    """Set and non-empty: neither NULL nor ''."""
    c = col_(c)
    return c.isNotNull() & (c != F.lit(""))


def is_exactly(c, value: str) -> Column:
    """Exact, NULL-safe text equality: case and spaces matter, NULL is never equal."""
    return col_(c).eqNullSafe(F.lit(value))


def nfc(text: str) -> str:
    return unicodedata.normalize("NFC", text)


def optional_filter_key(param: str | None) -> tuple[bool, int | None]:
    """Interpret an optional raw text filter parameter.

    Returns ``(active, value)``: an absent or empty parameter is inactive; otherwise the
    parameter must be a base-10 whole number, and ``value`` is None when it is not (so the
    filter matches nothing).
    """
    if param is None or param == "":
        return False, None
    if re.fullmatch(WHOLE_NUMBER, param):
        v = int(param)
        if -(1 << 63) <= v < (1 << 63):
            return True, v
    return True, None
