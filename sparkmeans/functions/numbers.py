"""Parsing of comma-separated fields into finite doubles.

A field is a usable number when, trimmed of spaces, it is a plain decimal number: an optional
sign, digits with an optional decimal point (or a point followed by digits) and an optional
exponent.  NaN, infinities, values that overflow a double, quoted numbers, numbers with units
(``61%``, ``<5``) and empty fields are not usable.  Every check is a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal number: sign, digits, optional point and fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The same, with any number of spaces before and after.
PADDED_DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

_INF = float("inf")


def split_fields(line: Column | str) -> Column:
    """Split a line at every comma, keeping empty fields (n commas give n + 1 fields)."""
    return F.split(_col(line), ",", -1)


def field(fields: Column | str, index: int) -> Column:
    """Zero-based field of a split line, NULL when the line is too short."""
    return F.get(_col(fields), F.lit(index))


def decimal_or_null(text: Column | str) -> Column:
    """The finite double written in ``text`` (spaces around it allowed), or NULL.

    The pattern admits only spaces around the number, and Spark's cast ignores those, so no
    separate trim is needed.  Adding 0.0 folds negative zero into zero, so that ``0`` and ``-0``
    group as one value.  The expression is kept small: it is evaluated once per field and row.
    """
    raw = _col(text)
    value = F.when(raw.rlike(PADDED_DECIMAL_PATTERN), raw.try_cast("double"))
    return F.when(F.abs(value) < F.lit(_INF), value + F.lit(0.0))


def finite_or_null(value: Column | str) -> Column:
    """A double column with NaN and infinities turned into NULL and -0.0 into 0.0."""
    v = _col(value).cast("double")
    finite = F.when(F.abs(v) < F.lit(_INF), v)
    return F.when(finite == 0.0, F.lit(0.0)).otherwise(finite)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
