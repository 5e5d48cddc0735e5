"""Feature extraction and row validity.

Line input: the features are fields at zero-based positions of the comma-split line, in the
order given (a position may repeat).  A line is valid when every used field is a finite decimal
number; invalid lines are dropped silently by the fits, or listed with a reason by
:func:`quarantine_reasons`.

Array input: a row is valid when the array is not NULL, has exactly ``dim`` elements and every
element is a finite, non-NULL number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmeans.functions.numbers import DECIMAL_PATTERN, decimal_or_null, field, finite_or_null, split_fields
from sparkmeans.operators.rows import keep_where


def feature_names(dim: int, prefix: str = "x") -> list[str]:
    return [f"{prefix}{i}" for i in range(dim)]


def check_positions(positions: Sequence[int]) -> list[int]:
    cols = [int(p) for p in positions]
    if not cols:
        raise ValueError("at least one feature position is required")
    if any(p < 0 for p in cols):
        raise ValueError("feature positions must be zero or positive")
    return cols


def line_features(lines: DataFrame, positions: Sequence[int], prefix: str = "x") -> tuple[DataFrame, list[str]]:
    """Add one parsed column per position (NULL where the field is not a usable number)."""
    cols = check_positions(positions)
    names = feature_names(len(cols), prefix)
    fields = split_fields("line")
    parsed = [decimal_or_null(field(fields, p)).alias(n) for p, n in zip(cols, names)]
    return lines.select("*", *parsed), names


def all_present(names: Sequence[str]) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull()
    return cond


def valid_line_points(lines: DataFrame, positions: Sequence[int], prefix: str = "x") -> tuple[DataFrame, list[str]]:
    """Lines whose used fields are all usable numbers, with the parsed features."""
    df, names = line_features(lines, positions, prefix)
    return keep_where(df, all_present(names)), names


def vector_of(names: Sequence[str]) -> Column:
    return F.array(*[F.col(n) for n in names])


def array_features(df: DataFrame, column: str, dim: int, prefix: str = "x") -> tuple[DataFrame, list[str]]:
    """Split an array column into ``dim`` feature columns; NULL features unless the row is valid."""
    if dim < 1:
        raise ValueError("dim must be at least 1")
    names = feature_names(dim, prefix)
    arr = F.col(column)
    elems = [finite_or_null(F.get(arr, F.lit(i))) for i in range(dim)]
    ok = arr.isNotNull() & (F.size(arr) == dim)
    for e in elems:
        ok = ok & e.isNotNull()
    return df.select("*", *[F.when(ok, e).alias(n) for e, n in zip(elems, names)]), names


def valid_array_points(df: DataFrame, column: str, dim: int, prefix: str = "x") -> tuple[DataFrame, list[str]]:
    out, names = array_features(df, column, dim, prefix)
    return keep_where(out, all_present(names)), names


# Reason codes for rejected fields, in the order they are tested.
REASONS = ("missing", "empty", "not_finite", "not_numeric")

_NOT_FINITE_WORDS = r"^(?i)(nan|[+-]?inf|[+-]?infinity)\z"


def field_reason(text: Column) -> Column:
    """Why a field is not a usable number, or NULL when it is one."""
    trimmed = F.trim(text)
    decimal = trimmed.rlike(DECIMAL_PATTERN)
    value = trimmed.try_cast("double")
    return (
        F.when(text.isNull(), F.lit("missing"))
        .when(trimmed == "", F.lit("empty"))
        .when(trimmed.rlike(_NOT_FINITE_WORDS), F.lit("not_finite"))
        .when(decimal & ~(F.abs(value) < F.lit(float("inf"))), F.lit("not_finite"))
        .when(~decimal, F.lit("not_numeric"))
    )


def quarantine_reasons(lines: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Add ``field_index`` and ``reason`` of the first failing used field (both NULL if valid)."""
    cols = check_positions(positions)
    fields = split_fields("line")
    checks = [(p, field_reason(field(fields, p))) for p in cols]
    index: Column = F.lit(None).cast("int")
    reason: Column = F.lit(None).cast("string")
    for p, r in reversed(checks):
        index = F.when(r.isNotNull(), F.lit(p)).otherwise(index)
        reason = F.when(r.isNotNull(), r).otherwise(reason)
    return lines.select("*", index.alias("field_index"), reason.alias("reason"))
