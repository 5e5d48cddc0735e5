"""Column expressions: number parsing, field access, distances and nearest-centroid choice."""

from sparkmeans.functions.numbers import (
    DECIMAL_PATTERN,
    decimal_or_null,
    field,
    split_fields,
)
from sparkmeans.functions.distance import distance_expr, nearest_expr, with_nearest

__all__ = [
    "DECIMAL_PATTERN",
    "decimal_or_null",
    "field",
    "split_fields",
    "distance_expr",
    "nearest_expr",
    "with_nearest",
]
