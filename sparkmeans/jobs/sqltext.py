"""DuckDB SQL fragments that restate the jobs' rules, for checking them against an independent engine.

The restatements read the same Parquet tables registered as views under their table names.
"""

from __future__ import annotations

# Plain decimal number (sign, digits, point, exponent), matched against the whole trimmed field.
DECIMAL_RE = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
READ_AT_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"


def fld(i: int, line: str = "line") -> str:
    """Zero-based comma field of ``line`` (NULL past the end)."""
    return f"string_split({line}, ',')[{i + 1}]"


def num(expr: str) -> str:
    """The finite double written in ``expr``, else NULL; -0 becomes 0."""
    t = f"trim({expr})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_RE}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
        f"THEN TRY_CAST({t} AS DOUBLE) + CAST(0 AS DOUBLE) END)"
    )


def read_at(line: str = "line") -> str:
    f1 = fld(1, line)
    return f"(CASE WHEN regexp_full_match({f1}, '{READ_AT_RE}') THEN try_strptime({f1}, '%Y-%m-%dT%H:%M:%SZ') END)"


def station(line: str = "line") -> str:
    return f"upper(trim({fld(0, line)}))"


def sum_diff(center: str, xs: list[str]) -> str:
    """``|sum(c_i - x_i)|`` summed left to right; ``center`` is a 1-based list expression."""
    terms = [f"({center}[{i + 1}] - {x})" for i, x in enumerate(xs)]
    total = terms[0]
    for t in terms[1:]:
        total = f"({total} + {t})"
    return f"abs({total})"


def points_cte(positions: list[int], table: str = "reading_lines", name: str = "p") -> str:
    """CTE ``name``: valid lines of ``table`` with ``rid`` (row number) and x1..xd."""
    cols = ", ".join(f"{num(fld(p))} AS x{i + 1}" for i, p in enumerate(positions))
    cond = " AND ".join(f"x{i + 1} IS NOT NULL" for i in range(len(positions)))
    return (
        f"{name}_all AS (SELECT *, row_number() OVER () AS rid, {cols} FROM {table}), "
        f"{name} AS (SELECT * FROM {name}_all WHERE {cond})"
    )


def model_cte(model_id: str, name: str = "m") -> str:
    return f"{name} AS (SELECT DISTINCT cluster_id, center FROM centroid_models WHERE model_id = '{model_id}')"


def nearest_cte(points: str, model: str, dim: int, ties: str = "lowest", name: str = "n") -> str:
    """CTE ``name``: each point row with its nearest ``cluster_id`` and ``dist``."""
    xs = [f"{points}.x{i + 1}" for i in range(dim)]
    order = "cluster_id" if ties == "lowest" else "cluster_id DESC"
    return (
        f"{name}_all AS (SELECT {points}.*, {model}.cluster_id, {sum_diff(model + '.center', xs)} AS dist "
        f"FROM {points}, {model}), "
        f"{name} AS (SELECT * FROM {name}_all QUALIFY row_number() OVER (PARTITION BY rid ORDER BY dist, {order}) = 1)"
    )


def valid_vector(col: str, dim: int) -> str:
    return (
        f"({col} IS NOT NULL AND len({col}) = {dim} AND "
        f"len(list_filter({col}, lambda v: v IS NULL OR NOT isfinite(v))) = 0)"
    )
