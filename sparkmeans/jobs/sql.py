"""Registry of the DuckDB restatements kept beside each job's code."""

from __future__ import annotations


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL over the tables registered as views under their names."""
    from sparkmeans.jobs import files, fitting, insight, models, places, profiles, readings, runs, scoring

    out: dict[str, str] = {}
    for module in (readings, scoring, fitting, places, profiles, models, runs, files, insight):
        out.update(module.SQL)
    return out
