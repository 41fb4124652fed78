"""Complete jobs over a folder of Parquet tables.

Each job is a function ``job(spark, tables_dir, **params) -> DataFrame``. Jobs
that store tables write them under a fresh folder of the session's shared
checkpoint folder (``spark.checkpoint.dir``) unless told where.

Beside the jobs of a domain lie ``.sql`` files: the same result stated in plain
SQL over the base tables, used to check the jobs against an independent engine.
"""

from __future__ import annotations

from pathlib import Path

_DOMAINS = ["quotes", "quote_files", "loans", "gdp", "evaluation", "admissions", "passengers", "streams"]


def check_sql() -> dict[str, str]:
    """SQL of every job that has one, keyed by job name."""
    out: dict[str, str] = {}
    for domain in _DOMAINS:
        folder = Path(__file__).parent / domain
        for path in sorted(folder.glob("*.sql")):
            out[path.stem] = path.read_text()
    return out
