"""Check SQL shipped beside the operators.

Each ``<name>.sql`` file under the package states, in DuckDB's dialect and
in the direct join form, what the query ``name`` returns from the raw
tables (registered as views under their table names). Tests run it and
compare with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def check_sql() -> dict[str, str]:
    """``{query name: SQL text}`` for every check SQL file in the package."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}
