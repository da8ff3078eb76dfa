"""Reference SQL of the queries whose results SQL can state.

Each query's SQL sits in a ``<query>.sql`` file beside the module that
computes it. The SQL is written for DuckDB over the same tables registered
as views under their table names; tests compare each query with it.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent.parent
_FOLDERS = ["operators", "streaming", "plans"]


def oracle_files() -> dict[str, Path]:
    files: dict[str, Path] = {}
    for folder in _FOLDERS:
        for path in sorted((_PACKAGE / folder).glob("*.sql")):
            files[path.stem] = path
    return files


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL text."""
    return {name: path.read_text() for name, path in oracle_files().items()}
