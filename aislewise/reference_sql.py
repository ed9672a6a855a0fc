"""Reference SQL kept beside the plans it describes.

Each ``<area>/sql/<name>.sql`` file states in plain SQL what one job returns, over the raw
tables as views named after them. Tests run the files with DuckDB and compare the results
with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_AREAS = ("plans", "sources", "operators", "streaming")
_ROOT = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql`` from the first area folder holding it."""
    for area in _AREAS:
        path = _ROOT / area / "sql" / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise FileNotFoundError(f"no reference SQL named {name!r}")


def available() -> list[str]:
    """Names of every reference SQL file."""
    return sorted(p.stem for area in _AREAS for p in (_ROOT / area / "sql").glob("*.sql"))
