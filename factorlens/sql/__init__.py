"""Plain SQL statements of what several jobs compute, used to test them.

Each ``.sql`` file states one job's result over the stored tables registered
as views under their own names.  ``load(name)`` returns the text.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """The SQL text stating what job ``name`` returns."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
