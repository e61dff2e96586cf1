"""Reference SQL for DuckDB, kept beside the jobs it describes.

Each ``<job>.sql`` file in this folder states in plain SQL what the job of the
same name returns, over views named after the tables.  ``{{kept_trips}}``
stands for the shared definition of cleaned trips in ``kept_trips.sql`` and
``{{target_rows}}`` adds the loadable target rows of ``target_rows.sql``.
These are test oracles; the jobs themselves never run them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    if "{{target_rows}}" in text:
        text = text.replace("{{target_rows}}", "{{kept_trips}},\n" + (_HERE / "target_rows.sql").read_text())
    if "{{kept_trips}}" in text:
        text = text.replace("{{kept_trips}}", (_HERE / "kept_trips.sql").read_text())
    return text


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in ("kept_trips", "target_rows"))


def kept_trips_cte() -> str:
    """The shared CTE text defining ``trip_rows``, ``named`` and ``kept``."""
    return (_HERE / "kept_trips.sql").read_text()
