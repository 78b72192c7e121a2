"""SQL statements that state what some queries return, for checking them.

Each ``<query>.sql`` file is one SELECT over the definitions in
``common_ctes.sql`` (current appointments, fact rows, KPI and detail rows),
written for DuckDB with the five source tables registered as views.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def statement(name: str) -> str:
    """The full statement of a query: shared definitions, then its SELECT.

    A query file that opens with its own ``WITH`` continues the shared list."""
    body = (HERE / f"{name}.sql").read_text().lstrip()
    if body[:4].upper() == "WITH":
        body = "," + body[4:]
    return (HERE / "common_ctes.sql").read_text() + body


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != "common_ctes")
