"""DuckDB statements stating what some jobs return, used to test them.

Each ``<query>.sql`` file is a SELECT over the raw tables (registered as
views under their names) that may use ``conformed``, the DuckDB text of the
typed sale lines in ``conformed_lines.sql``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "conformed_lines")


def statement(name: str) -> str:
    """The full DuckDB statement for ``name``, with the conformed lines prepended."""
    body = (_HERE / f"{name}.sql").read_text().strip().rstrip(";")
    body = "\n".join(line for line in body.splitlines() if not line.startswith("--"))
    conformed = "\n".join(
        line for line in (_HERE / "conformed_lines.sql").read_text().splitlines() if not line.startswith("--")
    )
    if body.upper().startswith("WITH"):
        return f"WITH {conformed},\n{body[4:].lstrip()}"
    return f"WITH {conformed}\n{body}"
