"""Reference SQL (DuckDB dialect) for the deterministic reports.

Each ``sql/<report>.sql`` states what one report returns over the landed
tables registered as views under their own names. Reports over clean daily
bars refer to a ``clean`` relation, defined once in ``clean_daily_bars.sql``.
These are used as independent checks of the Spark jobs.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")
CLEAN = "clean_daily_bars"


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read().strip()


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and f[:-4] != CLEAN)


def _body(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def _uses(text: str) -> list[str]:
    """Other reports a query builds on, named in a ``-- uses: a, b`` line."""
    found = re.search(r"(?m)^--\s*uses:\s*(.+)$", text)
    return [u.strip() for u in found.group(1).split(",")] if found else []


def reference_sql(name: str) -> str:
    """The full query for report ``name``.

    Reports named in a ``-- uses:`` line are attached as relations of the same
    name, and the clean-bars relation is attached when referred to.
    """
    text = _read(name)
    body = _body(text)
    ctes = [f"{u} AS (\n{reference_sql(u)}\n)" for u in _uses(text)]
    if re.search(r"\bclean\b", body):
        ctes.append(f"clean AS (\n{_body(_read(CLEAN))}\n)")
    if not ctes:
        return body
    head = ",\n".join(ctes)
    if re.match(r"(?is)^\s*WITH\s", body):
        return re.sub(r"(?is)^\s*WITH\s", lambda _m: f"WITH {head},\n", body, count=1)
    return f"WITH {head}\n{body}"
