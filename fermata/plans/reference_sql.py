"""Plain SQL statements of what some jobs compute, for cross-checking them on another engine.

Each statement in ``sql/<job>.sql`` is written in the naive form (full range joins, window ranks)
over the landed tables registered as views under their own names, so it checks the optimised
Spark plan independently. ``sql/common.sql`` holds the shared definitions (cleaned readings,
batches, default grid) that every statement may use.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and f != "common.sql")


def statement(name: str) -> str:
    """The complete statement for one job: shared definitions followed by its own query."""
    with open(os.path.join(SQL_DIR, "common.sql"), encoding="utf-8") as fh:
        common = "\n".join(line for line in fh.read().splitlines() if not line.startswith("--"))
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        body = fh.read()
    return f"WITH {common.strip()}\n{body.strip()}\n"
