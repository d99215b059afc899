"""Reference SQL (DuckDB dialect) that states what some jobs return.

Each ``<name>.sql`` file computes the same rows as the job of that name
from the landed tables registered as views under their table names. They
serve as independent checks of the Spark plans.

A file whose first line is ``-- uses: a, b`` reads the rows of ``a.sql`` and
``b.sql`` under those names; :func:`reference_sql` binds them as common
table expressions in front of the file's own query, so every returned
statement stands alone.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(os.path.abspath(__file__))
_USES = re.compile(r"--\s*uses:\s*(.+)")


def _text(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def _uses(text: str) -> list[str]:
    m = _USES.match(text.lstrip())
    return [u.strip() for u in m.group(1).split(",")] if m else []


def _query(text: str) -> str:
    """The statement without its leading comment lines."""
    lines = text.strip().splitlines()
    while lines and lines[0].lstrip().startswith("--"):
        lines.pop(0)
    return "\n".join(lines)


def _needed(name: str, seen: list[str]) -> list[str]:
    """Names ``name`` reads, dependencies first, each once."""
    for used in _uses(_text(name)):
        if used not in seen:
            _needed(used, seen)
            seen.append(used)
    return seen


def reference_sql(name: str) -> str:
    text = _text(name)
    deps = _needed(name, [])
    if not deps:
        return text
    ctes = ",\n".join(f"{d} AS (\n{_query(_text(d))}\n)" for d in deps)
    body = _query(text)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"

