"""DuckDB statements that state what some reports return, one file per
report, named after it. They read the extracts registered as views under
their table names and serve as an independent check of the Spark code.

A statement may read another one's result by naming it in braces, as in
``SELECT * FROM ({report_phases}) AS phases``. Files whose names start with
an underscore are shared fragments (part of a WITH list, say) that several
statements include the same way; they state no report of their own.
"""

from __future__ import annotations

import re
from importlib import resources

_REFERENCE = re.compile(r"\{([a-z0-9_]+)\}")


def check_sql() -> dict[str, str]:
    """Report name to SQL text, for every statement in this folder."""
    out = {}
    for entry in sorted(resources.files(__name__).iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return {name: _expand(sql, out) for name, sql in out.items() if not name.startswith("_")}


def _expand(sql: str, statements: dict[str, str]) -> str:
    """Replaces each ``{name}`` of a known statement by that statement."""
    return _REFERENCE.sub(
        lambda m: _expand(statements[m.group(1)], statements) if m.group(1) in statements else m.group(0), sql
    )
