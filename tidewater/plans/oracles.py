"""Reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file is DuckDB SQL over the same tables, registered
as views under their table names.  Files may name the shared relations in
``sql/shared`` (the cleaned manifest, current readings, monthly series and
so on); those are prepended as common table expressions, dependencies
first.  The tests run both engines and compare the results: the SQL is a
second, independent statement of what each job computes.
"""

from __future__ import annotations

import re
from importlib import resources


def _read_folder(folder) -> dict[str, str]:
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).strip()


def _uses(sql: str, name: str) -> bool:
    return re.search(rf"\b{re.escape(name)}\b", sql) is not None


def compose(body: str, shared: dict[str, str]) -> str:
    """Prefix ``body`` with the shared relations it needs, in dependency order."""
    order: list[str] = []

    def visit(sql: str, seen: tuple[str, ...]) -> None:
        for name, text in shared.items():
            if name in seen or name in order or not _uses(sql, name):
                continue
            visit(_strip_comments(text), seen + (name,))
            order.append(name)

    body = _strip_comments(body)
    visit(body, ())
    if not order:
        return body
    ctes = ",\n".join(f"{n} AS (\n{_strip_comments(shared[n])}\n)" for n in order)
    if re.match(r"(?is)^with\s", body):
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def oracle_queries() -> dict[str, str]:
    root = resources.files("tidewater.plans") / "sql"
    shared = _read_folder(root / "shared")
    return {name: compose(text, shared) for name, text in _read_folder(root).items()}
