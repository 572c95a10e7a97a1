"""Reference SQL for the plans, written for DuckDB over the landing tables.

Each ``sql/<name>.sql`` states what the plan of the same name returns, over views
named after the landing tables (stores, products, pos_transactions, pos_feed_lines).
A file may start with ``-- with: a, b`` to use other statements as named CTEs.
The tests run both and compare the results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def available() -> list[str]:
    """Names of all statements that are complete queries."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "enriched")


def _body(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def _deps(name: str) -> list[str]:
    first = _body(name).splitlines()[0] if _body(name) else ""
    if not first.startswith("-- with:"):
        return []
    return [d.strip() for d in first[len("-- with:") :].split(",") if d.strip()]


def _ordered_deps(name: str, seen: list[str]) -> list[str]:
    for dep in _deps(name):
        if dep not in seen:
            _ordered_deps(dep, seen)
            seen.append(dep)
    return seen


def load(name: str) -> str:
    """The complete statement for ``name``, with its dependencies inlined as CTEs."""
    deps = _ordered_deps(name, [])
    body = _body(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in deps)
    statement = "\n".join(line for line in body.splitlines() if not line.startswith("--"))
    if statement.upper().startswith("WITH "):
        return f"WITH {ctes},\n{statement[5:]}"
    return f"WITH {ctes}\n{statement}"
