"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file is one query over the landed feeds and stored tables registered as
views under their names.  Files that read the fact refer to a ``fact`` CTE,
which :func:`statement` prepends from ``fact.sql`` so every statement stands
alone.  The test suite runs them in DuckDB and compares with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")


def names() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != "fact.sql"
    )


def statement(name: str) -> str:
    """The complete statement for ``name``, with the fact inlined when used."""
    body = text(name)
    return _with_fact(body) if "fact" in _cte_refs(body) else body


def _cte_refs(body: str) -> set[str]:
    import re

    return {m.lower() for m in re.findall(r"\b(?:FROM|JOIN)\s+([A-Za-z_]+)", body, flags=re.I)}


def _strip_comments(sql: str) -> str:
    lines = [ln for ln in sql.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def _with_fact(body: str) -> str:
    fact = _strip_comments(text("fact"))
    query = _strip_comments(body)
    if query.upper().startswith("WITH "):
        return f"WITH fact AS (\n{fact}\n),\n{query[5:].lstrip()}"
    return f"WITH fact AS (\n{fact}\n)\n{query}"
