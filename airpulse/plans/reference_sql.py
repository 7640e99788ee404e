"""Reference statements of what the jobs return, in DuckDB's SQL dialect.

Each ``.sql`` file states one model or report over the raw tables (or over other
models, by name). ``compose`` turns one of them into a single statement over the raw
tables by prefixing the models it reads as common table expressions. The test suite
runs these statements in DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIRS = [Path(__file__).resolve().parent.parent / "operators" / "sql"]

# model -> the models it reads (raw tables are not listed).
MODEL_DEPENDENCIES = {
    "scored_readings": [],
    "clean_readings": ["scored_readings"],
    "clean_site_snapshots": [],
    "site_mapping": [],
    "site_dimension": ["clean_site_snapshots", "site_mapping"],
    "metro_dimension": ["site_dimension"],
    "site_hours": ["clean_readings", "site_dimension"],
    "metro_hours": ["site_hours"],
    "metro_days_flat": ["metro_hours", "metro_dimension"],
    "metro_readings": ["clean_readings", "site_dimension"],
    "metro_days_ids": ["metro_days_flat"],
}


def load(name: str) -> str:
    for d in SQL_DIRS:
        p = d / f"{name}.sql"
        if p.exists():
            lines = [ln for ln in p.read_text().splitlines() if not ln.lstrip().startswith("--")]
            return "\n".join(lines).strip().rstrip(";")
    raise KeyError(name)


def _order(names: list[str]) -> list[str]:
    out: list[str] = []

    def visit(n):
        for d in MODEL_DEPENDENCIES.get(n, []):
            visit(d)
        if n not in out:
            out.append(n)
    for n in names:
        visit(n)
    return out


def reads_of(name: str) -> list[str]:
    """Models a statement reads, from its ``-- reads: a, b`` header line."""
    for d in SQL_DIRS:
        p = d / f"{name}.sql"
        if p.exists():
            for ln in p.read_text().splitlines():
                if ln.startswith("-- reads:"):
                    return [x.strip() for x in ln[len("-- reads:"):].split(",") if x.strip()]
    return []


def compose(name: str, reads: list[str] | None = None) -> str:
    """The statement ``name`` with the models it reads (and theirs) as CTEs."""
    if reads is None:
        reads = reads_of(name)
    ctes = [f"{m} AS (\n{load(m)}\n)" for m in _order(reads)]
    body = load(name)
    if not ctes:
        return body
    if body[:15].upper() == "WITH RECURSIVE ":
        return "WITH RECURSIVE " + ",\n".join(ctes) + ",\n" + body[15:]
    if body[:5].upper() == "WITH ":
        return "WITH " + ",\n".join(ctes) + ",\n" + body[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + body


def available() -> list[str]:
    names = []
    for d in SQL_DIRS:
        names += [p.stem for p in d.glob("*.sql")]
    return sorted(names)
