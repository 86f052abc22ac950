"""Reference SQL of the jobs, for checking results with DuckDB.

Each job that SQL can state has a file NAME.sql beside its code, written
for DuckDB over the raw tables registered as views under their own names.
A file may start with a line '-- with: a, b' naming other jobs it reads;
reference_sql inlines those (and theirs) as common table expressions.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).resolve().parent
_HEADER = "-- with:"

# Jobs whose SQL is another job's SQL with some inputs swapped:
# name -> (base job, {relation read by the base: job that supplies it}).
VARIANTS: dict[str, tuple[str, dict[str, str]]] = {
    "left_episode_messages": ("episode_messages", {"right_stream_timing": "left_stream_timing"}),
    "left_lag_episodes": ("lag_episodes", {"episode_messages": "left_episode_messages"}),
    "left_stream_metrics": (
        "stream_metrics",
        {"right_stream_timing": "left_stream_timing", "lag_episodes": "left_lag_episodes"},
    ),
}


def _parse(name: str) -> tuple[list[str], str]:
    """Dependencies and body of a job's SQL, with a variant's inputs renamed."""
    base, swaps = VARIANTS.get(name, (name, {}))
    text = (_DIR / f"{base}.sql").read_text()
    deps: list[str] = []
    body = []
    for line in text.splitlines():
        if line.startswith(_HEADER):
            deps += [d.strip() for d in line[len(_HEADER):].split(",") if d.strip()]
        else:
            body.append(line)
    sql = "\n".join(body).strip().rstrip(";")
    for old, new in swaps.items():
        sql = re.sub(rf"\b{old}\b", new, sql)
    return [swaps.get(d, d) for d in deps], sql


def available() -> list[str]:
    names = {p.stem for p in _DIR.glob("*.sql")}
    return sorted(names | set(VARIANTS))


def reference_sql(name: str) -> str:
    """Self-contained DuckDB SQL for job `name`."""
    ordered: list[tuple[str, str]] = []
    seen: set[str] = set()

    def visit(job: str) -> None:
        if job in seen:
            return
        deps, body = _parse(job)
        for dep in deps:
            visit(dep)
        seen.add(job)
        ordered.append((job, body))

    deps, body = _parse(name)
    for dep in deps:
        visit(dep)
    if not ordered:
        return body
    ctes = ",\n".join(f"{alias} AS (\n{sql}\n)" for alias, sql in ordered)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
