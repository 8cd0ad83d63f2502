"""Reference SQL for the datasets and reports, for testing them.

Each ``<name>.sql`` file beside the plan modules states in plain SQL (the
DuckDB dialect, over views named after the source tables) what one query
returns. A file may start with a line ``-- with: a, b`` naming other files
whose results it reads; ``reference_sql`` puts those in front as common
table expressions, in the order given.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

_HERE = Path(__file__).resolve().parent


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


@lru_cache(maxsize=None)
def _body(name: str) -> tuple[tuple[str, ...], str]:
    text = (_HERE / f"{name}.sql").read_text()
    deps: tuple[str, ...] = ()
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- with:"):
        deps = tuple(d.strip() for d in first[len("-- with:"):].split(",") if d.strip())
    return deps, text.strip().rstrip(";")


def _ordered_deps(name: str, seen: list[str]) -> list[str]:
    deps, _ = _body(name)
    for d in deps:
        if d not in seen:
            _ordered_deps(d, seen)
            seen.append(d)
    return seen


def reference_sql(name: str) -> str:
    """The full SQL text of query ``name``, with what it reads inlined."""
    deps = _ordered_deps(name, [])
    _, body = _body(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d)[1]}\n)" for d in deps)
    return f"WITH {ctes}\nFROM (\n{body}\n)"
