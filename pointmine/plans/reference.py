"""Reference SQL for the queries that SQL can state, one file per query in
the sql folder beside this module.  Each file is DuckDB SQL over views named
after the input tables, with the query's default parameters."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("pointmine.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_names() -> list[str]:
    folder = resources.files("pointmine.plans").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
