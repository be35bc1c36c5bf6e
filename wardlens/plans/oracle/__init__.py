"""DuckDB SQL that states independently what each job returns.

Each file is named after the job it checks and reads the input tables as
views named hospital, financials, staffing, patients, visits, flow_events.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
