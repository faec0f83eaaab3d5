"""Reference SQL (DuckDB dialect) that states what some jobs return.

Each ``sql/<job>.sql`` file computes a job's result from the input tables,
registered as views under their table names.  Tests run the file in DuckDB
and compare it with the Spark job.  Jobs whose output is random by design
(isolation forest flags, training, batch order) or approximate have no file.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def load_all() -> dict[str, str]:
    return {name: load(name) for name in available()}
