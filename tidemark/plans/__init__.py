"""Jobs: each query function takes a session and the folder holding the landing
tables and returns the job's result as a DataFrame; ``run_*`` functions also
write the job's outputs. Expected SQL for DuckDB sits beside the code, one
``.sql`` file per result it states.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The DuckDB SQL that states result ``name`` over views named after the landing tables."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
