"""SQL (DuckDB dialect) stating what several jobs return, over the
landing tables registered as views under their names. Used to test the jobs."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The text of ``<name>.sql`` in this folder."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Names of every statement in this folder."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
