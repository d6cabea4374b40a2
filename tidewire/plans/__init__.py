"""End-to-end jobs, one module per feed or table family.

Each job comes as a ``*_frame`` transformation of input DataFrames, usable on
batch and streaming reads alike, and as a function of ``(spark, tables_dir)``
that runs it over tables landed as ``<tables_dir>/<name>.parquet``.  Some jobs
also ship a DuckDB statement that states the same result (``<job>.sql``); the
tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def duckdb_statement(name: str) -> str:
    """The DuckDB statement for job ``name``, kept beside its code as ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def duckdb_statement_names() -> list[str]:
    """Names of the jobs that ship a DuckDB statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
