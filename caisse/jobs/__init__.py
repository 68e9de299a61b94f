"""Jobs: one function per report or load, each taking ``(spark, base_dir)``.

``base_dir`` is a folder holding the tables as ``<name>.parquet``.  Jobs that
write (ingest, archive, versioned loads, streams) write under the session's
shared work folder (see :mod:`caisse.session`) and return what they wrote,
read back.

Where a job's result can be stated in plain SQL, the statement sits next to
the job as ``<job>.sql``; the tests run it in DuckDB over the same tables and
compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """SQL text stating what job ``name`` returns, or None when there is none."""
    path = resources.files(__package__).joinpath("sql", f"{name}.sql")
    if not path.is_file():
        return None
    return path.read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
