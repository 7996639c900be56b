"""End-to-end batch jobs.

Each job has two forms: a function of the input DataFrame(s) that returns
the result, and a ``run_<job>(spark, tables_dir)`` function that reads the
job's tables from a folder and calls it.  Where a job's result can be
stated in SQL, the same folder holds ``<job>.sql``: the result expressed
over the raw tables, used by the tests as an independent check.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(job: str) -> str:
    """The SQL statement of a job's result over the raw tables."""
    return resources.files(__package__).joinpath(f"{job}.sql").read_text()


def jobs_with_sql() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
