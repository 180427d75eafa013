"""Reports over the plant tables, one module per subject.

Next to the modules lies one ``<report>.sql`` file per report whose result can be stated in plain
SQL over the stored tables (DuckDB dialect, default parameters).  It restates what the report
returns, independently of how the Spark plan computes it, and the test suite compares the two.
"""

from __future__ import annotations

from importlib import resources


def report_sql(name: str) -> str:
    """The plain-SQL statement of report ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reports_with_sql() -> list[str]:
    """Names of all reports that have a plain-SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
