"""Reference SQL for the jobs, written for DuckDB over the input tables.

Each file in ``sql/`` is named after the job it states in SQL. ``_panel.sql``
opens a ``WITH`` clause defining the long measures, the merged panel ``M``,
the enriched panel ``P``, the feed ``F`` and its current state ``FL``; a
job's file continues it (with more ``, name AS (...)`` definitions or
directly with its ``SELECT``). Tests run the statements in DuckDB over the
same Parquet tables, registered as views under their table names, and
compare the rows with the Spark result.
"""

from __future__ import annotations

from importlib import resources

SHARED = "_panel.sql"


def _sql_files() -> dict[str, str]:
    folder = resources.files("cumulus.plans").joinpath("sql")
    return {f.name: f.read_text(encoding="utf-8") for f in folder.iterdir()
            if f.name.endswith(".sql")}


def oracle_queries() -> dict[str, str]:
    """Job name to a complete DuckDB statement, for every job with reference SQL."""
    files = _sql_files()
    shared = files.pop(SHARED).rstrip()
    return {name[:-4]: f"{shared}\n{body}" for name, body in sorted(files.items())}


def shared_definitions() -> str:
    """The shared ``WITH`` clause that every statement starts with."""
    return _sql_files()[SHARED].rstrip()


# Names the shared clause defines, for callers that materialize them once.
SHARED_NAMES = ("c_long", "d_long", "r_long", "M", "P", "F", "FL")
