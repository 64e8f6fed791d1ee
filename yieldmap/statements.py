"""Reference DuckDB SQL that specifies each job's expected output and shares no code with the job.

Each statement is named after its job, is stored in the ``sql`` directory of the job's package, and references
the input tables by name. The tests run both and compare results. Statements favour readability over performance.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_COMMON_CTES_PATH = _PACKAGE_DIR / "plans" / "sql" / "_common_tables.sql"


def list_statement_names() -> list[str]:
    """Return the sorted names of the jobs that have a reference SQL statement."""
    return sorted(_files())


def load_statement(name: str) -> str:
    """Load a job's SQL statement with the common CTEs prepended."""
    return with_common_ctes(_files()[name].read_text("utf-8"))


def with_common_ctes(sql: str) -> str:
    """Prepend the common table expressions shared by all statements to a query."""
    return f"WITH {_COMMON_CTES_PATH.read_text('utf-8')}\nSELECT * FROM (\n{sql})"


def _files() -> dict[str, Path]:
    return {
        path.stem: path
        for path in _PACKAGE_DIR.glob("*/sql/*.sql")
        if path != _COMMON_CTES_PATH
    }
