"""Reference DuckDB queries that independently define each job's expected output from the input tables.

No job runs this SQL; the tests compare job output against it. ``${name}`` is a placeholder for the subquery in
``plans/sql/shared/name.sql``.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _PACKAGE_DIR / "plans" / "sql" / "shared"


def read_sql(path: Path) -> str:
    """Read a SQL file and recursively expand its shared subquery placeholders."""
    sql = path.read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"({read_sql(_SHARED_SQL_DIR / f'{match[1]}.sql')})",
        sql,
    )


def load_expected_sql() -> dict[str, str]:
    """Load all reference queries, keyed by job name."""
    return {
        path.stem: read_sql(path) for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    }
