"""Reference queries that define each job's output in plain DuckDB SQL over the source tables.

The queries are in the ``sql`` directory next to each job. They favour clear correctness over
performance, and the tests compare the Spark jobs against them. A ``$name`` placeholder expands to
the contents of ``name.sql``.
"""

import re
from pathlib import Path

_SQL_DIRS = sorted(Path(__file__).parent.glob("*/sql"))


def load_job_sql(name: str, *extra_dirs: Path) -> str:
    """Load the reference SQL for job ``name``, recursively expanding its placeholders."""
    for sql_dir in (*extra_dirs, *_SQL_DIRS):
        path = sql_dir / f"{name}.sql"
        if path.is_file():
            sql = path.read_text(encoding="utf-8")
            return re.sub(
                r"\$(\w+)", lambda match: load_job_sql(match[1], *extra_dirs), sql
            )
    raise LookupError(f"no SQL states {name}")
