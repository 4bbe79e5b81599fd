"""Independent DuckDB SQL reference implementations for testing the reports, one file per report.

The queries read views named after the tables and favour clarity over performance.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
# `@tokens(corpus_lines)` expands to `shared/tokens.sql` as a subquery, with `$1` replaced by the argument.
_SHARED_QUERY_PATTERN = re.compile(r"@(\w+)\((\w*)\)")


def load_sql_definitions(folder: Path = _SQL_DIR) -> dict[str, str]:
    """Return the fully expanded SQL of each file in `folder`, keyed by file stem."""
    return {
        path.stem: _expand_shared_queries(path.read_text(encoding="utf-8"))
        for path in sorted(folder.glob("*.sql"))
    }


def _expand_shared_queries(sql: str) -> str:
    def render_subquery(match: re.Match) -> str:
        template = (_SQL_DIR / "shared" / f"{match[1]}.sql").read_text(encoding="utf-8")
        return f"(\n{_expand_shared_queries(template.replace('$1', match[2]))})"

    return _SHARED_QUERY_PATTERN.sub(render_subquery, sql)
