"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each `sql/<query>.sql` holds the final SELECT of one query; `sql/staged_lines.sql`
holds the common table expressions they share (typed lines, reasons, first
occurrences, batch and upserted tables, archives).  The tables are read under
their own names.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")
_PREFIX = "staged_lines.sql"


def reference_sql() -> dict[str, str]:
    prefix = (_DIR / _PREFIX).read_text()
    out = {}
    for path in sorted(_DIR.glob("*.sql")):
        if path.name == _PREFIX:
            continue
        out[path.stem] = f"WITH\n{prefix}\nSELECT * FROM (\n{path.read_text().strip()}\n) AS result"
    return out
