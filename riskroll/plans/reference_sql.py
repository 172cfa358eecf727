"""Reference SQL (DuckDB dialect) stating what several jobs return, read from the ``sql`` folder.

Each file is named after the job it states; the tables are referred to by their names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

ALL: dict[str, str] = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

# SQL for jobs whose result depends on file order. It reads the Parquet files directly (``{dir}`` is the
# folder of tables) to get each row's position, so it cannot run over plain table views.
ORDERED: dict[str, str] = {p.stem: p.read_text() for p in sorted((SQL_DIR / "ordered").glob("*.sql"))}
