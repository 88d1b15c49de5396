"""Reference SQL for the jobs whose result plain SQL states exactly.

Each ``sql/<job>.sql`` file is DuckDB SQL over the tables registered as views
under their own names (``sensor_readings``, ``sensor_messages``,
``word_lines``, ``sensor_temp``). The tests run every job against its SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def load_all() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
