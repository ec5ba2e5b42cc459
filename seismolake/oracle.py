"""DuckDB statements stating what some jobs return, kept beside each job's code as .sql files.

Each file is named for the job it checks and reads the input tables as views under their own
names (quake_events, feed_responses, lookup_responses, load_runs, ingest_marks).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_HERE.glob("*/sql/*.sql"))}


def oracle_statements() -> dict[str, str]:
    return {name: path.read_text() for name, path in oracle_files().items()}
