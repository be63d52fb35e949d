"""Reference SQL for the jobs: each file states, in DuckDB SQL over the input tables, what
the job of the same name returns. Tests run both and compare the results."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
