"""Reference SQL for queries whose result plain SQL can state, run by DuckDB over views named
after the tables (feed_actions, message_actions, slice_daily, metric_history).

Each file in ``sql/`` is named after the query it states and uses that query's standard
parameters. The tests compare each query with its SQL.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files(__package__) / "sql"
    return {p.name[:-4]: p.read_text() for p in sorted(folder.iterdir(), key=lambda p: p.name)
            if p.name.endswith(".sql")}
