"""SQL statements of the jobs whose results plain SQL can state.

Each ``txwatch/sql/<name>.sql`` file computes, over the warehouse tables
registered as views under their own names, the same rows as the job of that
name with its default parameters. Amounts are cast to text so that engines
which export wide decimals as floating point keep every digit. The tests
compare each job with its statement.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files("txwatch") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
