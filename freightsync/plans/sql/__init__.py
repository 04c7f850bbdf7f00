"""DuckDB SQL stating what some queries return, used to test them.

Each `<query>.sql` file reads the source tables as views under their own names
and computes the query's result with default parameters (empty target, batch
size 10, skip 17).
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every `.sql` file in this folder."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
