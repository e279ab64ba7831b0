"""SQL that states what a query returns, for checking the Spark results.

Each ``*_sql`` module beside an operator module holds one upper-case constant
per query it can state, named after the query.  The statements run in DuckDB
over the same tables registered as views under their table names.  Queries
whose result cannot be stated exactly (estimates, open-ended outputs) have no
entry.
"""

from __future__ import annotations

import importlib

_MODULES = (
    "chatlake.operators.contacts_sql",
    "chatlake.operators.conversations_sql",
    "chatlake.operators.diagnostics_sql",
    "chatlake.operators.captures_sql",
    "chatlake.operators.threads_sql",
    "chatlake.sources.catalog_sql",
)


def all_reference_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for name in _MODULES:
        module = importlib.import_module(name)
        for attr, value in vars(module).items():
            if attr.isupper() and not attr.startswith("_") and isinstance(value, str):
                out[attr.lower()] = value
    return out


def reference_sql(name: str) -> str | None:
    """The SQL for query ``name``, or None when the query has none."""
    return all_reference_sql().get(name)
