"""Tables that a Python worker keeps from one task to the next.

Spark hands workers on from query to query, so without care a worker would hold the
tables of every operator it ever ran.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_tables: dict[str, dict[str, tuple[Hashable, Any]]] = {}


def release_others(operator: str) -> None:
    """Let go of what all other operators keep."""
    for other in [name for name in _tables if name != operator]:
        del _tables[other]


def kept(operator: str, name: str, key: Hashable, make: Callable[[], Any]) -> Any:
    """The table ``name`` of an operator, made anew when ``key`` changes."""
    release_others(operator)
    tables = _tables.setdefault(operator, {})
    if name not in tables or tables[name][0] != key:
        tables.pop(name, None)
        tables[name] = key, make()
    return tables[name][1]
