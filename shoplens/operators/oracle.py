"""DuckDB SQL stating what queries return, one .sql file per query.

Batch queries keep theirs in ``operators/sql`` and streaming queries in
``streaming/sql``. Each file reads the raw tables (weblogs, transactions,
reviews, social_posts, topic_messages) as views of those names. Files in
``streaming/sql/parts`` state parts of a result that SQL can fix (live rows
without their arrival stamp, reject positions) for tests.
"""

from __future__ import annotations

from importlib import resources

_FOLDERS = (("shoplens.operators", "sql"), ("shoplens.streaming", "sql"))


def _files():
    for package, folder in _FOLDERS:
        base = resources.files(package).joinpath(folder)
        for p in base.iterdir():
            if p.name.endswith(".sql"):
                yield p


def sql_for(name: str) -> str:
    for p in _files():
        if p.name == f"{name}.sql":
            return p.read_text()
    raise KeyError(name)


def part_sql(name: str) -> str:
    """SQL of a partial result, such as live rows without their stamp."""
    return resources.files("shoplens.streaming").joinpath("sql", "parts", f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {p.name[:-4]: p.read_text() for p in sorted(_files(), key=lambda p: p.name)}
