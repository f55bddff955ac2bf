"""Datasets that are replaced whole or not at all.

Every replacement is written to a folder of its own. One empty file, whose name says
which folder counts from now on, then switches all readers at once. Until then, and if
the write fails, they read the version before. Earlier versions stay for the storage's
own rules on keeping data.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from shoplens.session import file_system

SWITCHES = "_versions"


def _switches(spark: SparkSession, root: str) -> list[str]:
    fs, path = file_system(spark, f"{root}/{SWITCHES}")
    return sorted(f.getPath().getName() for f in fs.listStatus(path)) if fs.exists(path) else []


def current(spark: SparkSession, root: str) -> str:
    """The folder that holds the dataset's present version: ``root`` itself if it was never replaced."""
    switches = _switches(spark, root)
    return f"{root}/{switches[-1].split('-', 1)[1]}" if switches else root


def replace(spark: SparkSession, writes: dict[str, Callable[[str], None]]) -> None:
    """Replace datasets that belong together, each given as its root and a function that fills a new folder.

    All folders are written before the first dataset is switched, so a failed write
    changes none of them. Of two replacements at the same time, the later to finish
    fails and changes nothing.
    """
    ready = []
    for root, write in writes.items():
        number, name = len(_switches(spark, root)), f"v{uuid.uuid4().hex[:12]}"
        write(f"{root}/{name}")
        ready.append((root, number, name))
    if any(len(_switches(spark, root)) != number for root, number, _ in ready):
        raise RuntimeError("another run replaced the same datasets meanwhile")
    for root, number, name in ready:
        fs, path = file_system(spark, f"{root}/{SWITCHES}/{number:09d}-{name}")
        fs.create(path, False).close()
