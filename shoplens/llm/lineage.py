"""Cut the lineage of a table in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplens.session import shared_dir


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder, which outlives executors."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
