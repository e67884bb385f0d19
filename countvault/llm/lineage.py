"""Cutting long lineages in the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from countvault.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """The same rows, read back from the session's checkpoint folder from now on."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
