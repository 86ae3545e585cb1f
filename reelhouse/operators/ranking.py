"""Top-n rows per group, the one ranking shape the pipeline uses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int = 1, rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows of each group under ``order``; ties are broken by ``order`` alone.

    Filtering directly on ``row_number`` lets Spark plan a partial
    ``WindowGroupLimit`` before the shuffle, so each task forwards at most
    ``n`` rows per group.  With ``rank_col`` the rank is kept as a column.
    """
    name = rank_col or "_group_rank"
    ranked = df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    kept = ranked.where(F.col(name) <= n)
    return kept if rank_col else kept.drop(name)
