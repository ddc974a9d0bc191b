"""Top-k rows, per group or overall.

A ranking window that is filtered to its first k rows keeps only the best k per
group and task before the shuffle, so a hot group stays cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k inside each group by ``order`` (which must be a total order)."""
    ranked = df.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)))
    return ranked.where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top k with a 1-based rank column.

    ``orderBy().limit(k)`` plans as a distributed take-ordered (each partition
    keeps k rows); the rank is then numbered over those k rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
