"""One-pass approximate aggregates with bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_values(df: DataFrame, column: str, phi: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """``column, estimate``: every value (NULL is one) that holds at least ``phi`` of the rows.

    One aggregation whose tasks each keep a summary of at most ``tracked`` values. Estimates
    are off by at most 3.5 / ``tracked`` of the rows. Values are reported from 0.75 ``phi`` on, so
    that no error of an estimate hides a value that reaches ``phi``.
    """
    most = min(tracked, int(2 / phi))  # more values than can pass the filter
    summary = df.agg(
        F.expr(f"approx_top_k(`{column}`, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("rows")
    )
    return (
        summary.select("rows", F.inline("top"))
        .where(F.col("count") >= 0.75 * phi * F.col("rows"))
        .select(F.col("item").alias(column), F.col("count").alias("estimate"))
    )


def approx_distinct_by(df: DataFrame, group: list[str], column: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL ``column`` values per group."""
    return df.where(F.col(column).isNotNull()).groupBy(*group).agg(
        F.approx_count_distinct(column, rsd).alias("distinct")
    )
