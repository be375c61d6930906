"""Top-k helpers that stay skew-safe at scale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COPIES_AT_ONCE = 100_000  # bounds the array from which copies of a row are written out


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in a total ``order``; planned as TakeOrderedAndProject."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group with a 1-based ``rank`` column.

    ``row_number() <= k`` lets Spark insert a partial per-group limit before the shuffle
    (WindowGroupLimit), so each map task sends at most ``k`` rows per group and a hot
    group never moves whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def number_within_groups(df: DataFrame, group: list[str], order: list[str], name: str = "n") -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group, in ``order``; other columns settle ties.

    Rows equal in all columns are interchangeable. So they are counted, one row for each set
    of copies is given the number of rows before it, and the copies are written out again from
    their count. A group that is mostly copies of one row is small by the time it is sorted.
    """
    rest = [c for c in df.columns if c not in group and c not in order]
    before = Window.partitionBy(*group).orderBy(*[F.col(c).asc_nulls_first() for c in [*order, *rest]])
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    placed = counted.withColumn("_last", F.sum("_copies").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    starts = F.sequence(F.col("_last") - F.col("_copies") + 1, F.col("_last"), F.lit(COPIES_AT_ONCE))
    numbers = F.sequence("_start", F.least(F.col("_last"), F.col("_start") + COPIES_AT_ONCE - 1))
    return placed.withColumn("_start", F.explode(starts)).select(*df.columns, F.explode(numbers).alias(name))
