"""Alerts when an owner is suddenly granted far more patents than in the weeks before.

Patents arrive in weekly files, some of them weeks after their grant date. A date is judged when a
file has arrived that is too late to add to it, so an alert is final when it is raised.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from grantgraph.operators.cleaning import clean_patent_condition
from grantgraph.streaming.patents import _run, read_raw_patent_stream

LATENESS = 28  # days after its grant date on which a patent still counts
BEFORE = 56  # days before a date with which it is compared
LEAST = 3  # grants of an alert, and how many times the usual number of a week they must be
DAY_MS = 86_400_000
STATE = "days array<int>, patents array<string>, past array<int>, grants array<int>"


def _day(text: Column) -> Column:
    """A real day written as YYYY-MM-DD, else NULL."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast("date"))


def delivered_patents(raw: DataFrame) -> DataFrame:
    """Clean rows with a real date from properly named files: ``id, granted, arrived, in_time`` (and the watermark).

    The watermark follows the dates of all files, also of those without a clean row.
    """
    name = F.regexp_extract("filename", r"^ipg(\d{2})(\d{2})(\d{2})\.xml$", 0)
    arrived = _day(F.concat(F.lit("20"), F.substring(name, 4, 2), F.lit("-"), F.substring(name, 6, 2), F.lit("-"), F.substring(name, 8, 2)))
    dated = raw.withColumn("arrived", arrived.cast("timestamp")).withWatermark("arrived", f"{LATENESS} days")
    # One condition that needs "arrived", or Spark would drop rows before they move the watermark.
    kept = dated.where(F.when(F.col("arrived").isNotNull(), clean_patent_condition() & _day(F.col("date")).isNotNull()))
    granted = _day(F.col("date"))
    return kept.select("id", granted.alias("granted"), "arrived", (F.col("arrived").cast("date") <= F.date_add(granted, LATENESS)).alias("in_time"))


def judge_owner(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add an owner's new patents, judge the dates to which no more can be added, and set the next timer."""
    days, patents, past, grants = state.get if state.exists else ([], [], [], [])
    pending = set(zip(days, patents))
    for frame in frames:
        pending.update(zip(frame["day"].tolist(), frame["id"].tolist()))
    counts = dict(zip(past, grants))
    today = state.getCurrentWatermarkMs() // DAY_MS
    alerts = []
    for day, new in sorted(Counter(d for d, _ in pending if d < today).items()):
        counts[day] = new
        earlier = sum(n for d, n in counts.items() if day - BEFORE <= d < day)
        if counts[day] >= LEAST and counts[day] * BEFORE >= LEAST * 7 * earlier:
            alerts.append((key[0], day, counts[day], earlier))
    pending = sorted(x for x in pending if x[0] >= today)
    counts = {d: n for d, n in counts.items() if d >= today - BEFORE}
    if pending or counts:
        state.update(([d for d, _ in pending], [p for _, p in pending], list(counts), list(counts.values())))
        state.setTimeoutTimestamp((pending[0][0] if pending else max(counts) + BEFORE + 1) * DAY_MS + 1)
    elif state.exists:
        state.remove()
    if alerts:  # most owners have none, and a frame for each of them would take most of the time
        yield pd.DataFrame(alerts, columns=["assignee_id", "day", "grants", "earlier"])


def raise_owner_alerts(
    spark: SparkSession, source_dir: str, links: DataFrame, table_dir: str, late_dir: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True, timeout: float | None = None,
) -> list:
    """Append alerts to ``table_dir``, and clean rows that came too late to count to ``late_dir``.

    ``links`` (``patent_id, assignee_id``) says who owns what. Files must arrive in the order of their dates.
    An owner's state is the patents of about five weeks and one count for each date of eight more.
    It is kept in the checkpoint, and the tables commit each batch once, so a restart neither
    loses nor repeats an alert. Returns the two running queries.
    """
    raw = read_raw_patent_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)
    rows = delivered_patents(raw)
    owners = links.where("assignee_id is not null").select(F.col("patent_id").alias("id"), "assignee_id").distinct()
    owners.persist(StorageLevel.DISK_ONLY)  # every batch joins them, also the one without files that only moves the time on
    owned = rows.where("in_time").join(owners, "id").select("assignee_id", "id", F.datediff("granted", F.lit("1970-01-01")).alias("day"), "arrived")
    alerts = owned.groupBy("assignee_id").applyInPandasWithState(
        judge_owner, "assignee_id string, day int, grants long, earlier long", STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    alerts = alerts.select("assignee_id", F.date_add(F.lit("1970-01-01").cast("date"), F.col("day")).alias("date"), "grants", "earlier")
    late = rows.where("not in_time").select("id", "granted", F.col("arrived").cast("date").alias("arrived"))
    queries = []
    try:
        for table, path, name in ((alerts, table_dir, "alerts"), (late, late_dir, "late")):
            writer = table.writeStream.format("parquet").option("path", path).option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}")
            queries.append(_run(writer.outputMode("append"), available_now, timeout))
    finally:
        if available_now:
            owners.unpersist()
    return queries


def read_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.schema("assignee_id string, date date, grants long, earlier long").parquet(table_dir)
