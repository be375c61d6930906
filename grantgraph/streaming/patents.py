"""Streaming versions of patent cleaning and the monthly patent counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantgraph.functions.fields import year_month_key
from grantgraph.operators.cleaning import clean_patent_rows
from grantgraph.sources.delimited import NO_TEXT, text_schema

RAW_PATENT_COLUMNS = (
    "id", "type", "number", "country", "date", "abstract", "title", "kind",
    "num_claims", "filename", "withdrawn",
)


def read_raw_patent_stream(
    spark: SparkSession,
    source_dir: str,
    columns=RAW_PATENT_COLUMNS,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Weekly headed tab-separated patent files as a stream, every column declared text.

    A batch takes at most so many files, or about so many bytes. Every batch has a fixed cost, so
    a long backlog of small files is read faster by bytes.
    """
    reader = (
        spark.readStream.schema(text_schema(columns))
        .option("sep", "\t")
        .option("header", True)
        .option("multiLine", True)
        .option("nullValue", NO_TEXT)
        .option("enforceSchema", False)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.csv(source_dir)


def _run(writer, available_now: bool, timeout: float | None):
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        q.awaitTermination(timeout)
    return q


def ingest_clean_patents(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    timeout: float | None = None,
    max_bytes_per_trigger: int | None = None,
):
    """Clean arriving patent rows and append them to a table partitioned by year.

    The Parquet file sink commits each batch in its own log, so after a stop and restart
    no row is lost or written twice. Repeated deliveries are not merged.
    """
    raw = read_raw_patent_stream(
        spark, source_dir, max_files_per_trigger=max_files_per_trigger, max_bytes_per_trigger=max_bytes_per_trigger
    )
    writer = (
        clean_patent_rows(raw)
        .writeStream.format("parquet")
        .partitionBy("year")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(writer, available_now, timeout)


def read_clean_patent_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The committed rows of the streamed clean patent table; years stay text."""
    schema = "id string, month string, day string, year string"
    return spark.read.schema(schema).parquet(table_dir).select("id", "year", "month", "day")


def monthly_counts(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    timeout: float | None = None,
    max_bytes_per_trigger: int | None = None,
):
    """Keep a table of clean patents per grant month (YYYYMM) up to date as files arrive.

    A stateful streaming aggregation holds one running count per month in the
    checkpointed state store; without a watermark no late row is dropped, and a late row
    counts toward its own month. After each batch the whole (small, one row per month)
    result is written under ``batch_id=<n>``; a replayed batch overwrites its own folder.
    """
    raw = read_raw_patent_stream(
        spark, source_dir, max_files_per_trigger=max_files_per_trigger, max_bytes_per_trigger=max_bytes_per_trigger
    )
    counts = clean_patent_rows(raw).groupBy(year_month_key("year", "month").alias("year_month")).count()

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/batch_id={batch_id}")

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now, timeout)


def read_monthly_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The counts published by the latest completed batch."""
    df = spark.read.option("basePath", table_dir).parquet(table_dir)
    latest = df.agg(F.max("batch_id").alias("_latest"))
    return df.join(latest, df["batch_id"] == latest["_latest"]).select("year_month", "count")
