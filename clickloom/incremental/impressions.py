"""Deduplicate the raw event log to one row per impression, merging redeliveries and late clicks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.values import read_key, read_time
from clickloom.operators.reshape import with_pushdown_barrier
from clickloom.session import run_concurrently
from clickloom.sources.inputs import EVENTS, Inputs
from clickloom.sources.typed import parse_events
from clickloom.sources.workspace import make_scratch_folder, store_parquet

IMPRESSIONS = "impressions"
QUARANTINE = "quarantine"


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return parsed events with a valid customer key, offer key and ``impression_time``."""
    parsed_df = parse_events(events, having=["id2", "id3", "shown_at"])
    return parsed_df.withColumnRenamed("shown_at", "impression_time")


def filter_invalid_events(events: DataFrame) -> DataFrame:
    """Return raw events that fail validation, unchanged except for an added ``reason`` column."""
    key_exprs = {
        "id2": read_key("id2"),
        "id3": read_key("id3"),
        "id4": read_time("id4"),
    }
    reason_exprs = [
        F.when(F.isnull(name), f"missing {name}").when(
            value.isNull(), f"unreadable {name}"
        )
        for name, value in key_exprs.items()
    ]
    annotated_df = events.withColumn("reason", F.concat_ws(", ", *reason_exprs))
    return with_pushdown_barrier(annotated_df, ["reason"]).filter("reason != ''")


def deduplicate_impressions(events: DataFrame) -> DataFrame:
    """Deduplicate events by customer, offer and impression time.

    An impression counts as clicked if any duplicate is, and keeps the earliest click time.
    """
    return (
        filter_valid_events(events)
        .groupBy("id2", "id3", "impression_time")
        .agg(
            F.col("impression_time").cast("date").alias("event_date"),
            F.min("placement").alias("placement"),
            F.max("is_click").alias("is_click"),
            F.min("clicked_at").alias("click_time"),
            F.count("*").alias("copies"),
        )
    )


def ingest_event_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated impressions partitioned by date, and quarantine invalid rows.

    Both outputs are overwritten, so reruns are idempotent.
    """
    output_dir = output_dir or make_scratch_folder(spark, "ingest")
    events = Inputs(spark, data_dir)[EVENTS]
    impressions_df = deduplicate_impressions(events)
    path = f"{output_dir}/{IMPRESSIONS}"
    writer = impressions_df.hint("rebalance", "event_date").write.partitionBy(
        "event_date"
    )
    write_tasks = [
        lambda: writer.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .parquet(path),
        lambda: store_parquet(
            filter_invalid_events(events), f"{output_dir}/{QUARANTINE}"
        ),
    ]
    run_concurrently(spark, write_tasks)
    return (
        spark.read.schema(impressions_df.schema)
        .parquet(path)
        .select(*impressions_df.columns)
    )
