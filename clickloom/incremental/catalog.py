"""Offer catalog deduplicated to the latest row per offer, to prevent fan-out in candidate joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.values import read_key, read_number
from clickloom.incremental.backfill import Feed
from clickloom.incremental.store import WriteBatch, Store, Table
from clickloom.sources.inputs import CATALOG, CATALOG_SCHEMA, Inputs
from clickloom.sources.workspace import make_scratch_folder

OFFERS = Table(
    "offers",
    "id3 bigint, f376 double, id10 string, edited_us bigint",
    key=("id3",),
    bucket_of="id3",
)
INVALID_EDITS = Table("unreadable_edits", CATALOG_SCHEMA, bucket_of="id3")

# Keep the latest edit. The other columns break ties, so the result is independent of arrival order.
DEDUP_ORDER_COLUMNS = ("edited_us", "f376", "id10")


def merge_edits(change: WriteBatch, edits: DataFrame) -> None:
    """Upsert a batch of raw catalog rows, quarantining those with a null or invalid key."""
    invalid_df = edits.filter(read_key("id3").isNull())
    if not invalid_df.isEmpty():
        change.put_unseen(INVALID_EDITS, invalid_df)

    valid_df = edits.select(
        read_key("id3").alias("id3"),
        read_number("f376").alias("f376"),
        "id10",
        "edited_us",
    ).filter(F.isnotnull("id3"))
    existing_df = change.read(
        OFFERS, change.partitions_of(OFFERS, valid_df), among=valid_df.select("id3")
    )
    versions_df = existing_df.unionByName(valid_df)
    latest_df = versions_df.groupBy("id3").agg(
        F.max(F.struct(*DEDUP_ORDER_COLUMNS)).alias("winner")
    )
    change.put(OFFERS, latest_df.select("id3", "winner.*"))


def upsert_offer_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert catalog edits in batches and return the current catalog."""
    output_dir = output_dir or make_scratch_folder(spark, "catalog")
    edits = Inputs(spark, data_dir).declared(CATALOG, CATALOG_SCHEMA)
    feed = Feed(edits, F.col("edited_us"), f"{output_dir}/feed", count=2)
    return feed.merge_into(Store(spark, output_dir), merge_edits).read(OFFERS)
