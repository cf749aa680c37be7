"""Recommend offers a customer has not clicked, using implicit-feedback matrix factorization."""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators.running import with_row_number
from clickloom.operators.skew import lookup
from clickloom.preprocessing.folds import SEED
from clickloom.preprocessing.matrix import CLICK_WEIGHT
from clickloom.sources.inputs import CATALOG, EVENTS, Inputs
from clickloom.sources.literals import create_small_df
from clickloom.sources.typed import union_with_tag, parse_catalog, parse_events
from clickloom.sources.workspace import materialize, make_scratch_folder, store_parquet

FACTORS = "factors"
RECOMMENDATIONS = "recommendations"
FACTOR_SCHEMA = (
    "entity string, entity_id bigint, pair_count bigint, factors array<double>"
)
ENTITY_KEYS = {"customer": "id2", "offer": "id3"}

RANK = 10
ALS_ITERATIONS = 15
REGULARIZATION = 0.01
PAIRS_PER_BLOCK = 2_000_000
NUM_RECOMMENDATIONS = 10
# Offers are scored in chunks of roughly this size to bound the broadcast size.
OFFERS_PER_CHUNK = 100_000


def get_clicked_pairs(events_df: DataFrame) -> DataFrame:
    """Return the distinct customer (``id2``) and offer (``id3``) pairs with at least one click."""
    clicks_df = parse_events(
        events_df.filter(F.isnotnull("id7")), having=["id2", "id3"]
    )
    return clicks_df.select("id2", "id3").distinct()


def fit_factors(pairs_df: DataFrame) -> DataFrame:
    """Fit ALS and return the pair count and latent factors of each customer and offer.

    Affinity is the dot product of the factors. Its target is 1 for clicked pairs, which use the
    same click weight as in training, and 0 for all others.
    """
    pair_count = pairs_df.count()
    if not pair_count:
        return create_small_df(pairs_df.sparkSession, [], FACTOR_SCHEMA)
    # MLlib requires 32-bit IDs, so map customers and offers to sequential indices.
    id_maps, indexed_df = {}, pairs_df
    for entity, key in ENTITY_KEYS.items():
        counts_df = materialize(
            pairs_df.groupBy(key).agg(F.count("*").alias("pair_count"))
        )
        id_maps[entity] = materialize(with_row_number(counts_df, [], [key], entity))
        lookup_df = id_maps[entity].select(key, entity)
        indexed_df = lookup(
            indexed_df, lookup_df, [key], ["id2", "id3"], "inner", sample_from=pairs_df
        )
    num_blocks = max(2, math.ceil(pair_count / PAIRS_PER_BLOCK))
    model = ALS(
        userCol="customer",
        itemCol="offer",
        rank=RANK,
        maxIter=ALS_ITERATIONS,
        regParam=REGULARIZATION,
        implicitPrefs=True,
        alpha=CLICK_WEIGHT - 1,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        checkpointInterval=5,
        seed=SEED,
    ).fit(indexed_df.withColumn("rating", F.lit(1.0)))
    als_factors = {"customer": model.userFactors, "offer": model.itemFactors}
    factors_by_entity = {
        entity: id_maps[entity]
        .join(als_factors[entity].toDF(entity, "factors"), entity)
        .selectExpr(
            f"{key} AS entity_id", "pair_count", "cast(factors AS array<double>)"
        )
        for entity, key in ENTITY_KEYS.items()
    }
    return union_with_tag(factors_by_entity, "entity")


def recommend(
    factors_df: DataFrame,
    pairs_df: DataFrame,
    catalog_df: DataFrame,
    n: int = NUM_RECOMMENDATIONS,
    offers_per_chunk: int = OFFERS_PER_CHUNK,
) -> DataFrame:
    """Return each customer's top ``n`` unclicked catalog offers, ranked by affinity."""
    customers_df, offers_df = (
        factors_df.filter(F.col("entity") == entity).selectExpr(
            f"entity_id AS {key}", "factors"
        )
        for entity, key in ENTITY_KEYS.items()
    )
    offers_df = materialize(offers_df.join(catalog_df.select("id3").distinct(), "id3"))
    num_chunks = max(1, math.ceil(offers_df.count() / offers_per_chunk))
    chunk = F.pmod(F.xxhash64("id3"), F.lit(num_chunks))
    top_offer_dfs = [
        _top_offers_in_chunk(
            customers_df, offers_df.filter(chunk == i), pairs_df.filter(chunk == i), n
        )
        for i in range(num_chunks)
    ]
    top_ids = F.expr(f"slice(sort_array(flatten(collect_list(leaders))).id3, 1, {n})")
    return (
        reduce(lambda a, b: a.union(b), top_offer_dfs)
        .groupBy("id2")
        .agg(top_ids.alias("recommended"))
    )


def recommend_new_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit latent factors on click history and recommend ten new catalog offers per customer."""
    output_dir = output_dir or make_scratch_folder(spark, "tastes")
    inputs = Inputs(spark, data_dir).require([EVENTS, CATALOG])
    pairs_df = materialize(get_clicked_pairs(inputs[EVENTS]))
    factors_df = store_parquet(fit_factors(pairs_df), f"{output_dir}/{FACTORS}")
    recs_df = recommend(factors_df, pairs_df, parse_catalog(inputs[CATALOG]))
    recs_df = store_parquet(recs_df, f"{output_dir}/{RECOMMENDATIONS}")
    entity_recs_df = recs_df.selectExpr(
        "'customer' AS entity", "id2 AS entity_id", "recommended"
    )
    return factors_df.join(entity_recs_df, ["entity", "entity_id"], "left")


def _top_offers_in_chunk(
    customers_df: DataFrame, offers_df: DataFrame, pairs_df: DataFrame, n: int
) -> DataFrame:
    chunk = offers_df.toArrow().sort_by("id3")
    ids = chunk["id3"].to_numpy()
    offer_factors = pc.list_flatten(chunk["factors"]).to_numpy()

    @F.arrow_udf("array<struct<aversion double, id3 bigint>>")
    def select_top_offers(customer_factors: pa.Array, clicked: pa.Array) -> pa.Array:
        top_negated_scores, top_ids = [], []
        for vector, clicked_ids in zip(customer_factors, clicked.to_pylist()):
            negated_scores = -(
                offer_factors.reshape(-1, len(vector)) @ vector.values.to_numpy()
            )
            negated_scores[np.searchsorted(ids, clicked_ids or [])] = np.inf
            top_idx = (
                np.argpartition(negated_scores, n)[:n]
                if len(ids) > n
                else np.argsort(ids)
            )
            top_idx = top_idx[np.isfinite(negated_scores[top_idx])]
            top_negated_scores.append(negated_scores[top_idx])
            top_ids.append(ids[top_idx])
        columns = [np.concatenate(top_negated_scores), np.concatenate(top_ids)]
        offsets = np.cumsum([0, *map(len, top_ids)], dtype=np.int32)
        entries = pa.StructArray.from_arrays(columns, ["aversion", "id3"])
        return pa.ListArray.from_arrays(offsets, entries)

    chunk_pairs_df = pairs_df.join(F.broadcast(offers_df.select("id3")), "id3")
    clicked_df = chunk_pairs_df.groupBy("id2").agg(
        F.collect_list("id3").alias("clicked")
    )
    joined_df = customers_df.join(clicked_df, "id2", "left")
    return joined_df.select(
        "id2", select_top_offers("factors", "clicked").alias("leaders")
    )
