"""Decompose click propensity into offer and customer effects.

Click probability is modelled as the base rate times a customer factor times an offer factor. The
two sets of factors are fitted alternately, each as the ratio of observed to expected clicks with
a pseudocount of one added to both.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators.skew import SALT, HotKeys, find_hot_keys, fits_broadcast
from clickloom.session import get_parallelism
from clickloom.sources.inputs import EVENTS, Inputs
from clickloom.sources.typed import union_with_tag, parse_events
from clickloom.sources.workspace import checkpoint, materialize

NUM_ITERATIONS = 10


def fit_click_propensities(
    events: DataFrame, sweeps: int = NUM_ITERATIONS
) -> DataFrame:
    """Return impressions, clicks and a fitted factor (1 is average) per offer and per customer."""
    pairs = materialize(
        parse_events(events, having=["id2", "id3"])
        .groupBy("id2", "id3")
        .agg(F.count("*").alias("shown"), F.sum("is_click").alias("clicks"))
    )
    base_rate = pairs.selectExpr("coalesce(sum(clicks) / sum(shown), 0d)").first()[0]
    aggregations = [
        F.sum("shown").alias("shown"),
        F.sum("clicks").alias("clicks"),
        F.expr(
            f"(1 + sum(clicks)) / (1 + {base_rate!r}d * sum(shown * factor)) AS factor"
        ),
    ]
    salted_pairs_by_key: dict[str, tuple[HotKeys, DataFrame] | None] = {}

    def update_factors(key: str, join_key: str, fixed_factors: DataFrame) -> DataFrame:
        """Refit the factors for ``key`` while holding those for ``join_key`` fixed."""
        factors = fixed_factors.select(join_key, "factor")
        # The row count is constant across iterations, so materialize and check the size only once.
        if join_key not in salted_pairs_by_key:
            factors = materialize(factors)
            salted_pairs_by_key[join_key] = (
                None if fits_broadcast(factors) else _deal(pairs, join_key, key)
            )
        if salted_pairs_by_key[join_key] is None:
            weighted = pairs.join(F.broadcast(factors), join_key)
        else:
            hot_keys, salted_pairs = salted_pairs_by_key[join_key]
            weighted = salted_pairs.join(
                hot_keys.copied(factors).hint("shuffle_hash"), [join_key, SALT]
            )
        return weighted.groupBy(key).agg(*aggregations)

    offers = pairs.withColumn("factor", F.lit(1.0)).groupBy("id3").agg(*aggregations)
    customers = update_factors("id2", "id3", offers)
    for _ in range(sweeps - 1):
        offers = checkpoint(update_factors("id3", "id2", customers))
        customers = update_factors("id2", "id3", offers)
    for _, salted_pairs in filter(None, salted_pairs_by_key.values()):
        salted_pairs.unpersist()
    entities = {
        "offer": offers.withColumnRenamed("id3", "entity_id"),
        "customer": customers.withColumnRenamed("id2", "entity_id"),
    }
    return union_with_tag(entities, "entity")


def adjusted_click_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate offer and customer click propensities, each adjusted for the other."""
    return fit_click_propensities(Inputs(spark, data_dir)[EVENTS])


def _deal(pairs: DataFrame, key: str, spread_by: str) -> tuple[HotKeys, DataFrame]:
    """Repartition pairs by salted ``key`` and cache them, so each join shuffles only factors."""
    hot_keys = find_hot_keys(pairs, [key])
    salted_pairs = hot_keys.spread(pairs, [spread_by])
    return (
        hot_keys,
        salted_pairs.repartition(
            get_parallelism(pairs.sparkSession), key, SALT
        ).persist(),
    )
