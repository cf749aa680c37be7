"""Customer segmentation by recency, frequency and monetary value (RFM): quintiles and k-means."""

from datetime import datetime
from fractions import Fraction
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.features.spending import DEFAULT_AS_OF, compute_rfm
from clickloom.functions.values import flag
from clickloom.modeling.click_model import vectorize_features
from clickloom.operators.quantiles import discrete_quantiles
from clickloom.operators.reshape import array_sql
from clickloom.preprocessing.folds import SEED
from clickloom.preprocessing.scaling import Scaler
from clickloom.session import run_concurrently
from clickloom.sources.inputs import TRANSACTIONS, Inputs
from clickloom.sources.literals import array_literal
from clickloom.sources.workspace import checkpoint

NUM_QUANTILES = 5
NUM_CLUSTERS = 8
NUM_RESTARTS = 2
CLUSTER_FEATURES = {
    "recency_z": "days_since_last_trans",
    "frequency_z": "trans_count",
    "monetary_z": "trans_amount_sum",
}


def compute_rfm_scores(customers: DataFrame) -> DataFrame:
    """Score each measure of an RFM table from 1 to 5 by quintile; ties share the lower score.

    A customer ranks above a quintile exactly when their value exceeds its upper bound, so four
    cut points per measure replace three global rankings.
    """
    measures = checkpoint(
        customers.filter(F.isnotnull("last_trans_time")).selectExpr(
            "id2",
            "last_trans_time AS r",
            "trans_count AS f",
            "round(trans_amount_sum, 2) AS m",
        )
    )
    probabilities = {
        f"cut{i}": Fraction(i, NUM_QUANTILES) for i in range(1, NUM_QUANTILES)
    }

    def score_measure(measure: str) -> Column:
        cuts = discrete_quantiles(measures, [], measure, probabilities).first()
        cut_array = array_literal(cuts, dict(measures.dtypes)[measure])
        cuts_exceeded = sum(
            flag(cut_array[i] < F.col(measure)) for i in range(len(cuts))
        )
        return (cuts_exceeded + 1).alias(f"{measure}_score")

    scores = run_concurrently(
        measures.sparkSession, [partial(score_measure, measure) for measure in "rfm"]
    )
    scored = measures.select("id2", *scores).selectExpr(
        "*", "string(100 * r_score + 10 * f_score + m_score) AS segment"
    )
    # Safe to broadcast: there are at most 125 segments.
    sizes = F.broadcast(
        scored.groupBy("segment").agg(F.count("*").alias("segment_size"))
    )
    return scored.join(sizes, "segment", "left").select(*scored.columns, "segment_size")


def cluster_customers(
    customers: DataFrame,
    num_clusters: int = NUM_CLUSTERS,
    num_restarts: int = NUM_RESTARTS,
    seed: int = SEED,
) -> DataFrame:
    """Run k-means on standardized log RFM features, keeping the lowest-cost seeded restart.

    ``distance`` is the Euclidean distance from the customer to their cluster centroid.
    """
    log_features = array_sql(
        f"log1p(greatest({source}, 0))" for source in CLUSTER_FEATURES.values()
    )
    active = customers.filter(F.isnotnull("last_trans_time"))
    unscaled = checkpoint(active.selectExpr("id2", f"{log_features} AS features"))
    scaler = Scaler.fit(unscaled)
    feature_columns = {
        name: F.col("features")[i] for i, name in enumerate(CLUSTER_FEATURES)
    }
    points = vectorize_features(scaler.apply(unscaled).withColumns(feature_columns))
    if not scaler.means:
        return points.selectExpr(
            "id2", *feature_columns, "0L AS cluster", "0d AS distance"
        )

    estimators = [
        KMeans(
            k=num_clusters,
            seed=seed + restart,
            maxIter=100,
            tol=1e-3,
            predictionCol="cluster",
        )
        for restart in range(num_restarts)
    ]
    models = run_concurrently(
        points.sparkSession, [partial(kmeans.fit, points) for kmeans in estimators]
    )
    assigned = min(models, key=lambda model: model.summary.trainingCost).transform(
        points
    )

    centroids = assigned.groupBy("cluster").agg(
        *[F.avg(c).alias(f"mean_{c}") for c in CLUSTER_FEATURES]
    )
    squared_distance = " + ".join(
        f"pow({name} - mean_{name}, 2)" for name in CLUSTER_FEATURES
    )
    return assigned.join(F.broadcast(centroids), "cluster", "left").selectExpr(
        "id2",
        *feature_columns,
        "bigint(cluster) AS cluster",
        f"sqrt({squared_distance}) AS distance",
    )


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer a three-digit RFM segment, from '111' (lapsed) to '555' (best)."""
    return compute_rfm_scores(
        compute_rfm(Inputs(spark, data_dir)[TRANSACTIONS], DEFAULT_AS_OF)
    )


def customer_clusters(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Cluster customers into eight groups by spending behaviour."""
    return cluster_customers(compute_rfm(Inputs(spark, data_dir)[TRANSACTIONS], as_of))
