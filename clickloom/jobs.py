"""Job registry. Each job takes ``(spark, data_dir)`` and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from clickloom.analytics.conversion import industry_match_lift, post_click_purchases
from clickloom.analytics.patterns import (
    click_delay,
    ctr_by_time_and_placement,
    offer_fatigue,
)
from clickloom.analytics.propensity import adjusted_click_propensity
from clickloom.analytics.reach import approx_offer_reach
from clickloom.analytics.segments import customer_clusters, rfm_segments
from clickloom.analytics.smoothing import smoothed_offer_ctr
from clickloom.evaluation.classification import classification_report, threshold_sweep
from clickloom.evaluation.discrimination import (
    customer_auc,
    roc_auc,
    single_feature_auc,
)
from clickloom.evaluation.leakage import ctr_leakage_audit, fold_overlap_audit
from clickloom.evaluation.monitoring import approx_daily_auc
from clickloom.evaluation.ranking import ranking_quality, score_deciles
from clickloom.evaluation.uncertainty import auc_confidence_interval
from clickloom.features.affinity import customer_industry_affinity
from clickloom.features.click_rates import customer_click_stats, offer_features
from clickloom.features.enrichment import build_features
from clickloom.features.point_in_time import (
    customer_offer_history,
    point_in_time_ctr,
    point_in_time_rfm,
)
from clickloom.features.spending import customer_preferences, customer_rfm
from clickloom.features.target_encoding import offer_target_encoding
from clickloom.features.trends import trailing_offer_ctr
from clickloom.incremental.catalog import upsert_offer_catalog
from clickloom.incremental.customers import upsert_customer_features
from clickloom.incremental.impressions import ingest_event_log
from clickloom.incremental.offer_days import upsert_offer_daily_stats
from clickloom.modeling.calibration import calibrate_scores
from clickloom.modeling.linear import logistic_click_model
from clickloom.modeling.tastes import recommend_new_offers
from clickloom.plans.end_to_end import run_end_to_end
from clickloom.plans.exploration import profile_tables
from clickloom.plans.model_selection import (
    daily_retrain_backtest,
    feature_group_ablation,
    tune_click_model,
)
from clickloom.plans.preparation import (
    apply_saved_preprocessing,
    feature_null_audit,
    preprocess_features,
)
from clickloom.plans.scoring import explain_predictions, score_and_rank
from clickloom.plans.training import (
    feature_importance,
    learning_curve,
    train_click_model,
    train_time_validated,
)
from clickloom.preprocessing.encoding import category_vocabulary
from clickloom.preprocessing.filling import fit_fill_values
from clickloom.preprocessing.folds import stratified_split, time_split
from clickloom.preprocessing.labels import (
    derive_labels,
    label_agreement,
    label_distribution,
)
from clickloom.preprocessing.matrix import feature_matrix
from clickloom.profiling.correlations import feature_correlations
from clickloom.profiling.coverage import join_coverage
from clickloom.profiling.distributions import feature_distributions, feature_drift
from clickloom.profiling.epochs import convert_epochs
from clickloom.profiling.sketches import approx_heavy_keys, approx_key_cardinality
from clickloom.profiling.tables import (
    click_summary,
    missing_value_report,
    table_overview,
)
from clickloom.profiling.validation import validate_inputs
from clickloom.serving.exposure import offer_exposure
from clickloom.serving.ranking import (
    best_offer_per_customer,
    rank_offers,
    top_offers_by_history,
)
from clickloom.serving.submission import build_submission
from clickloom.serving.summaries import (
    approx_score_quantiles,
    prediction_summary,
    submission_stats,
)
from clickloom.sources.inputs import read_dictionary_csv
from clickloom.streaming.hourly import stream_hourly_ctr
from clickloom.streaming.labels import stream_click_labels
from clickloom.streaming.live_features import stream_customer_profile, stream_offer_ctr
from clickloom.streaming.refresh import stream_model_refresh
from clickloom.streaming.scoring import stream_score_candidates
from clickloom.streaming.sessions import stream_customer_sessions
from clickloom.streaming.top_offers import stream_top_offers

Job = Callable[..., DataFrame]

JOBS_BY_TOPIC: dict[str, tuple[Job, ...]] = {
    "From raw tables to ranked offers": (
        run_end_to_end,
        profile_tables,
        build_features,
        preprocess_features,
        train_click_model,
        train_time_validated,
        score_and_rank,
    ),
    "Checking and profiling inputs": (
        validate_inputs,
        table_overview,
        missing_value_report,
        read_dictionary_csv,
        convert_epochs,
        click_summary,
        label_distribution,
        join_coverage,
        feature_null_audit,
        feature_distributions,
        feature_drift,
        feature_correlations,
        approx_key_cardinality,
        approx_heavy_keys,
    ),
    "Features": (
        customer_rfm,
        customer_preferences,
        customer_click_stats,
        offer_features,
        point_in_time_ctr,
        point_in_time_rfm,
        customer_offer_history,
        customer_industry_affinity,
        trailing_offer_ctr,
        offer_target_encoding,
    ),
    "Preprocessing": (
        fit_fill_values,
        category_vocabulary,
        apply_saved_preprocessing,
        derive_labels,
        label_agreement,
        feature_matrix,
        stratified_split,
        time_split,
    ),
    "Models": (
        feature_importance,
        learning_curve,
        tune_click_model,
        feature_group_ablation,
        daily_retrain_backtest,
        logistic_click_model,
        calibrate_scores,
        explain_predictions,
        recommend_new_offers,
    ),
    "Evaluating a score": (
        roc_auc,
        auc_confidence_interval,
        approx_daily_auc,
        customer_auc,
        single_feature_auc,
        classification_report,
        threshold_sweep,
        ranking_quality,
        score_deciles,
        ctr_leakage_audit,
        fold_overlap_audit,
    ),
    "Rankings and submissions": (
        rank_offers,
        best_offer_per_customer,
        top_offers_by_history,
        offer_exposure,
        build_submission,
        prediction_summary,
        submission_stats,
        approx_score_quantiles,
    ),
    "Customer and offer analytics": (
        ctr_by_time_and_placement,
        offer_fatigue,
        click_delay,
        industry_match_lift,
        post_click_purchases,
        smoothed_offer_ctr,
        adjusted_click_propensity,
        approx_offer_reach,
        rfm_segments,
        customer_clusters,
    ),
    "Stored tables, batch by batch": (
        ingest_event_log,
        upsert_customer_features,
        upsert_offer_daily_stats,
        upsert_offer_catalog,
    ),
    "Streams, backfilled from the stored tables": (
        stream_offer_ctr,
        stream_hourly_ctr,
        stream_customer_profile,
        stream_customer_sessions,
        stream_click_labels,
        stream_score_candidates,
        stream_top_offers,
        stream_model_refresh,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}
