"""Registry of all jobs by name, in pipeline order.

A job is a function ``(spark, data_dir) -> DataFrame``. Jobs that persist output also take a
``work_dir``; rerunning with the same directory overwrites, updates or resumes that output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tractwise import streaming
from tractwise.plans import (
    audits,
    base_tables,
    boroughs,
    chain,
    comparison,
    deliveries,
    encoding,
    exploration,
    features,
    ingest,
    maintenance,
    models,
    open_levels,
    priorities,
    records,
    schools,
    searches,
    selection,
    tracts,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in [
        ingest.register_raw_tables,
        ingest.catalog_listing,
        ingest.crime_partitioned_table,
        ingest.partition_filtered_complaints,
        ingest.crime_sample_table,
        deliveries.parse_eviction_lines,
        deliveries.parse_census_lines,
        deliveries.load_gzip_complaints,
        deliveries.register_delivered_feeds,
        deliveries.infer_column_types,
        deliveries.landed_file_audit,
        deliveries.eviction_panel_refresh,
        deliveries.census_revision_upsert,
        maintenance.deliveries_to_base_table,
        records.labelled_tracts,
        records.housing_job_postings,
        records.eviction_preview,
        records.typed_evictions,
        records.outcomes_with_school,
        records.agency_job_openings,
        schools.borough_cohort_outcomes,
        schools.borough_outcome_pivot,
        schools.school_tract_outcomes,
        boroughs.borough_year_evictions,
        boroughs.borough_year_complaints,
        boroughs.sampled_complaint_panel,
        boroughs.borough_label_complaints,
        boroughs.borough_year_panel,
        boroughs.borough_eviction_pivot,
        boroughs.borough_complaint_pivot,
        boroughs.borough_profile,
        boroughs.borough_job_opportunities,
        boroughs.approx_distinct_locations,
        tracts.tract_bounding_boxes,
        tracts.largest_tracts,
        tracts.overlapping_tract_boxes,
        tracts.eviction_point_counts,
        tracts.complaint_point_counts,
        tracts.complaints_in_tracts,
        tracts.tract_year_evictions,
        tracts.tract_label_complaints,
        tracts.tract_eviction_pivot,
        tracts.tract_complaint_pivot,
        tracts.tract_match_coverage,
        tracts.tract_event_rates,
        base_tables.abt_panel,
        base_tables.abt_sampled_panel,
        base_tables.abt_eviction_totals,
        base_tables.abt_borough_wide,
        base_tables.abt_tract_wide,
        encoding.abt_encoded_export,
        encoding.inferred_export_types,
        encoding.category_levels,
        encoding.abt_learned_encoding,
        audits.raw_column_profile,
        audits.repeated_key_report,
        audits.panel_input_losses,
        audits.abt_null_audit,
        audits.abt_missingness_patterns,
        audits.feature_schema_profile,
        exploration.census_summary_statistics,
        exploration.demographic_correlations,
        exploration.feature_correlations,
        features.train_test_export,
        features.tract_grouped_split,
        features.variance_screen,
        features.screened_features,
        features.median_imputation,
        features.approx_feature_medians,
        features.standardized_features,
        features.train_fitted_features,
        models.linear_scores,
        models.forest_scores,
        models.boosted_scores,
        models.network_scores,
        models.perceptron_scores,
        models.robust_boosted_scores,
        models.ensemble_scores,
        models.saved_model_scoring,
        models.borough_error_metrics,
        searches.lasso_grid_search,
        searches.lasso_adaptive_search,
        searches.lasso_coefficients,
        searches.lasso_penalty_path,
        searches.perceptron_grid_search,
        searches.forest_random_search,
        searches.booster_random_search,
        searches.booster_feature_importance,
        comparison.regressor_comparison,
        comparison.split_leakage_report,
        open_levels.learned_encoding_scores,
        open_levels.base_table_comparison,
        selection.automatic_model_selection,
        priorities.tract_priority_ranking,
        priorities.resource_recommendations,
        chain.raw_files_to_scores,
        streaming.stream_borough_year_complaints,
        streaming.stream_latest_complaints,
        streaming.stream_tract_year_evictions,
    ]
}
