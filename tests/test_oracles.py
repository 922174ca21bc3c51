"""Each job with a SQL statement matches DuckDB on the small and the odd tables."""

from __future__ import annotations

import pytest

from oracle import assert_same
from rentlens.plans import etl, features, history, market, profiles, streams

CASES = {
    "price_by_city_room": (etl.price_by_city_room, etl.PRICE_BY_CITY_ROOM_SQL),
    "clean_listing_rows": (etl.clean_listing_rows, etl.CLEAN_LISTING_ROWS_SQL),
    "read_latest_snapshot": (etl.read_latest_snapshot, etl.READ_LATEST_SNAPSHOT_SQL),
    "split_columns_by_type": (profiles.split_columns_by_type, profiles.SPLIT_COLUMNS_BY_TYPE_SQL),
    "price_against_comparables": (market.price_against_comparables, market.PRICE_AGAINST_COMPARABLES_SQL),
    "amenity_price_effect": (market.amenity_price_effect, market.AMENITY_PRICE_EFFECT_SQL),
    "model_input_drift": (market.model_input_drift, market.MODEL_INPUT_DRIFT_SQL),
    "table_shape": (profiles.table_shape, profiles.TABLE_SHAPE_SQL),
    "describe_text_columns": (profiles.describe_text_columns, profiles.DESCRIBE_TEXT_COLUMNS_SQL),
    "schema_profile": (profiles.schema_profile, profiles.SCHEMA_PROFILE_SQL),
    "null_counts": (profiles.null_counts, profiles.NULL_COUNTS_SQL),
    "duplicate_row_count": (profiles.duplicate_row_count, profiles.DUPLICATE_ROW_COUNT_SQL),
    "numeric_histograms": (profiles.numeric_histograms, profiles.NUMERIC_HISTOGRAMS_SQL),
    "distinct_values": (profiles.distinct_values, profiles.DISTINCT_VALUES_SQL),
    "distinct_count": (profiles.distinct_count, profiles.DISTINCT_COUNT_SQL),
    "zipcode_city_conflicts": (profiles.zipcode_city_conflicts, profiles.ZIPCODE_CITY_CONFLICTS_SQL),
    "describe_columns": (profiles.describe_columns, profiles.DESCRIBE_COLUMNS_SQL),
    "null_patterns": (profiles.null_patterns, profiles.NULL_PATTERNS_SQL),
    "value_counts": (profiles.value_counts, profiles.VALUE_COUNTS_SQL),
    "key_uniqueness": (profiles.key_uniqueness, profiles.KEY_UNIQUENESS_SQL),
    "cross_counts": (profiles.cross_counts, profiles.CROSS_COUNTS_SQL),
    "quartiles": (profiles.quartiles, profiles.QUARTILES_SQL),
    "sample_skewness": (profiles.sample_skewness, profiles.SAMPLE_SKEWNESS_SQL),
    "correlation_matrix": (profiles.correlation_matrix, profiles.CORRELATION_MATRIX_SQL),
    "segment_price_summary": (profiles.segment_price_summary, profiles.SEGMENT_PRICE_SUMMARY_SQL),
    "iqr_outlier_columns": (profiles.iqr_outlier_columns, profiles.IQR_OUTLIER_COLUMNS_SQL),
    "rarest_categories": (profiles.rarest_categories, profiles.RAREST_CATEGORIES_SQL),
    "preview_rows": (profiles.preview_rows, profiles.PREVIEW_ROWS_SQL),
    "find_listings_by_text": (profiles.find_listings_by_text, profiles.FIND_LISTINGS_BY_TEXT_SQL),
    "parse_listing_fields": (features.parse_listing_fields, features.PARSE_LISTING_FIELDS_SQL),
    "impute_median": (features.impute_median, features.IMPUTE_MEDIAN_SQL),
    "impute_mode": (features.impute_mode, features.IMPUTE_MODE_SQL),
    "drop_incomplete_rows": (features.drop_incomplete_rows, features.DROP_INCOMPLETE_ROWS_SQL),
    "replace_outliers_once": (features.replace_outliers_once, features.REPLACE_OUTLIERS_ONCE_SQL),
    "collapse_rare_property_types": (features.collapse_rare_property_types,
                                     features.COLLAPSE_RARE_PROPERTY_TYPES_SQL),
    "encode_cancellation_policy": (features.encode_cancellation_policy, features.ENCODE_CANCELLATION_POLICY_SQL),
    "encode_yes_no_flags": (features.encode_yes_no_flags, features.ENCODE_YES_NO_FLAGS_SQL),
    "scale_review_dates": (features.scale_review_dates, features.SCALE_REVIEW_DATES_SQL),
    "amenity_vocabulary": (features.amenity_vocabulary, features.AMENITY_VOCABULARY_SQL),
    "amenity_flags": (features.amenity_flags, features.AMENITY_FLAGS_SQL),
    "amenity_prevalence_by_city": (features.amenity_prevalence_by_city, features.AMENITY_PREVALENCE_BY_CITY_SQL),
    "train_test_split": (features.train_test_split, features.TRAIN_TEST_SPLIT_SQL),
    "one_hot_categories": (features.one_hot_categories, features.ONE_HOT_CATEGORIES_SQL),
    "standardize_features": (features.standardize_features, features.STANDARDIZE_FEATURES_SQL),
    "price_above_median_label": (features.price_above_median_label, features.PRICE_ABOVE_MEDIAN_LABEL_SQL),
    "dedupe_listing_days": (history.dedupe_listing_days, history.DEDUPE_LISTING_DAYS_SQL),
    "city_daily_price_medians": (history.city_daily_price_medians, history.CITY_DAILY_PRICE_MEDIANS_SQL),
    "merge_current_listings": (history.merge_current_listings, history.MERGE_CURRENT_LISTINGS_SQL),
    "daily_price_changes": (history.daily_price_changes, history.DAILY_PRICE_CHANGES_SQL),
    "listing_price_history": (history.listing_price_history, history.LISTING_PRICE_HISTORY_SQL),
    "stream_land_snapshots": (streams.stream_land_snapshots, streams.STREAM_LAND_SNAPSHOTS_SQL),
    "stream_dedup_snapshots": (streams.stream_dedup_snapshots, streams.STREAM_DEDUP_SNAPSHOTS_SQL),
    "stream_city_daily_stats": (streams.stream_city_daily_stats, streams.STREAM_CITY_DAILY_STATS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, name, which):
    job, sql = CASES[name]
    folder = f"{data_root}/{which}"
    assert_same(job(spark, folder), folder, sql)
