"""Jobs against their reference SQL, run on DuckDB over the same tables."""

import os

import pytest

from tests.frames import assert_same_rows, duck
from wakeline.plans import landing, landing_sql, profiles, profiles_sql, training, training_sql, voyages, voyages_sql

PAIRS = [
    (voyages.find_voyages_daily, voyages_sql.VOYAGE_POINTS_SQL),
    (voyages.aggregate_voyage_features, voyages_sql.VOYAGE_FEATURES_SQL),
    (voyages.clean_voyage_features, voyages_sql.CLEAN_VOYAGE_FEATURES_SQL),
    (voyages.circular_voyage_features_query, voyages_sql.CIRCULAR_VOYAGE_FEATURES_SQL),
    (voyages.leg_measures, voyages_sql.LEG_MEASURES_SQL),
    (voyages.long_stops, voyages_sql.LONG_STOPS_SQL),
    (voyages.leg_distance_wrapped, voyages_sql.LEG_DISTANCE_WRAPPED_SQL),
    (voyages.segment_voyages, voyages_sql.SEGMENT_VOYAGES_SQL),
    (voyages.short_voyages, voyages_sql.SHORT_VOYAGES_SQL),
    (voyages.voyage_extents, voyages_sql.VOYAGE_EXTENTS_SQL),
    (voyages.drop_repeated_positions, voyages_sql.DROP_REPEATED_POSITIONS_SQL),
    (voyages.zero_second_legs, voyages_sql.ZERO_SECOND_LEGS_SQL),
    (voyages.distinct_voyages, voyages_sql.DISTINCT_VOYAGES_SQL),
    (voyages.segmentation_audit, voyages_sql.SEGMENTATION_AUDIT_SQL),
    (voyages.voyage_points_track_scope, voyages_sql.VOYAGE_POINTS_TRACK_SCOPE_SQL),
    (voyages.voyage_points_within_voyage, voyages_sql.VOYAGE_POINTS_WITHIN_VOYAGE_SQL),
    (voyages.hot_ship_segmentation, voyages_sql.HOT_SHIP_SEGMENTATION_SQL),
    (voyages.track_load, voyages_sql.TRACK_LOAD_SQL),
    (profiles.report_shape, profiles_sql.REPORT_SHAPE_SQL),
    (profiles.distinct_names, profiles_sql.DISTINCT_NAMES_SQL),
    (profiles.distinct_ships, profiles_sql.DISTINCT_SHIPS_SQL),
    (profiles.speed_histogram, profiles_sql.SPEED_HISTOGRAM_SQL),
    (profiles.type_histogram, profiles_sql.TYPE_HISTOGRAM_SQL),
    (profiles.speed_histogram_five_days, profiles_sql.SPEED_HISTOGRAM_FIVE_DAYS_SQL),
    (profiles.density_raster, profiles_sql.DENSITY_RASTER_SQL),
    (profiles.raster_bbox, profiles_sql.RASTER_BBOX_SQL),
    (profiles.class_shares, profiles_sql.CLASS_SHARES_SQL),
    (profiles.top_reports, profiles_sql.TOP_REPORTS_SQL),
    (profiles.duplicate_reports, profiles_sql.DUPLICATE_REPORTS_SQL),
    (profiles.late_reports, profiles_sql.LATE_REPORTS_SQL),
    (profiles.delivery_row_check, profiles_sql.DELIVERY_ROW_CHECK_SQL),
    (profiles.sentinel_value_counts, profiles_sql.SENTINEL_VALUE_COUNTS_SQL),
    (profiles.ships_changing_identity, profiles_sql.SHIPS_CHANGING_IDENTITY_SQL),
    (profiles.voyage_gap_profile, profiles_sql.VOYAGE_GAP_PROFILE_SQL),
    (training.scan_days, training_sql.SCAN_DAYS_SQL),
    (training.consolidate_report_days, profiles_sql.CONSOLIDATE_REPORT_DAYS_SQL),
    (training.consolidate_voyage_month, training_sql.CONSOLIDATE_VOYAGE_MONTH_SQL),
    (training.split_train_test, training_sql.SPLIT_TRAIN_TEST_SQL),
    (training.split_by_ship, training_sql.SPLIT_BY_SHIP_SQL),
    (landing.land_deliveries, landing_sql.LAND_DELIVERIES_SQL),
    (landing.refresh_changed_days, landing_sql.REFRESH_CHANGED_DAYS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)
