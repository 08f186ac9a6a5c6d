"""Every query with expected-result SQL returns exactly what the SQL states, on clean and on odd data."""

from __future__ import annotations

import pytest

from mobiscope.plans import  expected_sql, ingest, mobility, presence, release, signal, subscribers
from mobiscope.streaming import jobs as streaming_jobs
from tests.compare import assert_same

QUERIES = {
    "ping_quarantine": ingest.run_ping_quarantine,
    "ping_ingest": ingest.run_ping_ingest,
    "subscriber_location": mobility.publish_subscriber_location,
    "subscriber_mobility": mobility.run_subscriber_mobility,
    "attractiveness_index": mobility.run_attractiveness_index,
    "mobility_attractiveness_job": mobility.run_mobility_job,
    "locations_outside_zones": presence.locations_outside_zones,
    "stage_row_counts": mobility.stage_row_counts,
    "blank_spot_admin_summary": signal.blank_spot_admin_summary,
    "coverage_category_pivot": signal.coverage_category_pivot,
    "cluster_category_crosstab": signal.cluster_category_crosstab,
    "operator_signal_gap": signal.operator_signal_gap,
    "best_operator_per_cell": signal.best_operator_per_cell,
    "cells_missing_signal": signal.cells_missing_signal,
    "zones_missing_demand": presence.zones_missing_demand,
    "coverage_latest": signal.coverage_latest,
    "admin_name_mismatch": signal.admin_name_mismatch,
    "model_measurement_agreement": signal.model_measurement_agreement,
    "ping_quality_daily": ingest.ping_quality_daily,
    "duplicate_pings": ingest.duplicate_pings,
    "hourly_ping_volume": ingest.hourly_ping_volume,
    "late_ping_report": ingest.late_ping_report,
    "subscriber_activity_summary": ingest.subscriber_activity_summary,
    "heavy_subscribers": ingest.heavy_subscribers,
    "band_rate_per_hour": presence.band_rate_per_hour,
    "cell_band_pivot": presence.cell_band_pivot,
    "busiest_band_per_cell": presence.busiest_band_per_cell,
    "band_share_per_cell": presence.band_share_per_cell,
    "presence_day_change": presence.presence_day_change,
    "weekday_weekend_presence": presence.weekday_weekend_presence,
    "zone_hour_of_day_profile": presence.zone_hour_of_day_profile,
    "subscriber_zone_visits": presence.subscriber_zone_visits,
    "attractiveness_by_poi_category": presence.attractiveness_by_poi_category,
    "attractiveness_class_counts": presence.attractiveness_class_counts,
    "admin_attractiveness_rollup": presence.admin_attractiveness_rollup,
    "top_attractive_cells": presence.top_attractive_cells,
    "subscriber_daily_path_length": subscribers.subscriber_daily_path_length,
    "attractiveness_weekly": presence.attractiveness_weekly,
    "blank_spot_exposure": signal.blank_spot_exposure,
    "blank_spot_priority": signal.blank_spot_priority,
    "subscriber_home_zone": subscribers.subscriber_home_zone,
    "subscriber_work_zone": subscribers.subscriber_work_zone,
    "home_work_flows": subscribers.home_work_flows,
    "subscriber_daily_gyration": subscribers.subscriber_daily_gyration,
    "zone_transitions": subscribers.zone_transitions,
    "nearest_zone_for_outside": presence.nearest_zone_for_outside,
    "coverage_gap_fill": signal.coverage_gap_fill,
    "subscriber_location_daily_rerun": mobility.run_subscriber_location_for_date,
    "subscriber_location_stream": streaming_jobs.subscriber_location_stream,
    "late_ping_stream_audit": streaming_jobs.late_ping_stream_audit,
    "zone_presence_stream": streaming_jobs.zone_presence_stream,
    "ping_ingest_stream": streaming_jobs.ping_ingest_stream,
    "presence_public_release": release.presence_public_release,
    "coverage_sample_weighted": signal.coverage_sample_weighted,
}


@pytest.mark.parametrize("name", sorted(expected_sql.BY_QUERY))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, name, folder):
    import os

    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = QUERIES[name](spark, tables_dir)
    assert_same(df, tables_dir, expected_sql.BY_QUERY[name])
