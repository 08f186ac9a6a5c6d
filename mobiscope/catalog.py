"""Every job and report by name; each takes (spark, folder of input tables) and returns a DataFrame."""

from __future__ import annotations

from mobiscope.plans import (
    activity,
    clusters,
    coverage,
    daily_update,
    demand_refresh,
    geometry_audit,
    ingest,
    mobility,
    presence,
    release,
    signal,
    subscribers,
    territories,
)
from mobiscope.streaming import jobs as streaming_jobs

JOBS = {
    "ping_ingest": ingest.run_ping_ingest,
    "ping_quarantine": ingest.run_ping_quarantine,
    "ping_quality_daily": ingest.ping_quality_daily,
    "duplicate_pings": ingest.duplicate_pings,
    "late_ping_report": ingest.late_ping_report,
    "heavy_subscribers": ingest.heavy_subscribers,
    "subscriber_activity_summary": ingest.subscriber_activity_summary,
    "hourly_ping_volume": ingest.hourly_ping_volume,
    "ping_sorted_export": ingest.ping_sorted_export,
    "subscriber_location": mobility.publish_subscriber_location,
    "subscriber_mobility": mobility.run_subscriber_mobility,
    "attractiveness_index": mobility.run_attractiveness_index,
    "mobility_attractiveness_job": mobility.run_mobility_job,
    "subscriber_location_daily_rerun": mobility.run_subscriber_location_for_date,
    "stage_row_counts": mobility.stage_row_counts,
    "signal_coverage": coverage.publish_signal_coverage,
    "blank_spot_status": coverage.run_blank_spot_status,
    "coverage_blank_spot_job": coverage.run_coverage_job,
    "blank_spot_admin_summary": signal.blank_spot_admin_summary,
    "operator_signal_gap": signal.operator_signal_gap,
    "best_operator_per_cell": signal.best_operator_per_cell,
    "cells_missing_signal": signal.cells_missing_signal,
    "blank_spot_trend": signal.blank_spot_trend,
    "weighted_mean_center": presence.regency_presence_centres,
    "zone_dwell_weighted_presence": presence.zone_dwell_weighted_presence,
    "coverage_latest": signal.coverage_latest,
    "coverage_category_pivot": signal.coverage_category_pivot,
    "cluster_category_crosstab": signal.cluster_category_crosstab,
    "admin_name_mismatch": signal.admin_name_mismatch,
    "model_measurement_agreement": signal.model_measurement_agreement,
    "signal_quantiles_approx": signal.signal_quantiles_approx,
    "blank_spot_exposure": signal.blank_spot_exposure,
    "blank_spot_priority": signal.blank_spot_priority,
    "blank_spot_regions": signal.blank_spot_regions,
    "coverage_gap_fill": signal.coverage_gap_fill,
    "zones_missing_demand": presence.zones_missing_demand,
    "locations_outside_zones": presence.locations_outside_zones,
    "nearest_zone_for_outside": presence.nearest_zone_for_outside,
    "band_rate_per_hour": presence.band_rate_per_hour,
    "attractiveness_by_poi_category": presence.attractiveness_by_poi_category,
    "weekday_weekend_presence": presence.weekday_weekend_presence,
    "cell_band_pivot": presence.cell_band_pivot,
    "admin_attractiveness_rollup": presence.admin_attractiveness_rollup,
    "attractiveness_class_counts": presence.attractiveness_class_counts,
    "top_attractive_cells": presence.top_attractive_cells,
    "busiest_band_per_cell": presence.busiest_band_per_cell,
    "band_share_per_cell": presence.band_share_per_cell,
    "presence_day_change": presence.presence_day_change,
    "zone_hour_of_day_profile": presence.zone_hour_of_day_profile,
    "subscriber_zone_visits": presence.subscriber_zone_visits,
    "attractiveness_preview": presence.attractiveness_preview,
    "attractiveness_weekly": presence.attractiveness_weekly,
    "dwell_time": activity.dwell_time,
    "mean_center_drop_zero": activity.mean_center_drop_zero,
    "ping_zone_join": activity.ping_zone_join,
    "dwell_by_admin": activity.dwell_by_admin,
    "zone_band_dwell_seconds": activity.zone_band_dwell_seconds,
    "zone_hourly_distinct_subscribers": activity.zone_hourly_distinct_subscribers,
    "zone_rolling_presence": activity.zone_rolling_presence,
    "zone_daily_distinct_approx": activity.zone_daily_distinct_approx,
    "dwell_time_quantiles_approx": activity.dwell_time_quantiles_approx,
    "subscriber_sessions": activity.subscriber_sessions,
    "subscriber_hour_key": activity.subscriber_hour_key,
    "subscriber_hour_dispersion": activity.subscriber_hour_dispersion,
    "subscriber_location_quality": activity.subscriber_location_quality,
    "subscriber_location_median": activity.subscriber_location_median,
    "demand_grid_refresh_job": demand_refresh.run_demand_refresh,
    "subscriber_home_zone": subscribers.subscriber_home_zone,
    "subscriber_work_zone": subscribers.subscriber_work_zone,
    "home_work_flows": subscribers.home_work_flows,
    "subscriber_daily_gyration": subscribers.subscriber_daily_gyration,
    "zone_transitions": subscribers.zone_transitions,
    "subscriber_daily_path_length": subscribers.subscriber_daily_path_length,
    "demand_area_audit": geometry_audit.demand_area_audit,
    "demand_grid_validation": geometry_audit.demand_grid_validation,
    "zone_geometry_validation": geometry_audit.zone_geometry_validation,
    "zone_geometry_metrics": geometry_audit.zone_geometry_metrics,
    "layer_round_trip": geometry_audit.layer_round_trip,
    "demand_hotspot_clusters": clusters.demand_hotspot_clusters,
    "cell_profile_clusters": clusters.cell_profile_clusters,
    "ping_ingest_stream": streaming_jobs.ping_ingest_stream,
    "subscriber_location_stream": streaming_jobs.subscriber_location_stream,
    "zone_presence_stream": streaming_jobs.zone_presence_stream,
    "late_ping_stream_audit": streaming_jobs.late_ping_stream_audit,
    "presence_public_release": release.presence_public_release,
    "presence_map_layer": release.presence_map_layer,
    "new_site_shortlist": release.new_site_shortlist,
    "coverage_sample_weighted": signal.coverage_sample_weighted,
    "mobility_daily_update_job": daily_update.run_daily_update,
    "regional_ping_feed_job": territories.run_regional_feed,
    "territory_trip_job": territories.run_territory_trips,
    "territory_cell_shares": territories.territory_cell_shares,
    "territory_scorecard_job": territories.run_territory_scorecard,
}
