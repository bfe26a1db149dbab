"""Every batch job equals its reference SQL, on the small and the odd tables."""

import os

import pytest

from compare import diff, duck_rows
from tachyard.plans import alerts, dashboard, lateness, readings
from tachyard.plans import reference_sql as sql

JOBS = {
    "valid_readings": (readings.valid_readings, sql.VALID_READINGS_SQL),
    "reading_rejects": (readings.reading_rejects, sql.READING_REJECTS_SQL),
    "reject_reason_counts": (readings.reject_reason_counts, sql.REJECT_REASON_COUNTS_SQL),
    "reading_dedup": (readings.reading_dedup, sql.READING_DEDUP_SQL),
    "sliding_windows": (readings.sliding_windows, sql.SLIDING_WINDOWS_SQL),
    "window_avg_speed": (readings.window_avg_speed, sql.WINDOW_AVG_SPEED_SQL),
    "window_report": (readings.window_report, sql.WINDOW_REPORT_SQL),
    "overspeed_filter": (readings.overspeed_filter, sql.OVERSPEED_ALERTS_SQL),
    "overspeed_alerts": (readings.overspeed_alerts, sql.OVERSPEED_ALERTS_SQL),
    "tumbling_avg_speed": (readings.tumbling_avg_speed, sql.TUMBLING_AVG_SPEED_SQL),
    "speed_band_counts": (readings.speed_band_counts, sql.SPEED_BAND_COUNTS_SQL),
    "export_alerts": (readings.export_alerts, sql.EXPORT_ALERTS_SQL),
    "ingest_alerts": (alerts.ingest_alerts, sql.INGEST_ALERTS_SQL),
    "alert_rejects": (alerts.alert_rejects, sql.ALERT_REJECTS_SQL),
    "alert_dedup": (alerts.alert_dedup, sql.ALERT_DEDUP_SQL),
    "speed_status": (alerts.speed_status, sql.SPEED_STATUS_SQL),
    "speed_bands": (alerts.speed_bands, sql.SPEED_BANDS_SQL),
    "gauge_zones": (alerts.gauge_zones, sql.GAUGE_ZONES_SQL),
    "latest_speed": (alerts.latest_speed, sql.LATEST_SPEED_SQL),
    "off_roster_vehicles": (alerts.off_roster_vehicles, sql.OFF_ROSTER_VEHICLES_SQL),
    "fleet_members": (dashboard.fleet_members, sql.FLEET_MEMBERS_SQL),
    "fleet_snapshot": (dashboard.fleet_snapshot, sql.FLEET_SNAPSHOT_SQL),
    "fleet_stats": (dashboard.fleet_stats, sql.FLEET_STATS_SQL),
    "reporting_vehicles": (dashboard.reporting_vehicles, sql.REPORTING_VEHICLES_SQL),
    "recent_per_vehicle": (dashboard.recent_per_vehicle, sql.RECENT_PER_VEHICLE_SQL),
    "speed_series": (dashboard.speed_series, sql.SPEED_SERIES_SQL),
    "recent_history": (dashboard.recent_history, sql.RECENT_HISTORY_SQL),
    "history_filter": (dashboard.history_filter, sql.HISTORY_FILTER_SQL),
    "current_fleet_snapshot": (dashboard.current_fleet_snapshot, sql.CURRENT_FLEET_SNAPSHOT_SQL),
    "current_fleet_status": (dashboard.current_fleet_status, sql.CURRENT_FLEET_STATUS_SQL),
    "readings_alert_fleet_stats": (dashboard.readings_alert_fleet_stats,
                                   sql.READINGS_ALERT_FLEET_STATS_SQL),
    "readings_alert_history": (dashboard.readings_alert_history, sql.READINGS_ALERT_HISTORY_SQL),
    "fleet_stats_by_depot": (dashboard.fleet_stats_by_depot, sql.FLEET_STATS_BY_DEPOT_SQL),
    "vehicle_speed_summary": (dashboard.vehicle_speed_summary, sql.VEHICLE_SPEED_SUMMARY_SQL),
    "vehicle_trips": (readings.vehicle_trips, sql.VEHICLE_TRIPS_SQL),
    "speeding_episodes": (readings.speeding_episodes, sql.SPEEDING_EPISODES_SQL),
    "alert_table_daily": (readings.alert_table_daily, sql.ALERT_TABLE_DAILY_SQL),
    "daily_depot_report": (dashboard.daily_depot_report, sql.DAILY_DEPOT_REPORT_SQL),
    "alert_corrections": (lateness.alert_corrections, sql.ALERT_CORRECTIONS_SQL),
    "watermark_delay_report": (lateness.watermark_delay_report, sql.WATERMARK_DELAY_REPORT_SQL),
    "depot_utilisation": (dashboard.depot_utilisation, sql.DEPOT_UTILISATION_SQL),
    "device_health_report": (dashboard.device_health_report, sql.DEVICE_HEALTH_REPORT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    job, query = JOBS[name]
    df = job(spark, data_dir)
    cols, expected = duck_rows(data_dir, query)
    assert df.columns == cols
    extra, missing = diff(df.collect(), expected)
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])
