"""Index of the jobs by name, with the key columns of their results."""

from __future__ import annotations

from fermata.plans import batch_jobs as bj
from fermata.plans import command_jobs as cj
from fermata.plans import fleet_jobs as fj
from fermata.plans import review_jobs as rv
from fermata.plans import snapshot_jobs as sj
from fermata.plans import verdict_jobs as vj

JOBS = {
    "cutoff_grid": sj.cutoff_grid,
    "pill_staleness": sj.pill_staleness,
    "settled_window": sj.settled_window,
    "stable_gap": sj.stable_gap,
    "latest_values": sj.latest_values,
    "gravity_velocity": sj.gravity_velocity,
    "ramp_rate": sj.ramp_rate,
    "batch_progress": sj.batch_progress,
    "stuck_fermentation": sj.stuck_fermentation,
    "nearest_controller_reading": sj.nearest_controller_reading,
    "fallback_gap": sj.fallback_gap,
    "estimate_beer_temperature": sj.estimate_beer_temperature,
    "gap_comparison": sj.gap_comparison,
    "step_delta": fj.step_delta,
    "target_changes": fj.target_changes,
    "fetch_windows": fj.fetch_windows,
    "constraint_violations": fj.constraint_violations,
    "duplicate_reading_audit": fj.duplicate_reading_audit,
    "sensor_uptime_daily": fj.sensor_uptime_daily,
    "phase_changes": bj.phase_changes,
    "phase_timeline": bj.phase_timeline,
    "battery_warnings": bj.battery_warnings,
    "band_join_pairs": bj.band_join_pairs,
    "battery_drain": bj.battery_drain,
    "device_utilization": bj.device_utilization,
    "gap_profile": bj.gap_profile,
    "controller_tracking_error": fj.controller_tracking_error,
    "silent_sensors": fj.silent_sensors,
    "table_counts": fj.table_counts,
    "fleet_daily_overview": fj.fleet_daily_overview,
    "error_rows": vj.error_rows,
    "sync_devices": fj.sync_devices,
    "sync_recipes": fj.sync_recipes,
    "sync_yeasts": fj.sync_yeasts,
    "resolve_devices": fj.resolve_devices,
    "match_recipe": fj.match_recipe,
    "list_recipes": fj.list_recipes,
    "batch_context": fj.batch_context,
    "recipe_context": fj.recipe_context,
    "start_batches": cj.start_batches,
    "stop_batches": cj.stop_batches,
    "control_series": bj.control_series,
    "batch_summary": bj.batch_summary,
    "yeast_temperature_compliance": bj.yeast_temperature_compliance,
    "attenuation_vs_yeast": bj.attenuation_vs_yeast,
    "style_fermentation_stats": bj.style_fermentation_stats,
    "ingest_controller_readings": fj.ingest_controller_readings,
    "ingest_pill_readings": fj.ingest_pill_readings,
    "device_name_history": fj.device_name_history,
    "phase_duration_stats": bj.phase_duration_stats,
    "recipe_version_changes": fj.recipe_version_changes,
    "search_recipes": fj.search_recipes,
    "fermentation_steps": fj.fermentation_steps,
    "dry_hop_plan": fj.dry_hop_plan,
    "dry_hops_due": bj.dry_hops_due,
    "apply_batch_commands": cj.apply_batch_commands,
    "parse_chat_commands": cj.parse_chat_commands,
    "setpoint_log": cj.setpoint_log,
    "late_data_review": rv.late_data_review,
    "setpoint_reconciliation": rv.setpoint_reconciliation,
    "pace_vs_style": rv.pace_vs_style,
}

BC = ["batch_id", "cutoff"]
KEYS = {
    "cutoff_grid": BC, "pill_staleness": BC, "settled_window": BC, "stable_gap": BC,
    "latest_values": BC, "gravity_velocity": BC, "ramp_rate": BC, "batch_progress": BC,
    "stuck_fermentation": BC, "nearest_controller_reading": BC + ["pill_time"], "fallback_gap": BC,
    "estimate_beer_temperature": BC, "gap_comparison": BC,
    "step_delta": ["device_id", "time_utc"], "target_changes": ["device_id", "time_utc"],
    "fetch_windows": ["batch_id", "sensor"], "duplicate_reading_audit": ["sensor", "device_id", "day"],
    "sensor_uptime_daily": ["sensor", "device_id", "day"], "phase_changes": ["batch_id", "changed_at", "to_phase"],
    "phase_timeline": ["batch_id", "from_at", "phase"], "battery_warnings": ["batch_id"],
    "band_join_pairs": ["batch_id", "pill_time", "controller_time"], "battery_drain": ["batch_id"],
    "device_utilization": ["device_id"], "gap_profile": ["batch_id", "target_level"],
    "controller_tracking_error": ["device_id", "day"], "silent_sensors": ["batch_id", "sensor"],
    "table_counts": ["table_name"], "fleet_daily_overview": ["day"], "error_rows": ["failure_id"],
    "sync_devices": ["device_id"], "sync_recipes": ["recipe_id"], "sync_yeasts": ["yeast_id"],
    "resolve_devices": ["command_id"], "match_recipe": ["command_id"], "list_recipes": ["recipe_id"],
    "batch_context": ["batch_id"], "recipe_context": ["batch_id"],
    "start_batches": ["command_id"], "stop_batches": ["command_id"], "control_series": BC,
    "batch_summary": ["batch_id"], "yeast_temperature_compliance": ["batch_id"],
    "attenuation_vs_yeast": ["batch_id"], "style_fermentation_stats": ["style_name"],
    "ingest_controller_readings": ["device_id", "time_utc"], "ingest_pill_readings": ["device_id", "time_utc"],
    "device_name_history": ["device_id", "valid_from"], "phase_duration_stats": ["phase"],
    "recipe_version_changes": ["recipe_id", "synced_at"], "search_recipes": ["term", "rank"],
    "fermentation_steps": ["recipe_id"], "dry_hop_plan": ["recipe_id"],
    "dry_hops_due": ["batch_id", "cutoff", "hop_day"], "apply_batch_commands": ["batch_id"],
    "parse_chat_commands": ["message_id"], "setpoint_log": ["command_id"],
    "constraint_violations": ["table_name", "rule", "row_key"],
    "late_data_review": ["log_id"], "pace_vs_style": ["batch_id", "day_in"],
    "setpoint_reconciliation": ["device_id", "outcome", "from_at", "log_id"],
}
