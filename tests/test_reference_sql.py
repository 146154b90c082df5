"""Jobs against their reference SQL (run in DuckDB) on the small and odd tables."""

import pytest

from shipwx.jobs import layers, metrics, profiles, tracks
from shipwx.plans import encounters, exposure, gold, messages, profile, weather, weather_reports
from shipwx.plans import metrics as metrics_sql
from shipwx.plans import tracks as tracks_sql
from tests.compare import assert_same_rows

CASES = [
    (layers.silver_build, messages.SILVER_SQL),
    (layers.message_rejects, messages.REJECTS_SQL),
    (layers.weather_ingest, weather.WEATHER_ROWS_SQL),
    (layers.weather_observation_upsert, weather.CURRENT_OBSERVATIONS_SQL),
    (layers.gold_build, gold.GOLD_SQL),
    (layers.gold_build_signed, gold.GOLD_SIGNED_SQL),
    (layers.asof_nearest, gold.NEAREST_OBSERVATION_SQL),
    (layers.json_ingest, weather.STATION_OBJECTS_SQL),
    (layers.epoch_to_timestamp, messages.EPOCH_TO_TIMESTAMP_SQL),
    (layers.message_preview, messages.MESSAGE_PREVIEW_SQL),
    (layers.csv_export, gold.GOLD_SQL),
    (metrics.ship_daily_wind_range, metrics_sql.SHIP_DAILY_WIND_RANGE_SQL),
    (metrics.ship_route_weather, metrics_sql.SHIP_ROUTE_WEATHER_SQL),
    (metrics.fleet_ship_hourly_avg_speed, metrics_sql.FLEET_SHIP_HOURLY_AVG_SPEED_SQL),
    (metrics.match_gap_stats, metrics_sql.MATCH_GAP_STATS_SQL),
    (profiles.table_profile, profile.TABLE_PROFILE_SQL),
    (profiles.duplicate_message_report, profile.DUPLICATE_MESSAGE_REPORT_SQL),
    (profiles.device_id_variants, profile.DEVICE_ID_VARIANTS_SQL),
    (layers.gold_day_backfill, gold.GOLD_DAY_BACKFILL_SQL),
    (tracks.implausible_fixes, encounters.IMPLAUSIBLE_FIXES_SQL),
    (tracks.ship_encounters, encounters.SHIP_ENCOUNTERS_SQL),
    (tracks.storm_events, exposure.STORM_EVENTS_SQL),
    (tracks.ship_weather_exposure, exposure.SHIP_WEATHER_EXPOSURE_SQL),
    (tracks.unmatched_message_weather, exposure.UNMATCHED_MESSAGE_WEATHER_SQL),
    (tracks.voyage_segments, tracks_sql.VOYAGE_SEGMENTS_SQL),
    (tracks.moored_periods, tracks_sql.MOORED_PERIODS_SQL),
    (tracks.ship_cell_transitions, tracks_sql.SHIP_CELL_TRANSITIONS_SQL),
    (tracks.ship_daily_distance, tracks_sql.SHIP_DAILY_DISTANCE_SQL),
    (tracks.weather_revision_report, weather_reports.WEATHER_REVISION_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), sql, data_dir)
