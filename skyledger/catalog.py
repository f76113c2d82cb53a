"""Registry of built-in queries. Each takes `(spark, data_dir)` and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from skyledger.climate import comparisons, observed, series, sketches
from skyledger.forecasts import issues, verification
from skyledger.models import anomalies, corrections, next_day, zones
from skyledger.plans import (
    answers,
    collection,
    due,
    lakehouse,
    layers,
    maintenance,
    migration,
    refined,
    revisions,
    warehouse,
    withdrawal,
)
from skyledger.quality import cities, documents, loads, readings, replies
from skyledger.reports import dashboards, history, latest
from skyledger.sources import service
from skyledger.spatial import maps, neighbours, rain
from skyledger.streaming import alerts, boards, episodes, summaries

Query = Callable[..., DataFrame]

TOPICS: dict[str, tuple[Query, ...]] = {
    "Collection and layers": (
        service.build_requests,
        due.locations_due,
        collection.collect_current_weather,
        collection.collect_daily_history,
        collection.collect_forecast_history,
        layers.load_trusted_layer,
        refined.build_refined_layer,
        refined.observed_headlines,
        lakehouse.run_all_layers,
        answers.answer_from_service,
        warehouse.load_warehouse_tables,
    ),
    "Table upkeep": (
        maintenance.evolve_raw_schema,
        maintenance.compact_raw_layer,
        maintenance.export_readings_json,
        revisions.upsert_readings,
        revisions.refresh_changed_days,
        migration.migrate_forecast_history,
        withdrawal.withdraw_bad_load,
    ),
    "Reports": (
        latest.current_conditions,
        latest.upcoming_forecast,
        history.mean_temperature_extremes,
        history.widest_temperature_spread,
        history.hottest_and_coldest_city,
        history.daily_mean_temperature,
        history.temperature_variation_extremes,
        history.rain_frequency,
        history.daily_mean_humidity,
        history.humidity_extremes,
        history.city_temperature_range,
        dashboards.daily_leaderboard,
        dashboards.approx_temperature_percentiles,
        dashboards.approx_most_polled_cities,
    ),
    "Quality": (
        replies.quarantine_bad_replies,
        replies.fetch_health,
        documents.conform_loose_types,
        documents.infer_payload_schema,
        documents.normalize_units,
        documents.list_payload_conditions,
        readings.validate_readings,
        readings.fill_missing_measures,
        readings.temperature_outliers,
        readings.stuck_sensors,
        cities.city_attribute_history,
        cities.namesake_cities,
        cities.resolve_locations,
        loads.reconcile_landing_and_raw,
        loads.audit_raw_loads,
        loads.history_coverage,
    ),
    "Climate": (
        observed.local_day_summary,
        observed.dashboard_rollup,
        observed.condition_mix,
        observed.wind_rose,
        series.rolling_30_day_summary,
        series.wet_and_dry_spells,
        series.warm_spells,
        series.weekly_degree_days,
        series.hourly_series,
        series.temperature_trend,
        comparisons.similar_weather_cities,
        comparisons.coverage_adjusted_temperature,
        sketches.approx_rainy_cities,
    ),
    "Space": (
        neighbours.nearest_cities,
        neighbours.neighbour_check,
        neighbours.fill_days_from_neighbours,
        maps.temperature_map,
        rain.rain_areas,
        rain.track_rain_systems,
    ),
    "Forecasts": (
        issues.latest_forecast_per_slot,
        issues.daily_outlook,
        issues.forecast_revisions,
        issues.combined_timeline,
        verification.match_forecasts_to_readings,
        verification.forecast_error_by_lead,
        verification.rain_probability_reliability,
        verification.running_forecast_bias,
    ),
    "Models": (
        corrections.correct_forecast_temperature,
        corrections.predict_rain,
        next_day.predict_next_day_temperature,
        zones.climate_zones,
        anomalies.unusual_weather_days,
    ),
    "Live tables": (
        boards.stream_current_board,
        boards.stream_latest_forecast,
        boards.stream_distinct_readings,
        summaries.stream_daily_means,
        summaries.stream_hottest_last_24_hours,
        episodes.stream_rain_episodes,
        episodes.stream_fetch_outages,
        alerts.stream_temperature_jumps,
        alerts.stream_forecast_misses,
    ),
}

QUERIES: dict[str, Query] = {
    query.__name__: query for topic in TOPICS.values() for query in topic
}
