"""Names of the jobs, as used by the command line (``python -m ridecast``)."""

from __future__ import annotations

from ridecast.plans import jobs, modelling, planning, reports, requests, tables, tuning
from ridecast.streaming import jobs as streaming

JOBS = {
    "ingest_ridership": tables.ingest_ridership,
    "daily_ridership": tables.daily_ridership,
    "stop_coordinates": tables.stop_coordinates,
    "service_calendar": tables.service_calendar,
    "daily_climate": tables.daily_climate,
    "feature_table": tables.feature_table,
    "train_test_split": tables.train_test_split,
    "route_stops": tables.route_stops,
    "stop_names": tables.stop_names,
    "conform_report": reports.conform_report,
    "repair_ivr_numbers": reports.repair_ivr_numbers,
    "recode_direction_names": reports.recode_direction_names,
    "roll_service_day": reports.roll_service_day,
    "ridership_before_year": reports.ridership_before_year,
    "repeated_raw_records": reports.repeated_raw_records,
    "late_raw_records": reports.late_raw_records,
    "stop_name_conflicts": reports.stop_name_conflicts,
    "weekday_totals": reports.weekday_totals,
    "year_day_totals": reports.year_day_totals,
    "year_over_year_change": reports.year_over_year_change,
    "earliest_daily_totals": reports.earliest_daily_totals,
    "line_service_daily_totals": reports.line_service_daily_totals,
    "top_stops_per_line": reports.top_stops_per_line,
    "monthly_line_totals": reports.monthly_line_totals,
    "coordinate_source_agreement": reports.coordinate_source_agreement,
    "one_coordinate_per_stop": reports.one_coordinate_per_stop,
    "stops_missing_coordinates": reports.stops_missing_coordinates,
    "stop_coordinate_conflicts": reports.stop_coordinate_conflicts,
    "region_extent": reports.region_extent,
    "nearest_station": reports.nearest_station,
    "stations_in_box": reports.stations_in_box,
    "station_day_weather": reports.station_day_weather,
    "station_null_profile": reports.station_null_profile,
    "reliable_stations": reports.reliable_stations,
    "densified_station_days": reports.densified_station_days,
    "imputation_summary": reports.imputation_summary,
    "approx_global_weather_median": reports.approx_global_weather_median,
    "station_coverage_by_year": reports.station_coverage_by_year,
    "feature_summary": reports.feature_summary,
    "approx_feature_summary": reports.approx_feature_summary,
    "feature_correlations": reports.feature_correlations,
    "ridership_by_rain": reports.ridership_by_rain,
    "stop_ridership_profile": reports.stop_ridership_profile,
    "normalize_requests": requests.normalize_requests,
    "search_stops": requests.search_stops,
    "expand_requests": requests.expand_requests,
    "request_match_report": requests.request_match_report,
    "refresh_modelling_tables": jobs.refresh_modelling_tables,
    "upsert_daily_ridership": jobs.upsert_daily_ridership,
    "stream_daily_ridership": streaming.stream_daily_ridership,
    "stream_station_day_weather": streaming.stream_station_day_weather,
    "stream_forecast_requests": streaming.stream_forecast_requests,
    "assign_folds": modelling.assign_folds,
    "standardize_features": modelling.standardize_features,
    "pca_components": modelling.pca_components,
    "elastic_net_coefficients": modelling.elastic_net_coefficients,
    "fit_elastic_net": modelling.fit_elastic_net,
    "fit_poisson_tree": modelling.fit_poisson_tree,
    "fit_poisson_forest": modelling.fit_poisson_forest,
    "fit_gradient_boosting": modelling.fit_gradient_boosting,
    "fit_regularized_boosting": modelling.fit_regularized_boosting,
    "fit_final_model": modelling.fit_final_model,
    "feature_importance": modelling.feature_importance,
    "residual_table": modelling.residual_table,
    "tree_node_table": modelling.tree_node_table,
    "daily_fit": modelling.daily_fit,
    "score_feature_table": modelling.score_feature_table,
    "extra_error_metrics": modelling.extra_error_metrics,
    "forecast_boardings": modelling.forecast_boardings,
    "forecast_boardings_without_weather": modelling.forecast_boardings_without_weather,
    "tune_elastic_net": tuning.tune_elastic_net,
    "tune_regression_tree": tuning.tune_regression_tree,
    "tune_random_forest": tuning.tune_random_forest,
    "tune_gradient_boosting": tuning.tune_gradient_boosting,
    "tune_regularized_boosting": tuning.tune_regularized_boosting,
    "cv_candidate_scores": tuning.cv_candidate_scores,
    "model_leaderboard": tuning.model_leaderboard,
    "weather_ablation": tuning.weather_ablation,
    "model_reload_check": tuning.model_reload_check,
    "imputation_period_error": reports.imputation_period_error,
    "nearest_reported_weather": reports.nearest_reported_weather,
    "stop_forecast_error": planning.stop_forecast_error,
    "holiday_ridership": planning.holiday_ridership,
    "network_year_forecast": planning.network_year_forecast,
    "forecast_follow_up": planning.forecast_follow_up,
    "yearly_backtest": planning.yearly_backtest,
}
