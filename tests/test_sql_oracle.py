"""Each query with expected-result SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from conftest import data_root, duck, rows_of, same_rows
from crashlens.plans import arrivals, facts, history, intermediate, lookups, marts, profiles, quality, reports, staging

CASES = [
    (staging.build_stg_accident, staging.STG_ACCIDENT_SQL),
    (staging.build_stg_vehicle, staging.STG_VEHICLE_SQL),
    (intermediate.build_int_accident_vehicle_joined, intermediate.INT_ACCIDENT_VEHICLE_JOINED_SQL),
    (intermediate.build_int_accidents_with_fire, intermediate.INT_ACCIDENTS_WITH_FIRE_SQL),
    (facts.build_fct_accident_by_weather, facts.FCT_ACCIDENT_BY_WEATHER_SQL),
    (facts.build_fct_fatal_accidents, facts.FCT_FATAL_ACCIDENTS_SQL),
    (facts.build_fct_vehicle_discrepencies, facts.FCT_VEHICLE_DISCREPENCIES_SQL),
    (quality.build_qa_anomalies_vehicle_deaths, quality.QA_ANOMALIES_VEHICLE_DEATHS_SQL),
    (marts.build_mrt_accidents_by_time_of_day, marts.MRT_ACCIDENTS_BY_TIME_OF_DAY_SQL),
    (marts.build_mrt_alcohol_related_accidents, marts.MRT_ALCOHOL_RELATED_ACCIDENTS_SQL),
    (marts.build_mrt_alcohol_related_vehicles, marts.MRT_ALCOHOL_RELATED_VEHICLES_SQL),
    (marts.build_mrt_annual_fatality_summary, marts.MRT_ANNUAL_FATALITY_SUMMARY_SQL),
    (marts.build_mrt_avg_fatalities_by_weather, marts.MRT_AVG_FATALITIES_BY_WEATHER_SQL),
    (marts.build_mrt_body_type_accident_outcomes, marts.MRT_BODY_TYPE_ACCIDENT_OUTCOMES_SQL),
    (marts.build_mrt_top_accident_collision_manners, marts.MRT_TOP_ACCIDENT_COLLISION_MANNERS_SQL),
    (marts.build_mrt_top_states, marts.MRT_TOP_STATES_SQL),
    (marts.build_mrt_top_vehicle_makes, marts.MRT_TOP_VEHICLE_MAKES_SQL),
    (quality.build_check_accident_key_unique, quality.CHECK_ACCIDENT_KEY_UNIQUE_SQL),
    (quality.build_check_vehicle_key_unique, quality.CHECK_VEHICLE_KEY_UNIQUE_SQL),
    (quality.build_check_vehicle_parent_exists, quality.CHECK_VEHICLE_PARENT_EXISTS_SQL),
    (quality.build_crashes_without_vehicles, quality.CRASHES_WITHOUT_VEHICLES_SQL),
    (arrivals.build_duplicate_batch_keys, arrivals.DUPLICATE_BATCH_KEYS_SQL),
    (arrivals.build_late_arrivals_report, arrivals.LATE_ARRIVALS_REPORT_SQL),
    (arrivals.build_report_orphan_vehicles, arrivals.REPORT_ORPHAN_VEHICLES_SQL),
    (arrivals.build_resolve_vehicle_parents, arrivals.RESOLVE_VEHICLE_PARENTS_SQL),
    (arrivals.build_match_vehicles_to_staged_crashes, arrivals.MATCH_VEHICLES_TO_STAGED_CRASHES_SQL),
    (reports.build_fatalities_by_state_year, reports.FATALITIES_BY_STATE_YEAR_SQL),
    (reports.build_alcohol_share_by_state_year, reports.ALCOHOL_SHARE_BY_STATE_YEAR_SQL),
    (reports.build_hourly_profile_by_state, reports.HOURLY_PROFILE_BY_STATE_SQL),
    (reports.build_make_rank_by_year, reports.MAKE_RANK_BY_YEAR_SQL),
    (reports.build_top_places_by_year, reports.TOP_PLACES_BY_YEAR_SQL),
    (reports.build_fire_crashes_by_state_year, reports.FIRE_CRASHES_BY_STATE_YEAR_SQL),
    (reports.build_alcohol_profile_by_year, reports.ALCOHOL_PROFILE_BY_YEAR_SQL),
    (arrivals.build_batch_corrections_report, arrivals.BATCH_CORRECTIONS_REPORT_SQL),
    (quality.build_run_schema_tests, quality.RUN_SCHEMA_TESTS_SQL),
    (reports.build_fatality_trend_by_state, reports.FATALITY_TREND_BY_STATE_SQL),
    (reports.build_vehicle_age_at_crash, reports.VEHICLE_AGE_AT_CRASH_SQL),
    (reports.build_fatality_conditions_cube, reports.FATALITY_CONDITIONS_CUBE_SQL),
    (arrivals.build_relink_orphan_vehicles, arrivals.RELINK_ORPHAN_VEHICLES_SQL),
    (history.build_crash_version_history, history.CRASH_VERSION_HISTORY_SQL),
    (lookups.build_fetch_crash_files, lookups.FETCH_CRASH_FILES_SQL),
    (profiles.build_profile_warehouse_by_year, profiles.PROFILE_WAREHOUSE_BY_YEAR_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__.removeprefix("build_") for c in CASES])
def test_matches_reference_sql(spark, scale, build, sql):
    root = data_root(scale)
    actual = rows_of(build(spark, root))
    expected = duck(root).execute(sql).fetchall()
    assert same_rows(actual, expected), (len(actual), len(expected))
