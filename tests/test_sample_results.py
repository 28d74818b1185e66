"""Compare each batch job that has an exact result with its SQL on sample, edge case and empty data."""

import pytest

from curbflow.plans import (
    backfill,
    backfill_sql,
    companies,
    companies_sql,
    demand,
    demand_sql,
    enrichment,
    enrichment_sql,
    exploration,
    exploration_sql,
    geography,
    geography_sql,
    maps,
    maps_sql,
    market,
    market_sql,
    operations,
    operations_sql,
    publishing,
    publishing_sql,
    quality,
    quality_sql,
    reporting,
    reporting_sql,
    storage,
    storage_sql,
)
from tests.support import assert_matches_sql

SQL = {
    storage.partition_trips_by_year: storage_sql.PARTITION_TRIPS_BY_YEAR,
    storage.csv_gzip_roundtrip: storage_sql.CSV_GZIP_ROUNDTRIP,
    quality.harmonize_services: quality_sql.HARMONIZE_SERVICES,
    quality.clean_yellow_trips: quality_sql.CLEAN_YELLOW_TRIPS,
    quality.clean_green_trips: quality_sql.CLEAN_GREEN_TRIPS,
    quality.clean_for_hire_trips: quality_sql.CLEAN_FOR_HIRE_TRIPS,
    quality.clean_high_volume_trips: quality_sql.CLEAN_HIGH_VOLUME_TRIPS,
    quality.audit_trip_quality: quality_sql.AUDIT_TRIP_QUALITY,
    quality.problem_trips: quality_sql.PROBLEM_TRIPS,
    quality.rule_violation_counts: quality_sql.RULE_VIOLATION_COUNTS,
    quality.out_of_period_trips: quality_sql.OUT_OF_PERIOD_TRIPS,
    quality.trip_column_completeness: quality_sql.TRIP_COLUMN_COMPLETENESS,
    quality.repeated_trip_counts: quality_sql.REPEATED_TRIP_COUNTS,
    geography.load_zone_shapes: geography_sql.LOAD_ZONE_SHAPES,
    geography.zone_label_points: geography_sql.ZONE_LABEL_POINTS,
    geography.extract_place_points: geography_sql.EXTRACT_PLACE_POINTS,
    geography.reproject_places: geography_sql.REPROJECT_PLACES,
    geography.places_in_zones: geography_sql.PLACES_IN_ZONES,
    geography.build_zone_profile: geography_sql.BUILD_ZONE_PROFILE,
    geography.places_demand_correlation: geography_sql.PLACES_DEMAND_CORRELATION,
    enrichment.enrich_yellow_trips: enrichment_sql.ENRICH_YELLOW_TRIPS,
    enrichment.export_enriched_csv: enrichment_sql.EXPORT_ENRICHED_CSV,
    enrichment.enrichment_coverage: enrichment_sql.ENRICHMENT_COVERAGE,
    enrichment.load_weather_csv: enrichment_sql.LOAD_WEATHER_CSV,
    enrichment.holiday_calendar_trips: enrichment_sql.HOLIDAY_CALENDAR_TRIPS,
    exploration.trip_summary: exploration_sql.TRIP_SUMMARY,
    exploration.mean_trip_distance: exploration_sql.MEAN_TRIP_DISTANCE,
    exploration.distance_by_calendar_day: exploration_sql.DISTANCE_BY_CALENDAR_DAY,
    exploration.fare_by_hour: exploration_sql.FARE_BY_HOUR,
    exploration.tip_by_hour: exploration_sql.TIP_BY_HOUR,
    exploration.borough_flows: exploration_sql.BOROUGH_FLOWS,
    exploration.top_borough_pairs: exploration_sql.TOP_BOROUGH_PAIRS,
    exploration.holiday_effect: exploration_sql.HOLIDAY_EFFECT,
    exploration.daily_trips_by_holiday: exploration_sql.DAILY_TRIPS_BY_HOLIDAY,
    exploration.rain_effect: exploration_sql.RAIN_EFFECT,
    exploration.explore_enriched_trips: exploration_sql.EXPLORE_ENRICHED_TRIPS,
    exploration.compare_parquet_csv_answers: exploration_sql.COMPARE_PARQUET_CSV_ANSWERS,
    market.monthly_market_share: market_sql.MONTHLY_MARKET_SHARE,
    market.rides_per_period: market_sql.RIDES_PER_PERIOD,
    market.market_recovery: market_sql.MARKET_RECOVERY,
    market.borough_market_share: market_sql.BOROUGH_MARKET_SHARE,
    market.underserved_zones: market_sql.UNDERSERVED_ZONES,
    market.airport_trips: market_sql.AIRPORT_TRIPS,
    demand.hourly_demand_profile: demand_sql.HOURLY_DEMAND_PROFILE,
    demand.weekday_demand_profile: demand_sql.WEEKDAY_DEMAND_PROFILE,
    demand.monthly_demand_profile: demand_sql.MONTHLY_DEMAND_PROFILE,
    demand.passenger_distribution: demand_sql.PASSENGER_DISTRIBUTION,
    demand.top_pickup_zones: demand_sql.TOP_PICKUP_ZONES,
    demand.top_dropoff_zones: demand_sql.TOP_DROPOFF_ZONES,
    demand.hotspot_overlap: demand_sql.HOTSPOT_OVERLAP,
    demand.top_routes: demand_sql.TOP_ROUTES,
    demand.same_zone_share: demand_sql.SAME_ZONE_SHARE,
    demand.pivot_fare_by_service: demand_sql.PIVOT_FARE_BY_SERVICE,
    demand.weather_demand: demand_sql.WEATHER_DEMAND,
    maps.zone_demand_map: maps_sql.ZONE_DEMAND_MAP,
    maps.popular_route_lines: maps_sql.POPULAR_ROUTE_LINES,
    companies.operator_wait_times: companies_sql.OPERATOR_WAIT_TIMES,
    companies.fare_components: companies_sql.FARE_COMPONENTS,
    companies.dispatch_base_volumes: companies_sql.DISPATCH_BASE_VOLUMES,
    operations.trips_in_progress: operations_sql.TRIPS_IN_PROGRESS,
    operations.reconcile_refunds: operations_sql.RECONCILE_REFUNDS,
    operations.revenue_by_payment_type: operations_sql.REVENUE_BY_PAYMENT_TYPE,
    operations.green_hails_by_area: operations_sql.GREEN_HAILS_BY_AREA,
    reporting.cleaned_tables_to_reports: reporting_sql.CLEANED_TABLES_TO_REPORTS,
    publishing.combine_yellow_high_volume: publishing_sql.COMBINE_YELLOW_HIGH_VOLUME,
    publishing.page_sorted_trips: publishing_sql.PAGE_SORTED_TRIPS,
    backfill.rolling_stats_per_ride: backfill_sql.ROLLING_STATS_PER_RIDE,
    backfill.borough_duration_series: backfill_sql.BOROUGH_DURATION_SERIES,
    backfill.merge_stored_moments: backfill_sql.MERGE_STORED_MOMENTS,
}


@pytest.mark.parametrize(
    "tables", ["sample_dir", "odd_dir", pytest.param("data_dir", id="empty")]
)
@pytest.mark.parametrize("job", SQL)
def test_job_matches_reference_sql(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, data_dir), data_dir, SQL[job])
