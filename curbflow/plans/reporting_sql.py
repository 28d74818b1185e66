"""DuckDB SQL equivalent of :mod:`curbflow.plans.reporting`, computed from the raw tables."""

from curbflow.plans import demand_sql, market_sql, publishing_sql

_REPORTS = {
    "monthly_market_share": (market_sql.MONTHLY_MARKET_SHARE, "total_rides"),
    "rides_per_period": (market_sql.RIDES_PER_PERIOD, "rides"),
    "hourly_demand_profile": (demand_sql.HOURLY_DEMAND_PROFILE, "trips"),
    "weekday_demand_profile": (demand_sql.WEEKDAY_DEMAND_PROFILE, "trips"),
    "monthly_demand_profile": (demand_sql.MONTHLY_DEMAND_PROFILE, "trips"),
    "top_pickup_zones": (demand_sql.TOP_PICKUP_ZONES, "trips"),
    "top_dropoff_zones": (demand_sql.TOP_DROPOFF_ZONES, "trips"),
    "top_routes": (demand_sql.TOP_ROUTES, "trips"),
    "passenger_distribution": (demand_sql.PASSENGER_DISTRIBUTION, "trips"),
    "combine_yellow_high_volume": (publishing_sql.COMBINE_YELLOW_HIGH_VOLUME, "1"),
}

CLEANED_TABLES_TO_REPORTS = " UNION ALL ".join(f"""
SELECT '{name}' AS report, count(*) AS result_rows, coalesce(sum({trip_count_expr}), 0)::BIGINT AS trips,
    coalesce(max({trip_count_expr}), 0)::BIGINT AS peak_trips
FROM ({sql})""" for name, (sql, trip_count_expr) in _REPORTS.items())
