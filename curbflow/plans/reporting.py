"""The whole batch chain: clean once, store by year, and report from the stored tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from curbflow.operators.reshape import union_by_name
from curbflow.plans import demand, market
from curbflow.plans.publishing import combine_yellow_high_volume
from curbflow.plans.quality import CLEANED_FOLDER, clean_service
from curbflow.services import SERVICES
from curbflow.session import run_concurrently
from curbflow.sources.tables import store
from curbflow.sources.workspace import resolve_output_dir

# Each report, with the number of trips that one of its rows stands for.
_TRIP_COUNT_COLUMNS = {
    market.monthly_market_share: "total_rides",
    market.rides_per_period: "rides",
    demand.hourly_demand_profile: "trips",
    demand.weekday_demand_profile: "trips",
    demand.monthly_demand_profile: "trips",
    demand.top_pickup_zones: "trips",
    demand.top_dropoff_zones: "trips",
    demand.top_routes: "trips",
    demand.passenger_distribution: "trips",
    combine_yellow_high_volume: "1L",
}


def cleaned_tables_to_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cleaned_dir: str | None = None,
) -> DataFrame:
    """Save the market, demand and merge results in ``reports``, all from the stored cleaned tables.

    Unless ``cleaned_dir`` holds those from an earlier run, the four services are cleaned first.
    Only the market share's for-hire rides, which count uncleaned, come from the raw files. A rerun
    replaces the output. Returns each saved report's rows, their trips, and the most in one row.
    """
    output = resolve_output_dir(spark, output_dir)
    if cleaned_dir is None:
        cleaned_dir = f"{output}/{CLEANED_FOLDER}"
        clean = partial(clean_service, spark, data_dir=data_dir, output_dir=output)
        run_concurrently(spark, clean, SERVICES)

    def save(report) -> DataFrame:
        name = report.__name__
        trips = _TRIP_COUNT_COLUMNS[report]
        folder = f"{output}/reports"
        if report is combine_yellow_high_volume:
            saved = report(spark, data_dir, folder, cleaned_dir=cleaned_dir)
        else:
            saved = store(
                report(spark, data_dir, cleaned_dir=cleaned_dir), f"{folder}/{name}"
            )
        return saved.selectExpr(
            f"'{name}' AS report",
            "count(*) AS result_rows",
            f"coalesce(sum({trips}), 0) AS trips",
            f"coalesce(max({trips}), 0) AS peak_trips",
        )

    return union_by_name(run_concurrently(spark, save, _TRIP_COUNT_COLUMNS))
