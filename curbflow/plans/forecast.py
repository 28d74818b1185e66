"""Forecast daily yellow taxi demand per borough from trip history, calendar and weather features.

Demand is modelled as a yearly level per borough times a daily factor. The factor comes from a ridge
regression pooled across boroughs and years; the level is carried forward from the previous year.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.holidays import is_holiday
from curbflow.functions.times import epoch_hour_to_date
from curbflow.operators import enrich
from curbflow.operators.lookup import join_dimension
from curbflow.operators.rules import CLEANING_RULES
from curbflow.services import LAST_YEAR, YELLOW
from curbflow.sources.schemas import WEATHER_HOURS, ZONE_LOOKUP
from curbflow.sources.tables import read_table, read_trips, materialize_intermediate

# Number of categories per feature. Categories are encoded as zero-based indices.
_FEATURE_CARDINALITIES = {"weekday": 7, "month": 12, "holiday": 2, "weather": 3}

# A day is snowy (2) with any hour of snow and rainy (1) with 3+ hours of rain. Others default to 0.
_DAILY_WEATHER_EXPR = (
    "CASE WHEN any(kind = 'snow') THEN 2 WHEN count_if(kind = 'rain') >= 3 THEN 1 END"
)

# Ridge penalty: halves a coefficient backed by this many trips, so sparse data gives a flat forecast.
_PRIOR_TRIPS = 200.0


def daily_demand_model(
    spark: SparkSession, data_dir: str, year: int = LAST_YEAR
) -> DataFrame:
    """Return actual and predicted valid pickup counts for each borough and day of ``year``.

    Only trips before ``year`` affect the predictions. Boroughs with no earlier trips are excluded.
    """
    trips = CLEANING_RULES.valid(read_trips(spark, data_dir, [YELLOW]))
    borough_trips = enrich.with_borough(trips, read_table(spark, data_dir, ZONE_LOOKUP))
    features = with_features(
        aggregate_daily_demand(borough_trips, year),
        read_table(spark, data_dir, WEATHER_HOURS),
    )
    return forecast_year(materialize_intermediate(features), year)


def aggregate_daily_demand(trips: DataFrame, year: int) -> DataFrame:
    """Count daily trips through the end of ``year`` for each borough with trips before that year.

    Each series starts on January 1 of the borough's first year. Missing days are filled with 0.
    """
    counts = trips.groupBy("borough", F.expr("date(pickup_datetime) AS day")).count()
    borough_window = "OVER (PARTITION BY borough ORDER BY day)"
    date_ranges = counts.filter(f"year(day) <= {year:d}").selectExpr(
        "*",
        f"min(day) {borough_window} AS first_day",
        f"lead(day - 1, 1, make_date({year:d}, 12, 31)) {borough_window} AS until",
    )
    dates_expr = "sequence(IF(day = first_day, trunc(day, 'year'), day), until)"
    return (
        date_ranges.filter(f"year(first_day) < {year:d}")
        .selectExpr("*", f"explode({dates_expr}) AS ride_day")
        .selectExpr("borough", "ride_day", "IF(ride_day = day, count, 0) AS trips")
    )


def with_features(daily_demand: DataFrame, hourly_weather: DataFrame) -> DataFrame:
    """Add calendar and weather features for each ``ride_day``. Missing weather defaults to dry."""
    daily_weather = (
        enrich.deduplicate_hourly_weather(hourly_weather)
        .withColumn("kind", enrich.classify_weather())
        .groupBy(epoch_hour_to_date("hour_no").alias("ride_day"))
        .agg(F.expr(f"{_DAILY_WEATHER_EXPR} AS weather"))
    )
    return join_dimension(daily_demand, daily_weather, "ride_day").withColumns(
        {
            "weekday": F.weekday("ride_day"),
            "month": F.expr("month(ride_day) - 1"),
            "holiday": is_holiday("ride_day").cast("int"),
            "weather": F.expr("nvl(weather, 0)"),
        }
    )


def forecast_year(features: DataFrame, year: int) -> DataFrame:
    """Fit the model on data before ``year`` and predict daily trips for that year.

    High outliers are clipped first so they do not distort the coefficients or the forecast level.
    """
    clipped = features.selectExpr(
        "*",
        f"year(ride_day) < {year:d} AS is_past",
        "avg(trips) OVER (PARTITION BY borough, year(ride_day)) AS level",
    ).selectExpr("*", "least(trips, 3 * level + 10) AS usual_trips")
    effects_expr = " + ".join(
        f"array({', '.join(f'{coef:.9f}D' for coef in coefficients)})[{feature}]"
        for feature, coefficients in _fit_effects(clipped.filter("is_past")).items()
    )
    past_trips = "sum(IF(is_past, usual_trips, 0)) OVER (PARTITION BY borough)"
    past_factors = "sum(IF(is_past, factor, 0)) OVER (PARTITION BY borough)"
    return (
        clipped.filter(f"year(ride_day) >= {year - 1:d}")
        .selectExpr("*", f"greatest(0.05D, 1 + {effects_expr}) AS factor")
        .selectExpr(
            "*", f"round(factor * {past_trips} / {past_factors}, 6) AS predicted_trips"
        )
        .filter("NOT is_past")
        .select("borough", "ride_day", "trips", "predicted_trips")
    )


def _fit_effects(training_df: DataFrame) -> dict[str, np.ndarray]:
    """Estimate each feature category's effect on daily trips, relative to the yearly level.

    Spark aggregates the training data to one row per feature combination (at most 504), and the
    weighted normal equations are solved on the driver.
    """
    agg_exprs = F.expr("sum(level) AS expected"), F.expr("sum(usual_trips) AS seen")
    totals = training_df.groupBy(*_FEATURE_CARDINALITIES).agg(*agg_exprs).toArrow()
    design = np.hstack(
        [
            np.eye(size)[totals[feature].to_numpy()]
            for feature, size in _FEATURE_CARDINALITIES.items()
        ]
    )
    expected = totals["expected"].to_numpy()
    observed = totals["seen"].to_numpy()
    normal_matrix = design.T @ (expected[:, None] * design) + _PRIOR_TRIPS * np.eye(
        design.shape[1]
    )
    coefficients = np.linalg.solve(normal_matrix, design.T @ (observed - expected))
    return dict(
        zip(
            _FEATURE_CARDINALITIES,
            np.split(
                coefficients, np.cumsum(list(_FEATURE_CARDINALITIES.values()))[:-1]
            ),
        )
    )
