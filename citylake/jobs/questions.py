"""Answer the four business questions from the stored star schema.

Q1: How does traffic compare with air quality?      Q2: How polluted are the busiest zones?
Q3: What is the mean fare in dollars and euros?     Q4: How do mobility and air quality compare with GDP?
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from citylake.analytics import currency, economy, periods, traffic_air, zones
from citylake.concurrency import run_concurrently
from citylake.frames import combine_single_row_dfs
from citylake.operators.star import StarSchema
from citylake.sources.failover import read_if_present
from citylake.storage.warehouse import GOLD, RESULTS, Warehouse
from citylake.tables import DIM_FX, DIM_GDP, FACT_AIR, FACT_TAXI

HEADLINE_METRICS = {
    "periods": ("common_days",),
    "Q1": ("mean_daily_trips", "mean_daily_pm25"),
    "Q2": ("zones_matched",),
    "Q3": ("avg_fare_usd", "avg_fare_eur", "avg_rate"),
    "Q4": (
        "trips_millions",
        "revenue_millions",
        "avg_pm25",
        "avg_aqi",
        "latest_gdp_trillions",
    ),
}


def build_answer_tables(star: StarSchema) -> dict[str, DataFrame]:
    """Build the result tables for each question's charts, keyed by table name."""
    taxi_fact = star[FACT_TAXI]
    air_fact = star[FACT_AIR]
    trips_by_day = traffic_air.daily_trips(taxi_fact)
    pm25_by_day = traffic_air.daily_pm25(air_fact)
    return {
        "period_profile": periods.period_profile(taxi_fact, air_fact),
        "daily_trips": trips_by_day,
        "daily_pm25": pm25_by_day,
        "traffic_air_summary": traffic_air.traffic_air_summary(
            trips_by_day, pm25_by_day
        ),
        "zone_demand_vs_pollution": zones.zone_demand_vs_pollution(taxi_fact, air_fact),
        "fare_usd_eur": currency.fare_usd_eur(taxi_fact, star[DIM_FX]),
        "gdp_recent_years": economy.gdp_recent_years(star[DIM_GDP]),
        "yearly_mobility": economy.yearly_mobility(taxi_fact),
        "key_metrics": economy.key_metrics(taxi_fact, air_fact),
    }


def build_headline_metrics(answers: Mapping[str, DataFrame]) -> DataFrame:
    """Return one (``question``, ``metric``, ``value``) row per headline metric. Metrics without data are null."""
    wide_metrics = combine_single_row_dfs(
        answers["period_profile"]
        .filter("scope = 'common'")
        .selectExpr("days AS common_days"),
        answers["traffic_air_summary"]
        .filter("metric = 'trips'")
        .selectExpr("mean_value AS mean_daily_trips"),
        answers["traffic_air_summary"]
        .filter("metric = 'pm25'")
        .selectExpr("mean_value AS mean_daily_pm25"),
        answers["zone_demand_vs_pollution"].selectExpr("count(*) AS zones_matched"),
        currency.summarize_fare_fx(answers["fare_usd_eur"]).filter("is_complete"),
        answers["key_metrics"],
        answers["gdp_recent_years"].selectExpr(
            "max_by(gdp_trillions, place) AS latest_gdp_trillions"
        ),
    )
    structs_sql = ", ".join(
        f"('{question}' AS question, '{metric}' AS metric, double({metric}) AS value)"
        for question, metrics in HEADLINE_METRICS.items()
        for metric in metrics
    )
    return wide_metrics.select(inline(expr(f"array({structs_sql})")))


def answer_business_questions(warehouse: Warehouse) -> DataFrame:
    """Write all answer tables to the results layer and return the headline metrics.

    Missing Gold tables are treated as empty, so a question without data does not block the others.
    """
    spark = warehouse.spark
    gold_tables = run_concurrently(
        spark,
        lambda table: read_if_present(
            spark, warehouse.location(GOLD, table).path, warehouse.format
        ),
        [FACT_TAXI, FACT_AIR, DIM_FX, DIM_GDP],
    )
    return build_headline_metrics(
        warehouse.replace_all(
            RESULTS, build_answer_tables(StarSchema(spark, gold_tables))
        )
    )
