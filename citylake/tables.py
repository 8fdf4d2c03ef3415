"""Silver and Gold table names and star schema definitions."""

CLEANED_TRIPS = "cleaned_taxi_trips"
CLEANED_GDP = "cleaned_gdp"
CLEANED_FX = "cleaned_fx_rates"
WEATHER_SERIES = "weather_series"
STATION_LISTINGS = "station_listings"
ACCEPTED_TRIPS = "accepted_taxi_trips"
QUARANTINED_TRIPS = "quarantined_taxi_trips"

DIM_DATE = "DimDate"
DIM_FX = "DimFX"
DIM_GDP = "DimGDP"
DIM_ZONE = "DimZone"
FACT_TAXI = "FactTaxiDaily"
FACT_AIR = "FactAirQualityDaily"
STATION_HISTORY = "DimStationHistory"

PARTITION_COLUMNS = {CLEANED_TRIPS: ("delivery", "month"), FACT_TAXI: ("month",)}

GOLD_SCHEMAS = {
    DIM_DATE: """date_key int, full_date date, year int, quarter int, month int, month_name string, week int,
        day_of_week int, day_name string, is_weekend boolean""",
    DIM_FX: "fx_key int, fx_date date, usd_eur_rate decimal(10,6)",
    DIM_GDP: "gdp_key int, year int, country_code string, gdp_usd decimal(20,2)",
    DIM_ZONE: """zone_key bigint, zone_id bigint, zone_name string, borough string, taxi_zone_id bigint,
        taxi_zone_name string, latitude double, longitude double""",
    FACT_TAXI: """date_key int, pickup_zone_id bigint, dropoff_zone_id bigint, total_trips bigint,
        total_passengers bigint, total_distance double, total_fare double, total_tips double,
        avg_trip_distance double, avg_fare double""",
    FACT_AIR: """date_key int, location_id bigint, taxi_zone_id bigint,
        pm25 decimal(5,1), no2 decimal(5,1), o3 decimal(5,1), aqi int""",
}
