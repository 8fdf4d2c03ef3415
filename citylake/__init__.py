"""A city data warehouse on PySpark: taxi trips, air quality, weather, exchange rates and GDP."""

__version__ = "0.1.0"
