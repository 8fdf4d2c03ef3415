"""Statistical models of fares, demand and sensors, fitted with Spark aggregations."""
