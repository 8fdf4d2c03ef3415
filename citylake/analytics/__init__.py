"""Business analytics queries over the star schema and time series."""
