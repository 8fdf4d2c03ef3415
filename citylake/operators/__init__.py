"""DataFrame transformations that build the cleaned tables, the star schema and the time series."""
