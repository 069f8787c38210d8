"""DataFrame transformations. Each takes DataFrames and returns a DataFrame without writing any tables."""
