"""DataFrame transformations. Some materialize intermediate results, but none modifies a table."""
