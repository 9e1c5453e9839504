"""DataFrame operators for ratings and link graphs."""
