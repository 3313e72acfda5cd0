"""Reports on the star schema and approximate aggregations over staging tables."""
