"""Jobs that load, validate and maintain the star schema."""
