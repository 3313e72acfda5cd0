"""Star schema definitions, loaders, integrity checks and views."""
