"""Column expressions. All use Spark built-in functions and return null for invalid input."""
