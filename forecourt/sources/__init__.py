"""Data sources and sinks: the lake, raw file directories, HTTP and JDBC."""
