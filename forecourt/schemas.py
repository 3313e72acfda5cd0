"""Schemas of all lake tables, grouped by layer."""

from __future__ import annotations

Columns = dict[str, str]

DELIVERED_FILE_SCHEMA = {
    "file_path": "string",
    "received_at": "timestamp",
    "body": "string",
}
LANDED_FILE_SCHEMA = {
    **DELIVERED_FILE_SCHEMA,
    "file_size_bytes": "bigint",
    "record_count": "bigint",
}

DELIVERY_SCHEMAS: dict[str, Columns] = {
    "sheet_files": DELIVERED_FILE_SCHEMA,
    "series_responses": {
        "fetch_id": "bigint",
        "series_id": "string",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    "record_files": DELIVERED_FILE_SCHEMA,
}

STAGING_SCHEMAS: dict[str, Columns] = {
    "stg_sales": {
        "sale_date": "date",
        "vehicle_make": "string",
        "vehicle_model": "string",
        "units_sold": "int",
        "year": "int",
        "month": "int",
    },
    "stg_series": {
        "observation_date": "date",
        "series_id": "string",
        "value": "double",
        "year": "int",
        "month": "int",
    },
    "stg_recalls": {
        "vehicle_make": "string",
        "vehicle_model": "string",
        "recall_id": "string",
        "year": "int",
        "ingestion_date": "date",
    },
}

WAREHOUSE_SCHEMAS: dict[str, Columns] = {
    "dim_date": {
        "date_id": "bigint",
        "full_date": "date",
        "year": "int",
        "month": "int",
        "month_name": "string",
    },
    "dim_vehicle": {"vehicle_id": "bigint", "make": "string", "model": "string"},
    "dim_indicator": {"indicator_id": "bigint", "series_id": "string"},
    "fact_sales": {
        "id": "bigint",
        "date_id": "bigint",
        "vehicle_id": "bigint",
        "units_sold": "int",
    },
    "fact_macro": {
        "id": "bigint",
        "date_id": "bigint",
        "indicator_id": "bigint",
        "value": "double",
    },
    "fact_recalls": {
        "id": "bigint",
        "vehicle_id": "bigint",
        "recall_id": "string",
        "year": "int",
    },
}

MANIFEST_SCHEMA = {
    "file_path": "string",
    "landing_folder": "string",
    "file_name": "string",
    "source": "string",
    "ingestion_timestamp_utc": "timestamp",
    "file_size_bytes": "bigint",
    "record_count": "bigint",
}

LOAD_HISTORY_SCHEMA = {
    "table_name": "string",
    "series_id": "string",
    "year": "int",
    "month": "int",
    "rows_loaded": "bigint",
    "loaded_at": "timestamp",
    "load_no": "int",
}

AUDIT_SCHEMAS: dict[str, Columns] = {
    "fetch_history": {
        "fetch_id": "bigint",
        "series_id": "string",
        "ingestion_timestamp_utc": "timestamp",
        "status": "string",
        "record_count": "bigint",
        "min_date": "string",
        "max_date": "string",
        "landed": "boolean",
    },
    "series_state": {
        "series_id": "string",
        "attempts": "bigint",
        "failures": "bigint",
        "last_attempt_at": "timestamp",
        "last_status": "string",
        "last_ingestion_at": "timestamp",
        "record_count": "bigint",
        "newest_date": "date",
    },
    "recalls_state": MANIFEST_SCHEMA,
    "run_log": {
        "run_time": "timestamp",
        "feed": "string",
        "stage": "string",
        "status": "string",
        "detail": "string",
    },
    **{f"{feed}_open_days": {"day": "date"} for feed in ("sales", "series", "recalls")},
    **{f"{table}_history": LOAD_HISTORY_SCHEMA for table in STAGING_SCHEMAS},
    **{
        f"{table}_merges": {"load_no": "int", "merged_at": "timestamp"}
        for table in STAGING_SCHEMAS
    },
}

SCHEMAS_BY_LAYER = {
    "deliveries": DELIVERY_SCHEMAS,
    "staging": STAGING_SCHEMAS,
    "warehouse": WAREHOUSE_SCHEMAS,
    "audit": AUDIT_SCHEMAS,
}

# Columns used to range-partition each load into files, so scans of a few periods can skip the other files.
# Trailing columns split a period that is too large for one file.
CLUSTERED_BY = {
    "stg_sales": ("sale_date", "vehicle_model"),
    "stg_series": ("observation_date", "series_id"),
    "stg_recalls": ("year", "recall_id", "vehicle_model"),
    "fact_sales": ("date_id", "id"),
    "fact_macro": ("date_id", "id"),
}

# The nine tables maintained by the daily run.
STORED_TABLES = (*STAGING_SCHEMAS, *WAREHOUSE_SCHEMAS)


def to_ddl(columns: Columns) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
