SELECT DISTINCT * EXCLUDE (file_path, summary, remedy_action, units_affected, manufacturer_name) FROM {{record_columns}}
