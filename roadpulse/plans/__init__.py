"""Ready-made jobs over a folder of tables.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
table per name (``telemetry_log.parquet``, ``sensor_log.parquet``, ...), and
returns the result as a DataFrame without collecting it.
"""
